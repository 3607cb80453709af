"""Query patterns shared across operators that stay parallel under heavy key skew."""
