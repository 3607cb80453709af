"""Customer and account metrics: balances, rankings, statements and activity."""
