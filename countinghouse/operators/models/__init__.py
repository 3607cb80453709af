"""Models trained on the bank's data. All are deterministic, so reruns give the same results."""
