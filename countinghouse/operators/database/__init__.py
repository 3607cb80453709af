"""Initial load and incremental updates of the bank's database."""
