"""Reports that combine customer, loan and ledger data."""
