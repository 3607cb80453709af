SELECT * FROM $ledger WHERE status IN ('posted', 'declined')
