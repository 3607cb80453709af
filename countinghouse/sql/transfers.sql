SELECT * FROM $posted WHERE txn_type = 'transfer' AND counterparty_id <> account_id
