SELECT * FROM $posted WHERE txn_type IN ('withdrawal', 'transfer', 'purchase')
