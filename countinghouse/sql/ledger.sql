SELECT DISTINCT txn_id, account_id, ts, txn_type, status, amount, counterparty_id, booked_at
FROM bank_transactions
