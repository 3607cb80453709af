SELECT txn_id, account_id, ts, amount, 'off_hours' AS pattern
FROM $debits
WHERE amount >= 100 AND hour(ts) < 5
