SELECT txn_id, account_id, ts, amount, 'large_transactions' AS pattern
FROM $posted
WHERE amount >= 200
