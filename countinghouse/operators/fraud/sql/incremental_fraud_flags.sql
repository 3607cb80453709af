WITH early AS (SELECT * FROM bank_transactions WHERE booked_at < TIMESTAMP '2024-06-01'),
old_flags AS (WITH bank_transactions AS (SELECT * FROM early) SELECT * FROM $fraud_patterns),
new_flags AS $fraud_patterns
SELECT txn_id, pattern, account_id, ts, 'added' AS outcome
FROM new_flags ANTI JOIN old_flags USING (txn_id, pattern)
UNION ALL
SELECT txn_id, pattern, account_id, ts, 'withdrawn'
FROM old_flags ANTI JOIN new_flags USING (txn_id, pattern)
