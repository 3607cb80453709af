SELECT txn_id, account_id, ts, amount, list(pattern) AS patterns FROM $fraud_patterns GROUP BY ALL
