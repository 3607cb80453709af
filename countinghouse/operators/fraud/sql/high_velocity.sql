SELECT txn_id, account_id, ts, amount, 'high_velocity' AS pattern
FROM $attempts
QUALIFY count(*) OVER (PARTITION BY account_id ORDER BY ts RANGE INTERVAL 1 HOUR PRECEDING) >= 3
