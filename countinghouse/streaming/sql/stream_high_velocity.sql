SELECT txn_id, account_id, ts,
       count(*) OVER (PARTITION BY account_id ORDER BY ts RANGE INTERVAL 1 HOUR PRECEDING) AS n_attempts
FROM $attempts
QUALIFY n_attempts >= 3
