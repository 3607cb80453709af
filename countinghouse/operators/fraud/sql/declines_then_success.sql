SELECT txn_id, account_id, ts, amount, 'declines_then_success' AS pattern
FROM $attempts
WINDOW account AS (PARTITION BY account_id ORDER BY ts, txn_id)
QUALIFY status = 'posted' AND txn_type IN ('withdrawal', 'transfer', 'purchase')
    AND lag(status) OVER account = 'declined' AND lag(status, 2) OVER account = 'declined'
    AND lag(ts, 2) OVER account >= ts - INTERVAL 24 HOUR
