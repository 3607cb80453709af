SELECT txn_id, account_id, ts, amount, 'dormant_reactivation' AS pattern
FROM $posted
QUALIFY amount >= 100
    AND lag(ts) OVER (PARTITION BY account_id ORDER BY ts, txn_id) <= ts - INTERVAL 48 HOUR
