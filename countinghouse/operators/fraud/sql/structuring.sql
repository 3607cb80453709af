SELECT txn_id, account_id, ts, amount, 'structuring' AS pattern
FROM $posted
WHERE txn_type IN ('deposit', 'withdrawal') AND amount >= 80 AND amount < 100
QUALIFY count(*) OVER (PARTITION BY account_id ORDER BY ts RANGE INTERVAL 24 HOUR PRECEDING) >= 2
