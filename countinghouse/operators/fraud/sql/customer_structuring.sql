SELECT txn_id, customer_id, account_id, ts, count(*) OVER recent AS n_txns,
       count(DISTINCT account_id) OVER recent AS n_accounts,
       CAST(sum(amount) OVER recent AS DECIMAL(28, 2)) AS total_amount
FROM $posted JOIN accounts USING (account_id)
WHERE txn_type IN ('deposit', 'withdrawal') AND amount >= 80 AND amount < 100
  AND customer_id IS NOT NULL
WINDOW recent AS (PARTITION BY customer_id ORDER BY ts RANGE INTERVAL 24 HOUR PRECEDING)
QUALIFY n_accounts >= 2
