SELECT grain, CAST(date_trunc(grain, ts) AS DATE) AS period, txn_type, count(*) AS n_txns,
       count(DISTINCT account_id) AS n_accounts, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM $posted)
GROUP BY ALL
