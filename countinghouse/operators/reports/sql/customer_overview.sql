WITH holdings AS (
    SELECT customer_id, count(*) AS n_accounts, sum(balance) AS held FROM accounts GROUP BY ALL
),
activity AS (
    SELECT customer_id, count(*) AS n_txns, max(ts) AS last_ts
    FROM $posted JOIN accounts USING (account_id)
    GROUP BY ALL
)
SELECT customer_id, segment, coalesce(n_accounts, 0) AS n_accounts,
       CAST(coalesce(held, 0) AS DECIMAL(28, 2)) AS total_balance,
       coalesce(n_open_loans, 0) AS n_open_loans,
       CAST(coalesce(outstanding, 0) AS DECIMAL(28, 2)) AS outstanding,
       CAST(coalesce(held, 0) - coalesce(outstanding, 0) AS DECIMAL(28, 2)) AS net_position,
       coalesce(n_txns, 0) AS n_txns, last_ts
FROM customers
LEFT JOIN holdings USING (customer_id)
LEFT JOIN $loan_exposure USING (customer_id)
LEFT JOIN activity USING (customer_id)
