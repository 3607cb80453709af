WITH sums AS (
    SELECT a.account_id, m.month, a.balance,
           count(*) FILTER (p.month = m.month) AS n_txns,
           coalesce(sum(amount) FILTER (p.month = m.month AND txn_type = 'deposit'), 0) AS credits,
           coalesce(sum(signed_amount) FILTER (p.month = m.month), 0) AS net,
           coalesce(sum(signed_amount) FILTER (p.month > m.month), 0) AS later
    FROM accounts a
    JOIN $ledger_months m ON true
    LEFT JOIN $posted p ON p.account_id = a.account_id
    GROUP BY ALL
)
SELECT account_id, month, n_txns,
       CAST(balance - later - net AS DECIMAL(28, 2)) AS start_balance,
       CAST(credits AS DECIMAL(28, 2)) AS credits,
       CAST(credits - net AS DECIMAL(28, 2)) AS debits,
       CAST(balance - later AS DECIMAL(28, 2)) AS end_balance
FROM sums
