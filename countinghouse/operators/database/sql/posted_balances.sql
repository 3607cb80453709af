WITH winners AS (
    SELECT *, txn_id IN (SELECT txn_id FROM bank_transactions) AS replaces
    FROM $feed_lines
    WHERE accepted
    QUALIFY line_id = max(line_id) OVER (PARTITION BY txn_id)
),
added AS (
    SELECT account_id, count(*) FILTER (NOT replaces) AS n_inserted,
           count(*) FILTER (replaces) AS n_replaced, max(ts) FILTER (status = 'posted') AS last_ts,
           sum(if(txn_type = 'deposit', amount, -amount)) FILTER (status = 'posted') AS gained
    FROM winners
    GROUP BY account_id
),
undone AS (
    SELECT account_id, sum(signed_amount) AS lost
    FROM $posted SEMI JOIN winners USING (txn_id)
    GROUP BY account_id
)
SELECT account_id, coalesce(n_inserted, 0) AS n_inserted, coalesce(n_replaced, 0) AS n_replaced,
       CAST(balance + coalesce(gained, 0) - coalesce(lost, 0) AS DECIMAL(28, 2)) AS new_balance, last_ts
FROM accounts LEFT JOIN added USING (account_id) LEFT JOIN undone USING (account_id)
