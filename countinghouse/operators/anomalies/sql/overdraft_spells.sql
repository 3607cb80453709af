WITH numbered AS (
    SELECT *, lead(ts) OVER account AS next_ts,
           count(*) FILTER (balance_after >= 0) OVER account AS spell_no
    FROM $running_balance
    WINDOW account AS (PARTITION BY account_id ORDER BY ts, txn_id)
)
SELECT account_id, first(txn_id ORDER BY ts, txn_id) AS first_txn_id, min(ts) AS started_at,
       last(next_ts ORDER BY ts, txn_id) AS ended_at, count(*) AS n_txns,
       min(balance_after) AS lowest_balance
FROM numbered
WHERE balance_after < 0
GROUP BY account_id, spell_no
