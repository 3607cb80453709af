WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY account_id ORDER BY ts, txn_id) + INTERVAL 24 HOUR
                  AS follows_gap
    FROM $flagged_transactions
),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY account_id ORDER BY ts, txn_id)
                  AS case_no
    FROM marked
)
SELECT account_id, first(txn_id ORDER BY ts, txn_id) AS first_txn_id, min(ts) AS started_at,
       max(ts) AS ended_at, count(*) AS n_txns, CAST(sum(amount) AS DECIMAL(28, 2)) AS flagged_amount,
       array_to_string(list_sort(list_distinct(flatten(list(patterns)))), ',') AS patterns
FROM numbered
GROUP BY account_id, case_no
