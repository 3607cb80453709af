WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY account_id ORDER BY ts) + INTERVAL 10 MINUTE
                  AS follows_gap
    FROM $ledger
    WHERE status = 'declined'
),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY account_id ORDER BY ts) AS burst_no
    FROM marked
)
SELECT account_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_declines,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_amount
FROM numbered
GROUP BY account_id, burst_no
HAVING n_declines >= 3
