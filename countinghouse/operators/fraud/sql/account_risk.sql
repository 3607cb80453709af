WITH risks AS (
    SELECT account_id, len(list_distinct(flatten(list(patterns)))) AS n_patterns,
           count(*) AS n_flagged_txns, CAST(sum(amount) AS DECIMAL(28, 2)) AS flagged_amount
    FROM $flagged_transactions
    GROUP BY account_id
)
SELECT row_number() OVER (ORDER BY n_patterns DESC, flagged_amount DESC NULLS LAST, account_id)
           AS place, *
FROM risks
QUALIFY place <= 20
