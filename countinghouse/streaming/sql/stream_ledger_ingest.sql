WITH judged AS (
    SELECT *, coalesce(status IN ('posted', 'declined') AND amount > 0
                       AND txn_type IN ('deposit', 'withdrawal', 'transfer', 'purchase'), false) AS ok
    FROM $ledger
)
SELECT booked_at::DATE AS booked_on, count(*) FILTER (ok) AS n_stored,
       count(*) FILTER (NOT ok) AS n_quarantined,
       count(*) FILTER (ok AND booked_at > ts + INTERVAL 24 HOUR) AS n_late,
       CAST(coalesce(sum(amount) FILTER (ok), 0) AS DECIMAL(28, 2)) AS total_amount
FROM judged
GROUP BY booked_on
