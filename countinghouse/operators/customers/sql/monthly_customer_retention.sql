WITH histories AS (
    SELECT list(DISTINCT month) AS months, min(month) AS first_month
    FROM $posted JOIN accounts USING (account_id)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
states AS (
    SELECT month, month = first_month AS is_new, list_contains(months, month) AS is_active,
           list_contains(months, CAST(month - INTERVAL 1 MONTH AS DATE)) AS was_active
    FROM $ledger_months LEFT JOIN histories ON first_month <= month
)
SELECT month, count(*) FILTER (is_active) AS n_active, count(*) FILTER (is_new) AS n_new,
       count(*) FILTER (is_active AND was_active) AS n_retained,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS n_returned,
       count(*) FILTER (was_active AND NOT is_active) AS n_lapsed
FROM states
GROUP BY month
