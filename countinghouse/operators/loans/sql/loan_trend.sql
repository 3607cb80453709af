WITH months AS (
    SELECT CAST(date_trunc('month', issued_on) AS DATE) AS month, count(*) AS n_loans,
           CAST(sum(principal) AS DECIMAL(28, 2)) AS total_principal
    FROM loans
    GROUP BY ALL
)
SELECT m.*, m.total_principal::DOUBLE / nullif(earlier.total_principal, 0) - 1 AS growth
FROM months m LEFT JOIN months earlier ON earlier.month + INTERVAL 1 MONTH = m.month
