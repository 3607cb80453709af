WITH ages AS (
    SELECT *, CAST(date_trunc('month', issued_on) AS DATE) AS vintage,
           unnest(generate_series(0, date_diff('month', issued_on, DATE '2024-06-30'))) AS age_months
    FROM loans
    WHERE principal > 0
),
month_ends AS (
    SELECT *, CAST(vintage + to_months(age_months::INT) AS DATE) AS month,
           least(age_months, term_months) AS n_due
    FROM ages
),
positions AS (
    SELECT m.*, CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS paid
    FROM month_ends m LEFT JOIN loan_payments p ON p.loan_id = m.loan_id AND paid_on <= last_day(month)
    GROUP BY ALL
),
shortfalls AS (
    SELECT *, CAST((n_due * principal - paid * term_months) * 100 AS HUGEINT) AS shortfall,
           CAST(principal::DECIMAL(28, 2) * 100 AS HUGEINT) AS cents
    FROM positions
)
SELECT *, CAST(greatest((shortfall + cents - 1) // cents, 0) AS BIGINT) AS months_behind
FROM shortfalls
