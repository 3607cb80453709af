WITH people AS (SELECT branch_id, count(*) AS n_customers FROM customers GROUP BY ALL),
savings AS (
    SELECT branch_id, sum(balance) AS saved
    FROM accounts JOIN customers USING (customer_id)
    WHERE balance > 0
    GROUP BY ALL
),
lending AS (
    SELECT branch_id, sum(principal) AS lent,
           count(*) FILTER (status = 'delinquent')::DOUBLE / count(*) AS delinquency_rate
    FROM loans JOIN customers USING (customer_id)
    WHERE status IN ('active', 'delinquent')
    GROUP BY ALL
),
tried AS (
    SELECT branch_id, count(*) AS n_attempts,
           count(*) FILTER (status = 'declined')::DOUBLE / count(*) AS decline_rate
    FROM $attempts JOIN accounts USING (account_id) JOIN customers USING (customer_id)
    GROUP BY ALL
)
SELECT branch_id, branch_name, region_name, coalesce(n_customers, 0) AS n_customers,
       CAST(coalesce(saved, 0) AS DECIMAL(28, 2)) AS deposits,
       CAST(coalesce(lent, 0) AS DECIMAL(28, 2)) AS open_principal,
       coalesce(lent, 0)::DOUBLE / saved AS loan_to_deposit, delinquency_rate,
       coalesce(n_attempts, 0) AS n_attempts, decline_rate
FROM branches
LEFT JOIN people USING (branch_id)
LEFT JOIN savings USING (branch_id)
LEFT JOIN lending USING (branch_id)
LEFT JOIN tried USING (branch_id)
