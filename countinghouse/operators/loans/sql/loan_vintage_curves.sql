SELECT vintage, age_months, count(*) AS n_loans,
       CAST(sum(principal) AS DECIMAL(28, 2)) AS total_principal,
       CAST(sum(paid) AS DECIMAL(28, 2)) AS repaid, sum(paid)::DOUBLE / sum(principal) AS repaid_share
FROM $loan_month_ends
GROUP BY ALL
