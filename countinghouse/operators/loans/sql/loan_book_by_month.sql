SELECT month, loan_type, count(*) AS n_loans,
       CAST(sum(principal - paid) AS DECIMAL(28, 2)) AS outstanding
FROM $loan_month_ends
WHERE principal > paid
GROUP BY ALL
