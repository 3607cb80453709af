SELECT CAST(principal - (principal % 50000 + 50000) % 50000 AS DECIMAL(28, 2)) AS bucket_start,
       count(*) AS n_loans, CAST(sum(principal) AS DECIMAL(28, 2)) AS total_principal
FROM loans
GROUP BY bucket_start
