SELECT loan_type, count(*) AS n_loans, CAST(sum(principal) AS DECIMAL(28, 2)) AS total_principal,
       sum(principal)::DOUBLE / count(principal) AS avg_principal,
       sum(principal)::DOUBLE / nullif((SELECT sum(principal) FROM loans), 0) AS principal_share
FROM loans
GROUP BY loan_type
