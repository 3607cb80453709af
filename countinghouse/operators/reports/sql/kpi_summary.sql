SELECT (SELECT count(*) FROM customers) AS n_customers,
       (SELECT count(*) FROM accounts) AS n_accounts,
       (SELECT CAST(sum(balance) AS DECIMAL(28, 2)) FROM accounts) AS total_balance,
       (SELECT count(*) FROM loans) AS n_loans,
       (SELECT CAST(sum(principal) AS DECIMAL(28, 2)) FROM loans) AS total_principal,
       (SELECT count(*) FILTER (status = 'delinquent')::DOUBLE / nullif(count(*), 0)
        FROM loans WHERE status IN ('active', 'delinquent')) AS delinquency_rate,
       count(*) AS n_attempts,
       (SELECT count(*) FROM $flagged_transactions)::DOUBLE / nullif(count(*), 0) AS flagged_rate
FROM $attempts
