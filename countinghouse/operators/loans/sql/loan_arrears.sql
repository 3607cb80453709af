SELECT loan_id, customer_id, status, n_due, paid, months_behind,
       CAST(CAST((2 * cents * n_due + term_months) // (2::BIGINT * term_months) AS DECIMAL(26, 0)) * 0.01
            - paid AS DECIMAL(28, 2)) AS arrears
FROM $loan_month_ends
WHERE month = DATE '2024-06-01' AND term_months > 0 AND months_behind >= 1
