SELECT customer_id, count(*) AS n_open_loans,
       CAST(sum(greatest(principal - coalesce(paid, 0), 0)) AS DECIMAL(28, 2)) AS outstanding
FROM loans
LEFT JOIN (SELECT loan_id, sum(amount) AS paid FROM loan_payments GROUP BY ALL) USING (loan_id)
WHERE status IN ('active', 'delinquent')
GROUP BY customer_id
