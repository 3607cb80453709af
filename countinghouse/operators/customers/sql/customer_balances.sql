SELECT customer_id, customer_name, branch_id, segment, count(*) AS n_accounts,
       CAST(sum(balance) AS DECIMAL(28, 2)) AS total_balance
FROM customers JOIN accounts USING (customer_id)
GROUP BY ALL
