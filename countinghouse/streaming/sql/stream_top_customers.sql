SELECT row_number() OVER (ORDER BY sum(balance) DESC NULLS LAST, customer_id) AS place, customer_id,
       customer_name, count(*) AS n_accounts, CAST(sum(balance) AS DECIMAL(28, 2)) AS total_balance
FROM $merge_account_changes JOIN customers USING (customer_id)
GROUP BY customer_id, customer_name
QUALIFY place <= 10
