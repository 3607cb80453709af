WITH ranked AS (
    SELECT month, customer_id, CAST(sum(end_balance) AS DECIMAL(28, 2)) AS total_balance,
           row_number() OVER (PARTITION BY month ORDER BY sum(end_balance) DESC, customer_id) AS place
    FROM $monthly_statements JOIN accounts USING (account_id) JOIN customers USING (customer_id)
    WHERE balance IS NOT NULL
    GROUP BY month, customer_id
)
SELECT month, place, customer_id, total_balance,
       lag(place) OVER (PARTITION BY customer_id ORDER BY month) AS previous_place
FROM ranked
QUALIFY place <= 10
