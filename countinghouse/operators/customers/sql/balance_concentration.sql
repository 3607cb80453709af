WITH banded AS (
    SELECT total_balance,
           1 + (row_number() OVER (ORDER BY total_balance DESC, customer_id) - 1) * 100
               // count(*) OVER () AS band
    FROM $customer_balances
    WHERE total_balance > 0
)
SELECT band, count(*) AS n_customers, CAST(sum(total_balance) AS DECIMAL(28, 2)) AS total_balance,
       min(total_balance) AS min_balance,
       sum(sum(total_balance)) OVER (ORDER BY band)::DOUBLE
           / sum(sum(total_balance)) OVER () AS cumulative_share
FROM banded
GROUP BY band
