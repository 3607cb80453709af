SELECT row_number() OVER (ORDER BY total_balance DESC NULLS LAST, customer_id) AS place, *
FROM $customer_balances
QUALIFY place <= 10
