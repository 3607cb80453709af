SELECT *, rank() OVER (PARTITION BY branch_id ORDER BY total_balance DESC NULLS LAST) AS balance_rank
FROM $customer_balances
QUALIFY balance_rank <= 3
