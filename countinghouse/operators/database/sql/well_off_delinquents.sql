WITH well_off AS (
    SELECT customer_id, branch_id, total_balance,
           sum(total_balance) OVER branch::DOUBLE / count(*) OVER branch AS branch_mean
    FROM $customer_balances
    WHERE branch_id IS NOT NULL AND total_balance IS NOT NULL
    WINDOW branch AS (PARTITION BY branch_id)
    QUALIFY total_balance * count(*) OVER branch >= sum(total_balance) OVER branch
)
SELECT well_off.*, count(*) AS n_loans
FROM well_off JOIN loans USING (customer_id)
WHERE status = 'delinquent'
GROUP BY ALL
