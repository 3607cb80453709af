SELECT region_name, branch_name, grouping(region_name, branch_name) AS level, count(*) AS n_loans,
       CAST(sum(principal) AS DECIMAL(28, 2)) AS total_principal
FROM loans LEFT JOIN customers USING (customer_id) LEFT JOIN branches USING (branch_id)
GROUP BY ROLLUP (region_name, branch_name)
