SELECT loan_id, customer_id, status,
       CASE WHEN status = 'closed' AND paid < principal THEN 'closed_but_owing'
            WHEN status IN ('active', 'delinquent') AND paid >= principal THEN 'open_but_repaid'
            WHEN status = 'delinquent' AND months_behind = 0 THEN 'delinquent_but_current'
            WHEN status = 'active' AND months_behind >= 3 THEN 'active_but_behind' END AS conflict,
       months_behind, CAST(greatest(principal - paid, 0) AS DECIMAL(28, 2)) AS outstanding
FROM $loan_month_ends
WHERE month = DATE '2024-06-01' AND term_months > 0 AND conflict IS NOT NULL
