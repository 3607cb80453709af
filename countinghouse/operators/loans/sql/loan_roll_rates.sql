WITH states AS (
    SELECT loan_id, age_months, month,
           CASE WHEN paid >= principal THEN 'repaid'
                WHEN months_behind = 0 THEN 'current'
                WHEN months_behind <= 2 THEN 'behind_' || months_behind
                ELSE 'behind_3_plus' END AS state
    FROM $loan_month_ends
    WHERE term_months > 0
)
SELECT b.month, a.state AS from_state, b.state AS to_state, count(*) AS n_loans,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY b.month, a.state) AS roll_rate
FROM states a JOIN states b ON a.loan_id = b.loan_id AND a.age_months + 1 = b.age_months
GROUP BY b.month, a.state, b.state
