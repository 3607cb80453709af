WITH days AS (
    SELECT account_id, month, start_balance,
           CAST(unnest(generate_series(month, last_day(month), INTERVAL 1 DAY)) AS DATE) AS day
    FROM $monthly_statements
    WHERE start_balance IS NOT NULL
),
nets AS (SELECT account_id, ts::DATE AS day, sum(signed_amount) AS net FROM $posted GROUP BY ALL),
day_ends AS (
    SELECT account_id, month,
           start_balance + sum(coalesce(net, 0)) OVER (PARTITION BY account_id, month ORDER BY day)
               AS balance
    FROM days LEFT JOIN nets USING (account_id, day)
)
SELECT account_id, month, sum(balance)::DOUBLE / count(*) AS avg_balance,
       CAST(min(balance) AS DECIMAL(28, 2)) AS min_balance,
       count(*) FILTER (balance < 0) AS days_overdrawn
FROM day_ends
GROUP BY ALL
