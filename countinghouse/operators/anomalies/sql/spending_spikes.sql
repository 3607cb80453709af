WITH days AS (
    SELECT account_id, ts::DATE AS on_date, CAST(sum(amount) AS DECIMAL(28, 2)) AS day_total
    FROM $debits
    WHERE amount IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(day_total) OVER recent::DOUBLE / count(*) OVER recent AS baseline
FROM days
WINDOW recent AS (PARTITION BY account_id ORDER BY on_date RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 3
    AND day_total * count(*) OVER recent > 3 * sum(day_total) OVER recent
