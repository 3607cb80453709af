WITH spending AS (
    SELECT customer_id, month, segment, CAST(sum(amount) AS DECIMAL(28, 2)) AS spend,
           CAST(sum(amount) * 100 AS BIGINT) AS cents
    FROM $debits JOIN accounts USING (account_id) JOIN customers USING (customer_id)
    WHERE amount IS NOT NULL
    GROUP BY ALL
),
centred AS (SELECT *, median(cents) OVER (PARTITION BY month, segment) AS middle FROM spending),
spread AS (
    SELECT *, median(abs(cents - middle)) OVER (PARTITION BY month, segment) AS deviation FROM centred
)
SELECT customer_id, month, segment, spend, middle / 100 AS peer_median, deviation / 100 AS peer_mad
FROM spread
WHERE deviation > 0 AND cents > middle + 5 * deviation
