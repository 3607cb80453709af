WITH paid AS (SELECT * FROM $transfers WHERE amount > 0),
collected AS (
    SELECT counterparty_id AS account_id, ts::DATE AS on_date,
           count(DISTINCT paid.account_id) AS n_senders, CAST(sum(amount) AS DECIMAL(28, 2)) AS received
    FROM paid
    GROUP BY counterparty_id, on_date
)
SELECT account_id, on_date, n_senders, received, CAST(sum(amount) AS DECIMAL(28, 2)) AS sent_on
FROM collected JOIN paid USING (account_id)
WHERE n_senders >= 5 AND ts::DATE IN (on_date, on_date + 1)
GROUP BY account_id, on_date, n_senders, received
HAVING sent_on >= 0.9 * received
