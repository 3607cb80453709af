SELECT account_id, ts::DATE AS on_date, count(*) AS n_txns,
       CAST(sum(signed_amount) AS DECIMAL(28, 2)) AS net_amount,
       count(*) FILTER (booked_at >= TIMESTAMP '2024-06-01') AS n_added
FROM $posted
GROUP BY ALL
