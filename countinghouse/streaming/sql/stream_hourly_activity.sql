SELECT date_trunc('hour', ts) AS hour_start, txn_type, count(*) AS n_attempts,
       count(*) FILTER (status = 'declined') AS n_declined,
       n_declined::DOUBLE / n_attempts AS decline_rate,
       CAST(coalesce(sum(amount) FILTER (status = 'posted'), 0) AS DECIMAL(28, 2)) AS posted_amount
FROM $attempts
GROUP BY hour_start, txn_type
