SELECT txn_type, hour(ts) AS hour, count(*) AS n_attempts, count(is_fraud) AS n_reviewed,
       count(*) FILTER (is_fraud) AS n_confirmed,
       CAST(coalesce(sum(amount) FILTER (is_fraud AND status = 'posted'), 0) AS DECIMAL(28, 2))
           AS posted_fraud_amount,
       n_reviewed::DOUBLE / n_attempts AS review_rate,
       n_confirmed::DOUBLE / nullif(n_reviewed, 0) AS fraud_rate
FROM $attempts LEFT JOIN fraud_reviews USING (txn_id)
GROUP BY txn_type, hour
