WITH rules AS (
    SELECT unnest(['large_transactions', 'high_velocity', 'repeat_payments', 'structuring',
                   'pass_through', 'declines_then_success', 'dormant_reactivation', 'off_hours',
                   'new_counterparty', 'round_trip_transfers']) AS pattern
),
flags AS (SELECT txn_id, unnest(patterns) AS pattern, len(patterns) AS n FROM $flagged_transactions),
frauds AS (SELECT * FROM $attempts JOIN fraud_reviews USING (txn_id) WHERE is_fraud),
counts AS (
    SELECT pattern, count(txn_id) AS n_flagged, count(*) FILTER (n = 1) AS n_alone,
           count(is_fraud) AS n_reviewed, count(*) FILTER (is_fraud) AS n_confirmed
    FROM rules LEFT JOIN flags USING (pattern) LEFT JOIN fraud_reviews USING (txn_id)
    GROUP BY pattern
)
SELECT *, n_confirmed::DOUBLE / nullif(n_reviewed, 0) AS hit_rate,
       n_confirmed::DOUBLE / nullif((SELECT count(*) FROM frauds), 0) AS catch_rate
FROM counts
