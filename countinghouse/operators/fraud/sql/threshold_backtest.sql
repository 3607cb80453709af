WITH settings AS (
    SELECT span_hours, unnest([2, 3, 5, 10])::BIGINT AS min_count
    FROM (SELECT unnest([1, 6, 24])::BIGINT AS span_hours)
),
counted AS (
    SELECT account_id, is_fraud, hours,
           count(*) OVER (PARTITION BY account_id, hours ORDER BY ts RANGE to_hours(hours) PRECEDING)
               AS n
    FROM (SELECT *, unnest([1, 6, 24]) AS hours FROM $attempts) LEFT JOIN fraud_reviews USING (txn_id)
)
SELECT span_hours, min_count, count(n) AS n_flagged, count(DISTINCT account_id) AS n_accounts,
       count(*) FILTER (is_fraud) AS n_confirmed, count(*) FILTER (NOT is_fraud) AS n_cleared
FROM settings LEFT JOIN counted ON hours = span_hours AND n >= min_count
GROUP BY ALL
