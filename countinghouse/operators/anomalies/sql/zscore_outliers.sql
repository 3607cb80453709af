SELECT 'zscore_outliers' AS anomaly, 'transaction' AS entity_type, txn_id AS entity_id,
       ts::DATE AS on_date, amount::DOUBLE AS observed,
       sum(amount) OVER account::DOUBLE / count(*) OVER account AS baseline
FROM $posted
WHERE amount IS NOT NULL
WINDOW account AS (PARTITION BY account_id)
QUALIFY count(*) OVER account >= 12 AND min(amount) OVER account < max(amount) OVER account
    AND abs(observed - baseline) > 3 * stddev_samp(amount) OVER account
