WITH quartiles AS (
    SELECT *, quantile_cont(cents, 0.25) OVER kind AS q1, quantile_cont(cents, 0.75) OVER kind AS q3
    FROM (SELECT *, CAST(amount::DECIMAL(28, 2) * 100 AS BIGINT) AS cents FROM $posted)
    WHERE amount IS NOT NULL
    WINDOW kind AS (PARTITION BY txn_type)
),
fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM quartiles)
SELECT 'iqr_outliers' AS anomaly, 'transaction' AS entity_type, txn_id AS entity_id,
       ts::DATE AS on_date, amount::DOUBLE AS observed, if(cents < low, low, high) / 100 AS baseline
FROM fences
WHERE cents < low OR cents > high
