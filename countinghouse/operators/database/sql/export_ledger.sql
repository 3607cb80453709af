SELECT unnest(['parquet', 'csv', 'json']) AS file_format,
       CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n_rows,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount, max(ts) AS last_ts,
       count(*) - count(memo) AS n_null_memos, coalesce(sum(length(memo)), 0)::BIGINT AS memo_chars
FROM bank_transactions
GROUP BY month
