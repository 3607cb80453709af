WITH leading_digits AS (
    SELECT txn_id, regexp_extract(amount::VARCHAR, '[1-9]') AS text FROM $posted WHERE amount > 0
)
SELECT digit, count(txn_id) AS n_txns,
       count(txn_id)::DOUBLE / nullif(sum(count(txn_id)) OVER (), 0) AS observed_share,
       log10(1 + 1::DOUBLE / digit) AS expected_share
FROM range(1, 10) digits(digit) LEFT JOIN leading_digits ON text = digit::VARCHAR
GROUP BY digit
