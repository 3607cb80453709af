SELECT *,
       CAST(coalesce(CASE WHEN txn_type = 'deposit' THEN amount
                          WHEN txn_type IN ('withdrawal', 'transfer', 'purchase') THEN -amount
                     END, 0) AS DECIMAL(18, 2)) AS signed_amount,
       CAST(date_trunc('month', ts) AS DATE) AS month
FROM $ledger
WHERE status = 'posted'
