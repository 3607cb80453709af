SELECT txn_id, account_id, ts, signed_amount,
       CAST(balance - coalesce(sum(signed_amount) OVER later, 0) AS DECIMAL(28, 2)) AS balance_after
FROM $posted JOIN accounts USING (account_id)
WINDOW later AS (
    PARTITION BY account_id ORDER BY ts, txn_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
)
