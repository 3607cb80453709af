WITH RECURSIVE paid AS (SELECT * FROM $transfers WHERE amount > 0),
traced(txn_id, hops, origin) AS (
    SELECT txn_id, 0::BIGINT, txn_id FROM paid JOIN fraud_reviews USING (txn_id) WHERE is_fraud
    UNION
    SELECT b.txn_id, hops + 1, origin
    FROM traced
    JOIN paid a USING (txn_id)
    JOIN paid b ON b.account_id = a.counterparty_id AND b.ts > a.ts
               AND b.ts <= a.ts + INTERVAL 24 HOUR
               AND b.amount BETWEEN 0.9 * a.amount::DECIMAL(28, 2) AND a.amount
)
SELECT txn_id, account_id, counterparty_id, ts, amount, hops, origin AS origin_txn_id
FROM traced JOIN paid USING (txn_id)
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY hops, origin) = 1
