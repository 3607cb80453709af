WITH RECURSIVE large AS (SELECT * FROM $transfers WHERE amount >= 100),
links(a, b) AS (
    SELECT account_id, counterparty_id FROM large UNION SELECT counterparty_id, account_id FROM large
),
found(account_id, hops, source_account_id) USING KEY (account_id) AS (
    SELECT DISTINCT account_id, 0::BIGINT, account_id
    FROM bank_transactions JOIN fraud_reviews USING (txn_id)
    WHERE is_fraud
    UNION ALL
    SELECT b, min(hops) + 1, min(source_account_id)
    FROM found JOIN links ON a = account_id
    WHERE b NOT IN (SELECT account_id FROM recurring.found)
    GROUP BY b
)
SELECT * FROM found
