WITH first_fraud AS (
    SELECT account_id, min(ts) AS fraud_at
    FROM bank_transactions JOIN fraud_reviews USING (txn_id)
    WHERE is_fraud
    GROUP BY account_id
)
SELECT counterparty_id,
       count(DISTINCT account_id) FILTER (ts < fraud_at AND ts >= fraud_at - INTERVAL 720 HOUR)
           AS n_victims,
       count(DISTINCT account_id) AS n_accounts, n_victims::DOUBLE / n_accounts AS victim_share
FROM $posted LEFT JOIN first_fraud USING (account_id)
WHERE txn_type = 'purchase' AND counterparty_id IS NOT NULL
GROUP BY counterparty_id
HAVING n_victims > 0
