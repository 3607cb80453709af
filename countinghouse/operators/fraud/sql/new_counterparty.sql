SELECT txn_id, account_id, ts, amount, 'new_counterparty' AS pattern
FROM $posted
WHERE txn_type = 'transfer' AND counterparty_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, counterparty_id ORDER BY ts, txn_id) = 1
    AND amount >= 100
