SELECT txn_id, account_id, ts, amount, 'repeat_payments' AS pattern
FROM $debits
WHERE counterparty_id IS NOT NULL
WINDOW payee AS (PARTITION BY account_id, counterparty_id ORDER BY ts, txn_id)
QUALIFY lag(ts) OVER payee >= ts - INTERVAL 72 HOUR AND abs(amount - lag(amount) OVER payee) <= 5
