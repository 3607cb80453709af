SELECT 'overdrafts' AS anomaly, 'transaction' AS entity_type, txn_id AS entity_id, ts::DATE AS on_date,
       balance_after::DOUBLE AS observed, (balance_after - signed_amount)::DOUBLE AS baseline
FROM $running_balance
WHERE balance_after < 0 AND balance_after - signed_amount >= 0
