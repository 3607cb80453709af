SELECT txn_id, account_id, ts, amount, 'round_trip_transfers' AS pattern
FROM $transfers back
SEMI JOIN $transfers forth
  ON forth.account_id = back.counterparty_id AND forth.counterparty_id = back.account_id
 AND forth.ts < back.ts AND forth.ts >= back.ts - INTERVAL 168 HOUR
