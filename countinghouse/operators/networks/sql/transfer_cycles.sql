WITH legs AS $transfers
SELECT a.txn_id AS first_txn_id, b.txn_id AS second_txn_id, c.txn_id AS third_txn_id, a.account_id,
       a.ts AS started_at, c.ts AS ended_at
FROM legs a
JOIN legs b ON b.account_id = a.counterparty_id AND b.ts > a.ts AND b.ts < a.ts + INTERVAL 168 HOUR
JOIN legs c ON c.account_id = b.counterparty_id AND c.counterparty_id = a.account_id
           AND c.ts > b.ts AND c.ts <= a.ts + INTERVAL 168 HOUR
