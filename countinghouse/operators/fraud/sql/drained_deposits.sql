SELECT debit.txn_id, debit.account_id, debit.ts, debit.amount, deposit.txn_id AS deposit_txn_id
FROM $debits debit
JOIN $posted deposit
  ON deposit.account_id = debit.account_id AND deposit.txn_type = 'deposit'
 AND deposit.ts < debit.ts AND deposit.ts >= debit.ts - INTERVAL 24 HOUR
 AND debit.amount BETWEEN 0.9 * deposit.amount::DECIMAL(28, 2) AND deposit.amount
