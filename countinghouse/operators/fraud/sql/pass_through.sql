SELECT DISTINCT txn_id, account_id, ts, amount, 'pass_through' AS pattern FROM $drained_deposits
