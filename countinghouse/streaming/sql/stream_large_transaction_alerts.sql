SELECT txn_id, account_id, ts, amount, customer_id, customer_name, branch_id, branch_name
FROM $large_transactions
LEFT JOIN accounts USING (account_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN branches USING (branch_id)
