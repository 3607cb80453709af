SELECT 'branches' AS table_name, branch_id AS id,
       branch_id IS NULL OR branch_name IS NULL OR region_name IS NULL AS null_required,
       false AS unknown_value, false AS non_positive, false AS orphan
FROM branches
UNION ALL
SELECT 'customers', customer_id, customer_id IS NULL OR customer_name IS NULL OR branch_id IS NULL,
       false, false, branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches)
FROM customers
UNION ALL
SELECT 'accounts', account_id, account_id IS NULL OR customer_id IS NULL, false, false,
       customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
FROM accounts
UNION ALL
SELECT 'loans', loan_id,
       loan_id IS NULL OR customer_id IS NULL OR status IS NULL OR principal IS NULL
           OR issued_on IS NULL,
       status NOT IN ('active', 'closed', 'delinquent'), principal <= 0,
       customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
FROM loans
UNION ALL
SELECT 'loan_payments', row_number() OVER (), loan_id IS NULL OR paid_on IS NULL OR amount IS NULL,
       false, amount <= 0, loan_id NOT IN (SELECT loan_id FROM loans)
FROM loan_payments
UNION ALL
SELECT 'bank_transactions', txn_id,
       txn_id IS NULL OR account_id IS NULL OR ts IS NULL OR txn_type IS NULL OR status IS NULL
           OR amount IS NULL OR booked_at IS NULL,
       status NOT IN ('posted', 'declined')
           OR txn_type NOT IN ('deposit', 'withdrawal', 'transfer', 'purchase'),
       amount <= 0, account_id NOT IN (SELECT account_id FROM accounts)
FROM bank_transactions
