WITH good_customers AS (
    SELECT * FROM customers WHERE customer_name IS NOT NULL AND branch_id IS NOT NULL
),
good_accounts AS (SELECT * FROM accounts WHERE customer_id IS NOT NULL),
good_loans AS (
    SELECT * FROM loans
    WHERE customer_id IS NOT NULL AND issued_on IS NOT NULL AND principal > 0
      AND status IN ('active', 'closed', 'delinquent')
),
good_payments AS (SELECT * FROM loan_payments WHERE paid_on IS NOT NULL AND amount > 0),
good_transactions AS (
    SELECT * FROM bank_transactions
    WHERE status IN ('posted', 'declined') AND amount > 0
      AND txn_type IN ('deposit', 'withdrawal', 'transfer', 'purchase')
),
reports AS (
    WITH customers AS (SELECT * FROM good_customers),
    accounts AS (SELECT * FROM good_accounts),
    loans AS (SELECT * FROM good_loans),
    loan_payments AS (SELECT * FROM good_payments),
    bank_transactions AS (SELECT * FROM good_transactions)
    SELECT 'top_customers_by_balance' AS report, count(*) AS n_rows,
           sum(total_balance)::DOUBLE AS total
    FROM $top_customers_by_balance
    UNION ALL SELECT 'loan_distribution', count(*), sum(total_principal) FROM $loan_distribution
    UNION ALL SELECT 'fraud_patterns', count(*), sum(amount) FROM $fraud_patterns
    UNION ALL SELECT 'financial_anomalies', count(*), sum(observed::DECIMAL(28, 2))
    FROM $financial_anomalies
    UNION ALL SELECT 'kpi_summary', count(*), sum(total_balance) FROM $kpi_summary
)
SELECT report, n_rows, coalesce(total, 0) AS control_total FROM reports
