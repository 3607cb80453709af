SELECT unnest(['branches', 'customers', 'accounts', 'loans', 'loan_payments', 'bank_transactions'])
    AS table_name
