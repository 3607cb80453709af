WITH payments AS (SELECT * FROM loan_payments JOIN loans USING (loan_id) WHERE amount IS NOT NULL)
SELECT 'overpaid_loan' AS anomaly, 'loan' AS entity_type, loan_id AS entity_id,
       max(paid_on) AS on_date, sum(amount)::DOUBLE AS observed, principal::DOUBLE AS baseline
FROM payments
GROUP BY loan_id, principal
HAVING sum(amount) > principal
UNION ALL
SELECT 'payment_before_issue', 'loan', loan_id, min(paid_on), sum(amount)::DOUBLE, 0
FROM payments
WHERE paid_on < issued_on
GROUP BY loan_id
