WITH deciding AS (
    SELECT *
    FROM account_changes
    WHERE change_type IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT account_id, d.customer_id, d.balance, opening_balance, change_id AS last_change_id
FROM deciding d LEFT JOIN accounts USING (account_id)
WHERE change_type <> 'delete'
UNION ALL
SELECT account_id, customer_id, balance, opening_balance, NULL
FROM accounts ANTI JOIN deciding USING (account_id)
