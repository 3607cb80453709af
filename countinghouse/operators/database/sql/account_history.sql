WITH states AS (
    SELECT account_id, NULL AS changed_at, {'customer_id': customer_id, 'balance': balance} AS state
    FROM accounts
    UNION ALL
    SELECT account_id, changed_at,
           if(change_type = 'delete', NULL, {'customer_id': customer_id, 'balance': balance})
    FROM account_changes
    WHERE change_type IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY change_id DESC) = 1
),
distinct_states AS (
    SELECT *
    FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY account_id ORDER BY changed_at NULLS FIRST)
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY account_id ORDER BY changed_at NULLS FIRST)
                  AS valid_to
    FROM distinct_states
)
SELECT account_id,
       row_number() OVER (PARTITION BY account_id ORDER BY changed_at NULLS FIRST) AS version_no,
       state.customer_id AS customer_id, state.balance AS balance, changed_at AS valid_from, valid_to
FROM periods
WHERE state IS NOT NULL
