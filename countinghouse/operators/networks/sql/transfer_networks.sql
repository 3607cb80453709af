WITH RECURSIVE large AS (SELECT * FROM $transfers WHERE amount >= 200),
links(a, b) AS (
    SELECT account_id, counterparty_id FROM large UNION SELECT counterparty_id, account_id FROM large
),
reach(account_id, other) AS (
    SELECT a, a FROM links UNION SELECT account_id, b FROM reach JOIN links ON a = other
)
SELECT account_id, min(other) AS network_id, count(*) AS n_accounts FROM reach GROUP BY account_id
