WITH RECURSIVE large AS (SELECT * FROM $transfers WHERE amount >= 200),
reach(a, b) AS (
    SELECT account_id, counterparty_id FROM large
    UNION
    SELECT a, counterparty_id FROM reach JOIN large ON account_id = b
),
members AS (
    SELECT forth.a AS account_id, min(forth.b) AS ring_id, count(*) AS n_accounts
    FROM reach forth JOIN reach back ON back.a = forth.b AND back.b = forth.a
    GROUP BY forth.a
),
amounts AS (
    SELECT sender.ring_id, CAST(sum(amount) AS DECIMAL(28, 2)) AS ring_amount
    FROM large
    JOIN members sender ON sender.account_id = large.account_id
    JOIN members receiver ON receiver.account_id = counterparty_id AND receiver.ring_id = sender.ring_id
    GROUP BY sender.ring_id
)
SELECT * FROM members JOIN amounts USING (ring_id)
