SELECT account_id,
       CASE WHEN accounts.account_id IS NULL THEN 'unknown_account'
            WHEN balance IS NULL OR opening_balance IS NULL THEN 'missing_balance'
            WHEN balance <> opening_balance + coalesce(net, 0) THEN 'mismatch' END AS finding,
       CAST(coalesce(net, 0) AS DECIMAL(28, 2)) AS net_amount,
       CAST(balance - opening_balance - coalesce(net, 0) AS DECIMAL(28, 2)) AS difference
FROM accounts
FULL JOIN (SELECT account_id, sum(signed_amount) AS net FROM $posted GROUP BY ALL) USING (account_id)
WHERE finding IS NOT NULL
