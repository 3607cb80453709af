SELECT a.account_id, customer_id, balance, max(ts) AS last_ts,
       DATE '2024-06-30' - max(ts)::DATE AS idle_days
FROM accounts a LEFT JOIN $posted p ON p.account_id = a.account_id AND ts::DATE <= DATE '2024-06-30'
GROUP BY a.account_id, customer_id, balance
HAVING idle_days IS NULL OR idle_days >= 90
