SELECT account_id, new_balance AS live_balance, last_ts FROM $posted_balances
