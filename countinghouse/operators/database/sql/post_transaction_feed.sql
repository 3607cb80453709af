SELECT account_id, n_inserted, n_replaced, new_balance FROM $posted_balances
