SELECT * FROM $large_transactions
UNION ALL SELECT * FROM $high_velocity
UNION ALL SELECT * FROM $repeat_payments
UNION ALL SELECT * FROM $structuring
UNION ALL SELECT * FROM $pass_through
UNION ALL SELECT * FROM $declines_then_success
UNION ALL SELECT * FROM $dormant_reactivation
UNION ALL SELECT * FROM $off_hours
UNION ALL SELECT * FROM $new_counterparty
UNION ALL SELECT * FROM $round_trip_transfers
