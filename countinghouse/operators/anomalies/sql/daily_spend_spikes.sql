SELECT 'daily_spend_spikes' AS anomaly, 'account' AS entity_type, account_id AS entity_id, on_date,
       day_total::DOUBLE AS observed, baseline
FROM $spending_spikes
