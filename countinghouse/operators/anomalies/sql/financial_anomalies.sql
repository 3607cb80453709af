SELECT * FROM $zscore_outliers
UNION ALL SELECT * FROM $iqr_outliers
UNION ALL SELECT * FROM $daily_spend_spikes
UNION ALL SELECT * FROM $overdrafts
UNION ALL SELECT * FROM $loan_payment_anomalies
