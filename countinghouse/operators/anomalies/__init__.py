"""Anomaly detection: outliers, overdrafts and reconciliation mismatches."""
