"""Reporting dates and training cutoffs for the standard reports for the first half of 2024."""

from datetime import date, datetime

PERIOD_START = date(2024, 1, 1)
REPORT_DATE = date(2024, 6, 30)
LAST_MONTH_START = datetime(2024, 6, 1)
FRAUD_TRAINING_END = datetime(2024, 5, 1)
LOAN_TRAINING_END = date(2023, 1, 1)
