"""Fraud screening. A flag marks a transaction for review; it does not confirm fraud."""
