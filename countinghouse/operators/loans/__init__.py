"""Loan portfolio composition and repayment analytics."""
