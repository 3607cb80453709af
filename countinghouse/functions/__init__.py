"""Shared helpers for money arithmetic, wall-clock time, ledger predicates and joins."""
