"""Batch jobs, with one package per domain.

Operators take a :class:`~countinghouse.sources.bank.Bank` and return a DataFrame. Each package's
``queries`` module runs them on a folder of extracts with the default parameters, and its ``sql``
folder holds the equivalent plain SQL queries.
"""
