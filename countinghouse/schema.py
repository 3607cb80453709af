"""Schemas, allowed values and data quality constraints for the bank's tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

CREDIT_TYPE = "deposit"
DEBIT_TYPES = ("withdrawal", "transfer", "purchase")
TXN_TYPES = (CREDIT_TYPE, *DEBIT_TYPES)
TXN_STATUSES = ("posted", "declined")
OPEN_LOAN_STATUSES = ("active", "delinquent")
LOAN_STATUSES = (*OPEN_LOAN_STATUSES, "closed")


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The schema and constraints of an input table.

    ``key`` is the primary key; if ``has_copies`` is set, rows that share it are exact duplicates.
    Every column is required unless it is listed in ``optional``. ``codes`` holds the allowed
    values of categorical columns, ``positive`` the columns that must be greater than zero, and
    ``parent`` the table that this one references by foreign key. If ``dated_by`` is set, the table
    is partitioned by the month of that column.
    """

    name: str
    schema: StructType
    key: str | None = None
    has_copies: bool = False
    optional: tuple[str, ...] = ()
    codes: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    positive: tuple[str, ...] = ()
    parent: TableSpec | None = None
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


BRANCHES = TableSpec(
    "branches",
    columns(branch_id=ID, branch_name=TEXT, region_name=TEXT),
    key="branch_id",
)

CUSTOMERS = TableSpec(
    "customers",
    columns(
        customer_id=ID, customer_name=TEXT, branch_id=ID, segment=TEXT, born_on=DATE
    ),
    key="customer_id",
    optional=("segment", "born_on"),
    parent=BRANCHES,
)

ACCOUNTS = TableSpec(
    "accounts",
    columns(account_id=ID, customer_id=ID, balance=MONEY, opening_balance=MONEY),
    key="account_id",
    optional=("balance", "opening_balance"),
    parent=CUSTOMERS,
)

LOANS = TableSpec(
    "loans",
    columns(
        loan_id=ID,
        customer_id=ID,
        loan_type=TEXT,
        status=TEXT,
        principal=MONEY,
        issued_on=DATE,
        term_months=IntegerType(),
    ),
    key="loan_id",
    optional=("loan_type", "term_months"),
    codes={"status": LOAN_STATUSES},
    positive=("principal",),
    parent=CUSTOMERS,
)

LOAN_PAYMENTS = TableSpec(
    "loan_payments",
    columns(loan_id=ID, paid_on=DATE, amount=MONEY),
    positive=("amount",),
    parent=LOANS,
)

TRANSACTIONS = TableSpec(
    "bank_transactions",
    columns(
        txn_id=ID,
        account_id=ID,
        ts=TIMESTAMP_NTZ,
        txn_type=TEXT,
        status=TEXT,
        amount=MONEY,
        counterparty_id=ID,
        booked_at=TIMESTAMP_NTZ,
        memo=TEXT,
    ),
    key="txn_id",
    has_copies=True,
    optional=("counterparty_id", "memo"),
    codes={"txn_type": TXN_TYPES, "status": TXN_STATUSES},
    positive=("amount",),
    parent=ACCOUNTS,
    dated_by="ts",
)

FEED = TableSpec(
    "txn_feed",
    columns(line_id=ID, file_name=TEXT, file_format=TEXT, raw_line=TEXT),
    key="line_id",
    optional=("raw_line",),
)

ACCOUNT_CHANGES = TableSpec(
    "account_changes",
    columns(
        change_id=ID,
        account_id=ID,
        changed_at=TIMESTAMP_NTZ,
        change_type=TEXT,
        customer_id=ID,
        balance=MONEY,
    ),
    key="change_id",
    has_copies=True,
    optional=("customer_id", "balance"),
)

FRAUD_REVIEWS = TableSpec(
    "fraud_reviews",
    columns(txn_id=ID, reviewed_at=TIMESTAMP_NTZ, is_fraud=BooleanType()),
    key="txn_id",
    optional=("is_fraud",),
)

DATABASE_TABLES = (BRANCHES, CUSTOMERS, ACCOUNTS, LOANS, LOAN_PAYMENTS, TRANSACTIONS)
ALL_TABLES = (*DATABASE_TABLES, FEED, ACCOUNT_CHANGES, FRAUD_REVIEWS)
