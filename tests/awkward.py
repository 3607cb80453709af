"""A small synthetic bank dataset made up mostly of edge cases.

The data is skewed: one account has a third of the rows. Timestamps fall on or within a microsecond
of the rules' boundaries, at month ends and in the daylight saving gap. Amounts sit on the
thresholds. Rows arrive late and duplicated, and every nullable column contains nulls.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from countinghouse.operators.database.feeds import FEED_FIELDS
from tests.support import TICK, money, transfer, txn

AMOUNTS = (
    None,
    -5,
    0,
    0.01,
    5,
    10,
    15,
    15.01,
    72,
    80,
    89.99,
    90,
    99.99,
    100,
    199.99,
    200,
    222.22,
)
TYPES = ("deposit", "withdrawal", "transfer", "transfer", "purchase") * 4 + (
    "fee",
    "Deposit",
    None,
)
STATUSES = ("posted",) * 14 + ("declined",) * 5 + ("POSTED", None)
NAMES = (
    "Ana Lee",
    "ana  lee ",
    "Ana Le",
    "Anna Lee",
    "Äna Lee",
    "Ana Lee😀",
    "A",
    "B",
    " ",
    None,
)
BASE_TIMESTAMPS = (datetime(2024, 1, 28), datetime(2024, 3, 7), datetime(2024, 5, 27))


def make_edge_case_tables(seed=0):
    rng = Random(seed)
    choice = rng.choice
    ledger = _make_ledger(rng)
    txn_ids = sorted({row["txn_id"] for row in ledger})
    laundering_chain = [
        transfer(
            10_010 + hop,
            1 + hop,
            2 + hop,
            BASE_TIMESTAMPS[1] + timedelta(days=hop),
            amount,
        )
        for hop, amount in enumerate((100, 90, 81, 81, 72.89))
    ]
    birth_dates = (date(1980, 2, 29), date(1980, 2, 29), date(1900, 1, 1), None)
    return {
        "branches": [
            (1, "Quay", "East"),
            (2, "Quay", "East"),
            (3, "Hill", "West"),
            (4, "", "Sea"),
        ],
        "customers": [
            (
                i,
                choice(NAMES),
                choice((1, 1, 2, 3, 9, None)),
                choice(("retail", None)),
                choice(birth_dates),
            )
            for i in range(1, 21)
        ],
        "accounts": [(1, 1, money(50), money(0))]
        + [
            (i, _random_owner_id(rng), _random_balance(rng), _random_balance(rng))
            for i in range(3, 34)
        ],
        "loans": [_make_loan(rng, i) for i in range(40)],
        "loan_payments": [
            (_random_skewed_id(rng, 42), _random_loan_date(rng), money(choice(AMOUNTS)))
            for _ in range(300)
        ],
        "bank_transactions": ledger + laundering_chain,
        "txn_feed": [_make_feed_line(rng, i, txn_ids) for i in range(160)],
        "account_changes": _with_duplicates(
            rng, [_make_account_change(rng, i) for i in range(200)]
        ),
        "fraud_reviews": [
            (
                i,
                choice(BASE_TIMESTAMPS) + timedelta(days=20),
                choice((True, False, False, False, None)),
            )
            for i in [*rng.sample(txn_ids, 60), -1]
        ]
        + [(laundering_chain[0]["txn_id"], BASE_TIMESTAMPS[2], True)],
    }


def _make_ledger(rng):
    choice = rng.choice
    rows = []
    for txn_id in rng.sample(range(10_000), 1500):
        ts = choice(BASE_TIMESTAMPS) + timedelta(
            days=rng.randrange(9),
            hours=choice((0, 1, 2, 2, 2, 5, 23)),
            minutes=choice((0, 0, 0, 10, 20)),
        )
        ts += choice((-1, 0, 0, 0, 1)) * TICK
        amount = 9000 if rng.random() < 0.02 else choice(AMOUNTS)
        row = txn(
            txn_id,
            ts,
            amount,
            choice(TYPES),
            _random_skewed_id(rng, 28),
            choice(STATUSES),
        )
        row["counterparty_id"] = choice(
            (None, 1, row["account_id"] + 1, rng.randrange(1, 40))
        )
        row["booked_at"] = ts + timedelta(
            hours=choice((0, 0, 0, 0, -1, 24, 25, 120, 2400))
        )
        row["memo"] = choice((None, "", " x ", 'a,"b"\\', "one\r\ntwo", "😀"))
        rows.append(row)
    fan_in_transfers = [
        transfer(10_000 + sender, sender, 30, BASE_TIMESTAMPS[0], 20)
        for sender in range(1, 6)
    ]
    rows += [
        *fan_in_transfers,
        transfer(10_006, 30, 31, BASE_TIMESTAMPS[0] + timedelta(days=2) - TICK, 90),
    ]
    return _with_duplicates(rng, rows)


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_skewed_id(rng, upper_bound):
    return 1 if rng.random() < 1 / 3 else rng.randrange(1, upper_bound)


def _random_owner_id(rng):
    return None if rng.random() < 0.1 else _random_skewed_id(rng, 23)


def _random_balance(rng):
    return money(rng.choice((None, -20, 0, 100, 100, 100.01, 2500)))


def _random_loan_date(rng):
    loan_date = date(2023, 10, 31) + timedelta(
        days=rng.choice((0, 1, 30, 121, 122, 200, 243, 244))
    )
    return None if rng.random() < 0.1 else loan_date


def _make_loan(rng, loan_id):
    choice = rng.choice
    return (
        loan_id,
        _random_owner_id(rng),
        choice(("home", "Home", "auto", None)),
        choice(("active", "delinquent", "delinquent", "closed", "ACTIVE", None)),
        money(choice((None, -1, 0, 0.01, 100, 300, 1000.01, 1200, 49_999.99, 50_000))),
        _random_loan_date(rng),
        choice((None, 0, 2, 3, 6, 12)),
    )


def _make_account_change(rng, change_id):
    choice = rng.choice
    changed_at = datetime(2024, 7, 1) + timedelta(hours=rng.randrange(30))
    operation = choice(("insert", "update", "update", "delete", "touch", "Update"))
    account_state = choice((None, 1, 2, _random_owner_id(rng))), money(
        choice((None, 5, 5, 700))
    )
    return change_id, _random_skewed_id(rng, 40), changed_at, operation, *account_state


def _make_feed_line(rng, line_id, booked_ids):
    choice = rng.choice
    file_format = choice(("csv", "json"))
    ts = (
        datetime(2024, 7, 1)
        + timedelta(minutes=rng.randrange(999))
        + choice((0, 1)) * TICK
    )
    values = (
        choice((choice(booked_ids[:30]), 20_000 + rng.randrange(30))),
        _random_skewed_id(rng, 36),
        ts.isoformat(" " if file_format == "csv" else "T"),
        choice(TYPES),
        choice(STATUSES),
        str(choice(AMOUNTS)),
        choice((None, 7)),
    )
    if file_format == "csv":
        text = ",".join("" if value is None else str(value) for value in values)
    else:
        text = json.dumps(dict(zip(FEED_FIELDS, values)))
    return (
        line_id,
        f"day.{file_format}",
        file_format,
        choice((text,) * 12 + (text[:20], "", None)),
    )
