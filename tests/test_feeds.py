"""Tests for feed parsing and validation. All lines, including malformed ones, are synthetic."""

import json
from datetime import datetime

from countinghouse.operators.database.feeds import FEED_FIELDS, parse_feed
from tests.support import money

VALID_RECORD = dict(
    zip(FEED_FIELDS, (1, 2, "2024-07-01T10:00:00", "deposit", "posted", "5.00", 3))
)


def make_csv_line(**overrides):
    return ",".join(
        map(str, {**VALID_RECORD, "ts": "2024-07-01 10:00:00", **overrides}.values())
    )


def make_json_line(**overrides):
    return json.dumps({**VALID_RECORD, **overrides})


def parse_lines(bank_of, file_format, lines):
    bank = bank_of(
        txn_feed=[(i, "file", file_format, line) for i, line in enumerate(lines)]
    )
    return {row.raw_line: row for row in parse_feed(bank.feed).collect()}


def get_rejection_reasons(bank_of, file_format, lines):
    return {
        line: row.reason
        for line, row in parse_lines(bank_of, file_format, lines).items()
    }


def test_csv_values_are_trimmed_and_cast(bank_of):
    line = " 007 ,999999999999999999, 2024-03-10 02:30:00.5 ,PURCHASE, Posted ,0.1, "
    row = parse_lines(bank_of, "csv", [line])[line]
    ts = datetime(2024, 3, 10, 2, 30, 0, 500_000)
    expected = [7, 10**18 - 1, ts, "purchase", "posted", money(0.1), None]
    assert [row[name] for name in FEED_FIELDS] == expected


def test_csv_line_validation(bank_of):
    invalid_values = {
        "txn_id": ["", "-1", "+1", "1.0", "1" * 19, "١", '"1"', "\t1"],
        "ts": [
            "2024-02-30 10:00:00",
            "2024-07-01 24:00:00",
            "2024-07-01 23:59:60",
            "2024-07-01T10:00:00",
            "2024-7-1 10:00:00",
            "2024-07-01 10:00:00.",
            "2024-07-01 10:00:00.1234567",
            "2024-07-01 10:00:00Z",
        ],
        "txn_type": ["fee", "depoſit", "DEPOSİT", ""],
        "status": ["pending"],
        "amount": ["0", "0.00", "-5", "1e3", ".5", "5.", "5.123", "1" * 17],
        "counterparty_id": ["n/a", "3\n"],
    }
    expected = {
        make_csv_line(**{name: value}): f"invalid {name}"
        for name, values in invalid_values.items()
        for value in values
    }
    expected |= {
        make_csv_line(amount="9" * 16 + ".99"): None,
        ",".join(FEED_FIELDS): "invalid txn_id",
        make_csv_line() + ",": "not 7 fields",
        "": "not 7 fields",
        None: "no text",
    }
    assert get_rejection_reasons(bank_of, "csv", expected) == expected


def test_json_line_validation(bank_of):
    def with_txn_id(text):
        return make_json_line().replace('"txn_id": 1', f'"txn_id": {text}')

    valid_lines = [
        make_json_line(counterparty_id=None),
        make_json_line().replace(', "counterparty_id": 3', ""),
        make_json_line(
            terminal={"status": "online", "amount": [1e300, -0.0]}, status=" Declined "
        ),
        make_json_line(note="x" * 100_000),
        make_json_line().replace("deposit", "d\\u0065posit"),
        f"  {make_json_line()}\n",
    ]
    malformed_lines = [
        "",
        make_json_line()[:-1],
        make_json_line()[:-1] + ",}",
        make_json_line() + " junk",
        make_json_line() + "]",
        make_json_line() + "," + make_json_line(),
        make_json_line() * 2,
        make_json_line().replace('"', "'"),
        make_json_line(extra=float("nan")),
    ]
    invalid_id_lines = [
        with_txn_id(text)
        for text in ('"1"', "1.0", "1e3", "-1", "-0", "true", "1" * 19)
    ]
    expected = {
        **dict.fromkeys(valid_lines),
        **dict.fromkeys(malformed_lines, "not one JSON value"),
        **dict.fromkeys(
            [*invalid_id_lines, f"[{make_json_line()}]", "null"], "invalid txn_id"
        ),
        make_json_line().replace("txn_id", "TXN_ID"): "invalid txn_id",
        make_json_line(ts="2024-07-01 10:00:00"): "invalid ts",
        make_json_line(amount=5): "invalid amount",
        make_json_line(counterparty_id=""): "invalid counterparty_id",
        make_json_line(counterparty_id=[]): "invalid counterparty_id",
    }
    assert get_rejection_reasons(bank_of, "json", expected) == expected


def test_unknown_formats_are_rejected(bank_of):
    assert get_rejection_reasons(bank_of, "CSV", [make_csv_line()]) == {
        make_csv_line(): "unknown file format"
    }
