"""Parsing of raw transaction feed lines into typed rows.

Format-specific logic only extracts seven string fields; shared rules then validate and cast them.
All parsing uses built-in expressions that return null on bad input, so no line can fail a job.
"""

from __future__ import annotations

from functools import partial
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    split,
    struct,
    substring,
    translate,
    trim,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from countinghouse.functions.frames import union_by_name
from countinghouse.schema import (
    FEED,
    ID,
    MONEY,
    TEXT,
    TRANSACTIONS,
    TXN_STATUSES,
    TXN_TYPES,
    TIMESTAMP_NTZ,
    columns,
)
from countinghouse.session import run_concurrently
from countinghouse.sources.scratch import cached
from countinghouse.sources.store import Store, StoredTable

FEED_FIELDS = (
    "txn_id",
    "account_id",
    "ts",
    "txn_type",
    "status",
    "amount",
    "counterparty_id",
)

FEED_RECORDS = StoredTable(
    "feed_records",
    StructType(
        [FEED.schema["line_id"], *(TRANSACTIONS.schema[name] for name in FEED_FIELDS)]
    ),
    key=("line_id",),
)
FEED_QUARANTINE = StoredTable(
    "feed_quarantine",
    StructType([*FEED.schema, *columns(reason=TEXT)]),
    key=("line_id",),
)

_ID_PATTERN = r"[0-9]{1,18}"
_AMOUNT_PATTERN = r"[0-9]{1,16}(\.[0-9]{1,2})?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"

# Spark's JSON parser ignores trailing content after the first value. To detect it, each line is
# wrapped in an array whose second element must be this sentinel, which no input line contains.
_END_OF_LINE = uuid4().hex


def parse_feed(lines_df: DataFrame) -> DataFrame:
    """Parse each line into seven typed fields; invalid lines get nulls and a ``reason``."""
    is_csv = col("file_format") == "csv"
    is_json = col("file_format") == "json"
    # Rewrite -0 as -1: JSON parsing would drop the sign and accept it as an unsigned id.
    sanitized_line = regexp_replace("raw_line", r":\s*-0(?=\s*[,}])", ":-1")
    wrapped_json = concat(lit("["), sanitized_line, lit(f',"{_END_OF_LINE}"]'))
    tokenized_df = _with_pushdown_barrier(
        lines_df.select(*FEED.columns),
        cells=when(is_csv, split("raw_line", ",")),
        document=when(is_json, try_parse_json(wrapped_json)),
    )
    raw_fields = {
        name: trim(
            when(is_csv, get("cells", position)).otherwise(_json_field_as_text(name))
        )
        for position, name in enumerate(FEED_FIELDS)
    }
    is_single_value = try_variant_get("document", "$[1]", "string").eqNullSafe(
        _END_OF_LINE
    )
    format_error = (
        when(col("raw_line").isNull(), "no text")
        .when(~is_csv & ~is_json, "unknown file format")
        .when(
            is_csv & (size("cells") != len(FEED_FIELDS)),
            f"not {len(FEED_FIELDS)} fields",
        )
        .when(is_json & ~is_single_value, "not one JSON value")
    )
    typed_fields = _parse_typed_fields(date_separator=when(is_csv, " ").otherwise("T"))
    typed_df = _with_pushdown_barrier(
        tokenized_df.withColumns(raw_fields),
        record=struct(*(value.alias(name) for name, value in typed_fields.items())),
        misshapen=format_error,
        has_counterparty=col("counterparty_id") != "",
    )
    record = col("record")
    is_invalid = {name: record[name].isNull() for name in FEED_FIELDS}
    is_invalid["counterparty_id"] &= col("has_counterparty")
    field_errors = [
        when(invalid, f"invalid {name}") for name, invalid in is_invalid.items()
    ]
    output_cols = [
        when(col("reason").isNull(), record[name]).alias(name) for name in FEED_FIELDS
    ]
    validated_df = typed_df.withColumn("reason", coalesce("misshapen", *field_errors))
    return validated_df.select(*FEED.columns, *output_cols, "reason")


def is_accepted() -> Column:
    return col("reason").isNull()


def ingest_feed(lines_df: DataFrame, folder: str) -> DataFrame:
    """Upsert valid records, quarantine invalid lines and return the status of every line.

    Both tables are keyed by ``line_id``, so redelivered lines do not create duplicates.
    """
    spark = lines_df.sparkSession
    store = Store(spark, folder)
    with cached(parse_feed(lines_df)) as parsed_df, store.commit() as commit:
        upsert_accepted = partial(
            commit.upsert, FEED_RECORDS, parsed_df.where(is_accepted())
        )
        upsert_rejected = partial(
            commit.upsert, FEED_QUARANTINE, parsed_df.where(~is_accepted())
        )
        run_concurrently(spark, [upsert_accepted, upsert_rejected])
    results_df = union_by_name([store.read(FEED_RECORDS), store.read(FEED_QUARANTINE)])
    return results_df.select(
        "line_id", is_accepted().alias("accepted"), *FEED_FIELDS, "reason"
    )


def _with_pushdown_barrier(df: DataFrame, **new_cols: Column) -> DataFrame:
    """Add expensive columns via a generator so predicate pushdown cannot copy them into filters."""
    struct_col = struct(*(value.alias(name) for name, value in new_cols.items()))
    return df.select("*", inline(array(struct_col)))


def _json_field_as_text(name: str) -> Column:
    """Extract a JSON field as a string: empty if null or missing, invalid if of the wrong type."""
    path = f"$[0].{name}"
    actual_type = schema_of_variant(try_variant_get("document", path, "variant"))
    expected_type = "BIGINT" if TRANSACTIONS.schema[name].dataType == ID else "STRING"
    text = try_variant_get("document", path, "string")
    return (
        when(text.isNull(), "").when(actual_type == expected_type, text).otherwise("?")
    )


def _parse_typed_fields(date_separator: Column) -> dict[str, Column]:
    """Return a typed expression for each field, which is null if the raw string is invalid."""

    def match_or_null(name: str, pattern: str) -> Column:
        return when(col(name).rlike(rf"\A(?:{pattern})\z"), col(name))

    def parse_enum(name: str, allowed: tuple[str, ...]) -> Column:
        text = match_or_null(name, "(?i)" + "|".join(allowed))
        return translate(text, ascii_uppercase, ascii_lowercase)

    ts_text = match_or_null("ts", f"{_DATE_PATTERN}.{_TIME_PATTERN}")
    return {
        "txn_id": match_or_null("txn_id", _ID_PATTERN).try_cast(ID),
        "account_id": match_or_null("account_id", _ID_PATTERN).try_cast(ID),
        "ts": when(substring("ts", 11, 1) == date_separator, ts_text).try_cast(
            TIMESTAMP_NTZ
        ),
        "txn_type": parse_enum("txn_type", TXN_TYPES),
        "status": parse_enum("status", TXN_STATUSES),
        "amount": match_or_null("amount", f"(?=.*[1-9]){_AMOUNT_PATTERN}").try_cast(
            MONEY
        ),
        "counterparty_id": match_or_null("counterparty_id", _ID_PATTERN).try_cast(ID),
    }
