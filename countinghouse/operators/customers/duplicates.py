"""Fuzzy matching to detect duplicate customer records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    sequence,
    substr,
    substring,
    trim,
    xxhash64,
)

from countinghouse.functions.frames import union_by_name
from countinghouse.sources.bank import Bank
from countinghouse.sources.scratch import materialize

UNKNOWN_BIRTH_DATE = date(1900, 1, 1)


def duplicate_customers(bank: Bank) -> DataFrame:
    """Return customer pairs with the same birth date and names within edit distance 1.

    Names are normalized for case and spacing. To avoid comparing all customers with the same birth
    date pairwise, distinct names are joined on blocking keys that only similar names share, so the
    cost scales with the length of the names and the number of matching pairs.
    """
    normalized_name = regexp_replace(trim(lower("customer_name")), " +", " ")
    customers_df = bank.customers.select(
        "customer_id", "born_on", normalized_name.alias("name")
    ).where((col("born_on") != UNKNOWN_BIRTH_DATE) & (col("name") != ""))
    names_df = materialize(
        customers_df.groupBy("born_on", "name").agg(
            F.min("customer_id").alias("spelling_id"), count("*").alias("n_customers")
        )
    )
    exact_df = names_df.where(col("n_customers") > 1).withColumn(
        "other_name", col("name")
    )
    other_names_df = names_df.select(
        col("spelling_id").alias("other_spelling_id"), col("name").alias("other_name")
    )
    candidates_df = _find_similar_names(names_df)
    fuzzy_df = candidates_df.join(names_df, "spelling_id").join(
        other_names_df, "other_spelling_id"
    )
    n_edits = levenshtein("name", "other_name", threshold=1).cast("bigint")
    pairs_df = union_by_name([exact_df, fuzzy_df]).select(
        "born_on", "name", "other_name", n_edits.alias("n_edits")
    )

    left_id = col("customer_id")
    right_id = col("other_id")
    return (
        pairs_df.where(col("n_edits") >= 0)
        .join(customers_df, ["born_on", "name"])
        .join(
            customers_df.toDF("other_id", "born_on", "other_name"),
            ["born_on", "other_name"],
        )
        .where((col("n_edits") > 0) | (left_id < right_id))
        .select(
            least(left_id, right_id).alias("customer_id"),
            greatest(left_id, right_id).alias("other_customer_id"),
            "born_on",
            "n_edits",
        )
    )


def _find_similar_names(names_df: DataFrame) -> DataFrame:
    """Return candidate name pairs with the same prefix and suffix around a 0- or 1-character gap."""
    name, position = col("name"), col("position")

    def build_blocking_keys(gap_width: int, id_alias: str) -> DataFrame:
        positions = explode(sequence(lit(0), length(name) - gap_width))
        prefix = substring(name, 1, position)
        suffix = substr(name, position + gap_width + 1)
        return names_df.withColumn("position", positions).select(
            col("spelling_id").alias(id_alias),
            "born_on",
            xxhash64(position, prefix, suffix).alias("surroundings"),
        )

    left_id, right_id = col("one"), col("other")
    return (
        build_blocking_keys(1, "one")
        .join(
            union_by_name(build_blocking_keys(width, "other") for width in (0, 1)),
            ["born_on", "surroundings"],
        )
        .where(left_id != right_id)
        .select(
            least(left_id, right_id).alias("spelling_id"),
            greatest(left_id, right_id).alias("other_spelling_id"),
        )
        .distinct()
    )
