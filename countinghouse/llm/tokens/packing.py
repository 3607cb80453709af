"""Best-fit bin packing of pieces into sequences, in bulk-synchronous steps.

Each step sorts the unassigned pieces and the gaps (remaining capacity) of the open sequences
together by descending size. A sweep in that order assigns each piece to the last free gap before
it, which is the smallest that fits; if two pieces compete for a gap, the earlier-ranked one gets
it. The gaps are then updated, and new sequences are opened only up to a lower bound on what the
unassigned pieces need.

The sweep is equivalent to bracket matching, with gaps as opening and pieces as closing brackets.
It needs no stack: matched entries share a nesting level, which is derived from counts and ranks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from countinghouse.functions.frames import create_literal_df, union_by_name
from countinghouse.llm.batches import temp_column_name
from countinghouse.parameters import validate_int
from countinghouse.session import get_max_group_rows
from countinghouse.sources.scratch import Workspace, materialize, read_union, save

# Entries of the same size are split into ranges of at most one task's share of the rows. This
# maximum, plus two ranges per possible size, bounds how much is collected and broadcast.
MAX_EXTRA_RANGES = 100_000
MIN_RANGE_ROWS = 250


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` within that sequence.

    Raises ``ValueError`` if any ``length`` is null or not between 1 and ``capacity``. Every row,
    including duplicates, is assigned once. Pieces are contiguous from offset 0, longest first.
    """
    validate_int("capacity", capacity, maximum=1 << 24)
    row_id_col = temp_column_name()
    saved_pieces = save(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        ),
        n_fitting=count_if(col("length").between(1, capacity)),
    )
    if saved_pieces.figures["n_fitting"] < saved_pieces.n_rows:
        saved_pieces.discard()
        raise ValueError(f"every length must lie between 1 and {capacity}")
    unassigned_df = saved_pieces.rows.select(
        col(row_id_col).alias("id"), col("length").cast("long").alias("size")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "id")
    offset = F.sum("size").over(sequence_window) - col("size")
    with Workspace() as workspace:
        assigned_df = _assign_sequences(unassigned_df, capacity, workspace)
        offsets_df = assigned_df.select(
            col("id").alias(row_id_col), "sequence_id", offset.alias("offset")
        )
        return saved_pieces.rows.join(materialize(offsets_df), row_id_col).drop(
            row_id_col
        )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = packed_df.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def min_sequences_needed(n_pieces: np.ndarray, n_gaps: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, given piece and gap counts by size.

    For each length, the pieces at least that long need enough token capacity and enough slots.
    Only lengths over half the maximum are checked: shorter pieces are better used to fill the gaps
    left by the longer ones than to start new sequences.
    """
    capacity = len(n_pieces) - 1
    sizes = np.arange(len(n_pieces))
    cum_pieces, cum_gaps, cum_excess_tokens = (
        np.cumsum(counts[::-1])[::-1]
        for counts in (n_pieces, n_gaps, (n_pieces - n_gaps) * sizes)
    )
    lengths, lower_bound = np.flatnonzero(n_pieces), 0
    for length in lengths[2 * lengths > lengths.max(initial=0)]:
        n_overflow = cum_pieces[length] - cum_gaps[length::length].sum()
        neg_slot_bound = -n_overflow // (capacity // length)
        neg_token_bound = -cum_excess_tokens[length] // capacity
        lower_bound = max(lower_bound, -neg_slot_bound, -neg_token_bound)
    return int(lower_bound)


def _assign_sequences(
    unassigned_df: DataFrame, capacity: int, workspace: Workspace
) -> DataFrame:
    """Assign every piece in ``unassigned_df`` to a sequence, returning ``id, size, sequence_id``."""
    spark = unassigned_df.sparkSession
    gaps = unassigned_df.limit(0)
    n_sequences = 0
    steps = []
    while True:
        n_pieces, n_gaps = _count_by_size(unassigned_df, gaps, capacity)
        n_new = min_sequences_needed(n_pieces, n_gaps)
        new_sequences = spark.range(n_sequences, n_sequences + n_new).withColumn(
            "size", lit(capacity)
        )
        n_sequences += n_new
        n_gaps[capacity] += n_new
        slots, n_slots = _split_gaps_into_slots(
            gaps.unionByName(new_sequences), n_gaps, n_pieces
        )
        step = workspace.save(
            _sweep(unassigned_df, n_pieces, slots, n_slots),
            n_waiting=count_if(col("sequence_id").isNull()),
        )
        steps.append(step)
        if not step.figures["n_waiting"]:
            return read_union(steps).where("is_piece AND sequence_id IS NOT NULL")
        unassigned_df = step.rows.where("sequence_id IS NULL").select("id", "size")
        remaining_capacity = F.sum(
            when(col("is_piece"), -col("size")).otherwise(col("size"))
        )
        by_sequence = step.rows.where("sequence_id IS NOT NULL").groupBy("sequence_id")
        gaps = workspace.materialize(
            by_sequence.agg(remaining_capacity).toDF("id", "size").where("size > 0")
        )


def _union_pieces_and_gaps(pieces: DataFrame, gaps: DataFrame) -> DataFrame:
    inputs = ((pieces, True), (gaps, False))
    return union_by_name(
        df.withColumn("is_piece", lit(is_piece)) for df, is_piece in inputs
    )


def _count_by_size(
    pieces: DataFrame, gaps: DataFrame, capacity: int
) -> list[np.ndarray]:
    counts = {is_piece: np.zeros(capacity + 1, np.int64) for is_piece in (True, False)}
    for row in (
        _union_pieces_and_gaps(pieces, gaps)
        .groupBy("is_piece", "size")
        .count()
        .collect()
    ):
        counts[row["is_piece"]][row["size"]] = row["count"]
    return list(counts.values())


def _split_gaps_into_slots(
    gaps: DataFrame, n_gaps: np.ndarray, n_pieces: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Split gaps into single-piece slots, and return the slots and their counts by size.

    A gap that fits its longest candidate piece several times yields up to that many slots, so short
    pieces do not need one step each. A gap too small for any unassigned piece is dropped.
    """
    sizes = np.arange(len(n_gaps))
    longest_fit = np.maximum.accumulate(sizes * (n_pieces > 0))
    gap_sizes = np.flatnonzero((n_gaps > 0) & (longest_fit > 0))
    longest_fit = longest_fit[gap_sizes]
    cum_gaps = np.cumsum(n_gaps)
    n_competing_gaps = cum_gaps[gap_sizes] - cum_gaps[longest_fit - 1]
    n_extra_slots = (
        np.minimum(
            gap_sizes // longest_fit,
            -(-np.cumsum(n_pieces)[gap_sizes] // n_competing_gaps),
        )
        - 1
    )
    first_slot_size = gap_sizes - n_extra_slots * longest_fit
    n_slots = np.zeros_like(n_gaps)
    np.add.at(n_slots, first_slot_size, n_gaps[gap_sizes])
    np.add.at(n_slots, longest_fit, n_gaps[gap_sizes] * n_extra_slots)
    splits_df = create_literal_df(
        gaps.sparkSession,
        size=gap_sizes,
        first=first_slot_size,
        longest=longest_fit,
        n_more=n_extra_slots,
    )
    slot_sizes = array_append(
        array_repeat("longest", col("n_more").cast("int")), col("first")
    )
    gaps = gaps.join(broadcast(splits_df), "size")
    return gaps.select("id", explode(slot_sizes).alias("size")), n_slots


def _sweep(
    pieces: DataFrame, n_pieces: np.ndarray, slots: DataFrame, n_slots: np.ndarray
) -> DataFrame:
    """Match pieces to slots, returning ``id, size, is_piece, sequence_id`` for every entry.

    ``sequence_id`` is null for pieces that remain unassigned.
    """
    entries, ranges = _split_into_ranges(
        _union_pieces_and_gaps(pieces, slots), np.stack([n_slots, n_pieces])
    )
    sort_keys = [
        ("size", "descending"),
        ("is_piece", "ascending"),
        ("range", "ascending"),
    ]
    ranges = ranges.sort_by(sort_keys)
    deltas = np.where(ranges["is_piece"].to_numpy(), -1, 1) * ranges["count"].to_numpy()
    depths = ranges.drop_columns("count").append_column(
        "depth", [np.cumsum(deltas) - deltas]
    )
    range_keys = [name for name, _ in sort_keys]
    is_piece = col("is_piece")
    depth = col("depth")
    rank = row_number().over(Window.partitionBy(*range_keys).orderBy("id"))
    level = when(is_piece, depth - rank + 1).otherwise(depth + rank)
    # Slots and pieces alternate within a level, so each partition has at most two entries per size.
    level_window = Window.partitionBy("level").orderBy(desc("size"), "is_piece")
    sequence_id = when(is_piece, lag("id").over(level_window)).otherwise(col("id"))
    return (
        entries.join(
            broadcast(entries.sparkSession.createDataFrame(depths)), range_keys
        )
        .withColumn("level", level)
        .select("id", "size", "is_piece", sequence_id.alias("sequence_id"))
    )


def _split_into_ranges(
    entries: DataFrame, counts: np.ndarray
) -> tuple[DataFrame, pa.Table]:
    """Salt each ``(is_piece, size)`` group with a ``range`` column and count the rows per range."""
    spark = entries.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_per_task = int(counts.sum()) // min(n_partitions, MAX_EXTRA_RANGES)
    max_range_rows = max(min(MIN_RANGE_ROWS, get_max_group_rows(spark)), rows_per_task)
    kind, size = np.nonzero(counts)
    count = counts[kind, size]
    ranges = pa.table(
        {"is_piece": kind == 1, "size": size, "range": 0 * size, "count": count}
    )
    if count.max(initial=0) <= max_range_rows:
        return entries.withColumn("range", lit(0)), ranges
    splits_df = create_literal_df(
        spark, is_piece=kind == 1, size=size, n_ranges=-(-count // max_range_rows)
    )
    entries = entries.join(broadcast(splits_df), ["is_piece", "size"])
    entries = entries.withColumn("range", pmod(xxhash64("id"), "n_ranges"))
    return entries, entries.groupBy("is_piece", "size", "range").count().toArrow()
