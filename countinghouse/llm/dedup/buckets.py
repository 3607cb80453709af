"""Candidate pair generation from the buckets of a Hamming index.

Only connectivity matters, so a full self-join of each bucket is avoided. Each member is first
compared with the bucket's most central member, which connects a group of near-duplicates in linear
time. Buckets that still span multiple components are then searched exhaustively, in size-bounded
tiles, for pairs that would merge two components.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from countinghouse.functions.frames import struct_grouping_key, skew_join_key
from countinghouse.llm.arrays import concat_ranges, stretches
from countinghouse.llm.batches import iter_slices, binary_to_matrix
from countinghouse.llm.dedup.hamming import HammingIndex
from countinghouse.llm.sieve import BloomFilter
from countinghouse.plans.graphs.edges import join_node_attribute
from countinghouse.sources.scratch import MaterializedTable, Workspace

SIGNATURES_PER_TASK = 10_000
BLOCK_ROWS = 1_000
TILE_ROWS_PER_GROUP = 20_000
PAIR_BATCH_SIZE = 50_000


def find_candidate_buckets(
    signatures: MaterializedTable, index: HammingIndex, workspace: Workspace
) -> DataFrame:
    """Return ``key, node, size`` for the members of all buckets with at least two signatures."""

    def emit_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch["signature"]):
                keys = index.keys(binary_to_matrix(batch["signature"][batch_slice]))
                nodes = np.repeat(batch["node"][batch_slice].to_numpy(), keys.shape[1])
                yield pa.record_batch({"key": keys.ravel(), "node": nodes})

    n_partitions = signatures.n_rows // SIGNATURES_PER_TASK + 1
    repartitioned_df = signatures.rows.select("node", "signature").repartition(
        n_partitions, "node"
    )
    entries = repartitioned_df.mapInArrow(emit_bucket_keys, "key long, node long")
    bucket_sizes = workspace.save(
        entries.groupBy("key").agg(count("*").alias("size")).where("size > 1")
    )
    prefiltered_df = BloomFilter(bucket_sizes.rows, "key", bucket_sizes.n_rows).passing(
        entries
    )
    return workspace.materialize(prefiltered_df.join(bucket_sizes.rows, "key"))


def compute_centralities(members: DataFrame) -> DataFrame:
    """Return ``node, centrality``, where centrality is the total size of the node's buckets."""
    return members.groupBy("node").agg(F.sum("size").alias("centrality"))


def pair_with_bucket_centres(
    members: DataFrame,
    centralities: DataFrame,
    signatures: DataFrame,
    index: HammingIndex,
) -> DataFrame:
    """Return ``src, dst`` pairing each member with its most central bucket centre within radius.

    Close pairs from two-member buckets are always emitted, so those buckets need no further search.
    """

    @arrow_udf("boolean")
    def is_within_radius(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            index.are_close(binary_to_matrix(left), binary_to_matrix(right))
        )

    centre = F.max(struct("centrality", "node")).alias("centre")
    pairs = (
        members.join(
            _aggregate_by_bucket(members.join(centralities, "node"), centre), "key"
        )
        .where("node != centre.node")
        .groupBy(col("node").alias("src"), col("centre.node").alias("dst"), "centre")
        .agg((F.min("size") == 2).alias("is_twosome"))
    )
    pairs_with_signatures = join_node_attribute(pairs, signatures, "signature")
    close_pairs = pairs_with_signatures.where(
        is_within_radius("src_signature", "dst_signature")
    )
    grouped_pairs = close_pairs.groupBy("src", when(col("is_twosome"), col("dst")))
    return grouped_pairs.agg(F.max("centre").node.alias("dst")).select("src", "dst")


def find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``key, node, component`` for buckets that may contain a cross-component edge."""
    labelled_df = members.where("size > 2").join(components, "node", "left")
    labelled_df = labelled_df.select(
        "key", "node", coalesce("component", "node").alias("component")
    )
    buckets = _aggregate_by_bucket(
        labelled_df, (F.min("component") < F.max("component")).alias("is_mixed")
    )
    return labelled_df.join(buckets.where("is_mixed"), "key", "left_semi")


def find_cross_component_pairs(
    members: DataFrame,
    shingle_sets: DataFrame,
    index: HammingIndex,
    similarity: Fraction,
    workspace: Workspace,
) -> DataFrame:
    """Return ``src, dst`` candidates with close signatures, a shared bucket and distinct components.

    ``shingle_sets`` has ``set_id, node, n_shingles, shingles, signature, parity`` for ``members``.
    """
    members_with_sizes = members.join(
        workspace.materialize(_with_max_match_size(shingle_sets, similarity)), "node"
    )
    # The smaller set in a matching pair must allow a match of at least its own size.
    eligible_smaller_sets = members_with_sizes.where("largest_partner >= n_shingles")
    min_sizes = _aggregate_by_bucket(
        eligible_smaller_sets, F.min("n_shingles").alias("smallest")
    )
    candidates = workspace.materialize(
        members_with_sizes.join(min_sizes, "key").where("largest_partner >= smallest")
    )
    tiled_df, n_rows = _assign_tiles(candidates, workspace)
    tiled_df = tiled_df.join(
        shingle_sets.select("set_id", "signature", "parity"), "set_id"
    )

    def search_tile_group(tiles: pa.Table) -> pa.Table:
        return _search_tiles(tiles, index, similarity)

    tile_groups = tiled_df.groupBy(pmod("tile", lit(n_rows // TILE_ROWS_PER_GROUP + 1)))
    return tile_groups.applyInArrow(search_tile_group, "src long, dst long").distinct()


def _aggregate_by_bucket(members: DataFrame, *aggregates) -> DataFrame:
    """Aggregate by ``key`` in a way that lets Spark split a later join on a skewed bucket."""
    buckets = members.groupBy(col("key").alias("bucket"))
    return buckets.agg(skew_join_key("key").alias("key"), *aggregates).drop("bucket")


def _with_max_match_size(shingle_sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Compute an upper bound on the size of any set that each shingle set could match.

    A shingle unique to one set lowers its similarity to every other set. The bound prunes texts
    that share only boilerplate, and outliers of a near-duplicate group, without comparing them.
    """
    shingle_counts = (
        shingle_sets.select("set_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("n_sets"), F.max("set_id").alias("set_id"))
    )
    unique_counts = (
        shingle_counts.where("n_sets = 1")
        .groupBy("set_id")
        .agg(count("*").alias("n_own"))
    )
    numerator, denominator = similarity.as_integer_ratio()
    max_size_expr = f"(n_shingles - coalesce(n_own, 0)) * {numerator + denominator} DIV {numerator} - n_shingles"
    return shingle_sets.join(unique_counts, "set_id", "left").select(
        "set_id", "node", "n_shingles", expr(max_size_expr).alias("largest_partner")
    )


def _assign_tiles(members: DataFrame, workspace: Workspace) -> tuple[DataFrame, int]:
    """Split buckets into blocks, assign a ``tile`` to each block pair, and count the output rows.

    A bucket's largest component gets its own blocks, which need not be compared with each other.
    """
    component_sizes = (
        members.groupBy(struct_grouping_key("key", "component"))
        .count()
        .select("group.*", "count")
    )
    n_main = col("n_main")
    n_others = col("n_others")
    n_main_blocks = ceil(n_main / BLOCK_ROWS)
    n_other_blocks = ceil(n_others / BLOCK_ROWS)
    buckets = workspace.save(
        _aggregate_by_bucket(
            component_sizes,
            max_by("component", struct("count", "component")).alias("main"),
            F.max("count").alias("n_main"),
            (F.sum("count") - F.max("count")).alias("n_others"),
        ).where(n_others > 0),
        n_tiled=F.sum(
            n_main * n_other_blocks + n_others * (n_other_blocks + n_main_blocks)
        ),
    )
    is_main = col("component") == col("main")
    set_hash = xxhash64("set_id")
    main_block_id = when(is_main, n_other_blocks + pmod(set_hash, n_main_blocks))
    n_paired_blocks = when(is_main, n_other_blocks).otherwise(
        n_other_blocks + n_main_blocks
    )
    replicated_df = (
        members.join(buckets.rows, "key")
        .withColumn("own", main_block_id.otherwise(pmod(set_hash, n_other_blocks)))
        .withColumn("met", explode(sequence(lit(0), n_paired_blocks - 1)))
    )
    tiled_df = replicated_df.select(
        xxhash64("key", least("own", "met"), greatest("own", "met")).alias("tile"),
        (col("own") <= col("met")).alias("is_left"),
        (col("own") >= col("met")).alias("is_right"),
        *("set_id", "node", "component", "n_shingles", "largest_partner"),
    )
    return tiled_df, buckets.figures["n_tiled"] or 0


def _search_tiles(
    tiles: pa.Table, index: HammingIndex, similarity: Fraction
) -> pa.Table:
    """Compare the left and right blocks of each tile, applying the cheapest filters first."""
    tiles = tiles.sort_by("tile")
    tile, node, component, size, max_match_size = (
        tiles[name].to_numpy()
        for name in ("tile", "node", "component", "n_shingles", "largest_partner")
    )
    signature = binary_to_matrix(tiles["signature"])
    parity = binary_to_matrix(tiles["parity"], np.uint64)
    left, right = (
        np.flatnonzero(tiles[side].to_numpy()) for side in ("is_left", "is_right")
    )
    right_starts = np.searchsorted(tile[right], tile[left])
    n_candidates = np.searchsorted(tile[right], tile[left], "right") - right_starts
    numerator, denominator = similarity.as_integer_ratio()
    pair_batches = [np.empty((0, 2), np.int64)]
    for batch_slice in stretches(n_candidates, PAIR_BATCH_SIZE):
        a = np.repeat(left[batch_slice], n_candidates[batch_slice])
        b = right[concat_ranges(right_starts[batch_slice], n_candidates[batch_slice])]
        mask = (
            (component[a] != component[b])
            & (size[a] <= max_match_size[b])
            & (size[b] <= max_match_size[a])
        )
        a, b = a[mask], b[mask]
        mask = index.are_close(signature[a], signature[b])
        a, b = a[mask], b[mask]
        parity_distance = np.bitwise_count(parity[a] ^ parity[b]).sum(
            axis=1, dtype=np.int64
        )
        mask = parity_distance * (denominator + numerator) <= (size[a] + size[b]) * (
            denominator - numerator
        )
        pair_batches.append(
            np.sort(np.column_stack([node[a[mask]], node[b[mask]]]), axis=1)
        )
    pairs = np.unique(np.concatenate(pair_batches), axis=0)
    return pa.table({"src": pairs[:, 0], "dst": pairs[:, 1]})
