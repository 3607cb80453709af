"""Grouping and removal of duplicate and near-duplicate documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id

from countinghouse.llm.batches import (
    matrix_to_binary,
    iter_slices,
    text_or_empty,
    with_kernel_columns,
)
from countinghouse.llm.dedup import buckets
from countinghouse.llm.dedup.hamming import HammingIndex
from countinghouse.llm.dedup.shingles import (
    intersection_size,
    compute_parity_bitmaps,
    compute_shingle_sets,
)
from countinghouse.llm.sieve import BloomFilter
from countinghouse.parameters import parse_decimal, validate_int
from countinghouse.plans.graphs.components import connected_components
from countinghouse.plans.graphs.edges import join_node_attribute
from countinghouse.plans.graphs.kernels import EDGES_PER_PIECE
from countinghouse.sources.scratch import (
    MaterializedTable,
    Workspace,
    materialize,
    read_union,
    save,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and index parameters for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``similarity``. The Hamming radius is chosen so that a pair exactly at the threshold is
    missed with probability at most ``miss_rate``; more similar pairs are missed far less often.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5
    signature_symbols: int = 128
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if not (0 < self.similarity <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("similarity and miss_rate must lie between 0 and 1")
        validate_int("shingle_words", self.shingle_words)
        validate_int("signature_symbols", self.signature_symbols, maximum=1000)
        validate_int("chunk_errors", self.chunk_errors, minimum=0, maximum=3)

    @property
    def threshold(self) -> Fraction:
        return Fraction(parse_decimal("similarity", self.similarity)).limit_denominator(
            10**6
        )

    @property
    def index(self) -> HammingIndex:
        return HammingIndex.for_similarity(
            self.similarity, self.miss_rate, self.signature_symbols, self.chunk_errors
        )


def find_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return only ``doc_id, n_shingles, component_id, kept`` for every input row.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Every match is verified on the full shingle sets. Identical sets are searched only once.

    Text that is null or has no words matches nothing. Rows that share an id are treated as one
    document, which can match on any of their texts. Null-id rows are kept, with a null component.
    """
    with Workspace() as workspace:
        return materialize(_build_duplicate_groups(docs, likeness, workspace))


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each group from ``find_duplicate_groups``.

    If that id has multiple rows, an arbitrary one is kept. All rows with a null id are kept.
    """
    with Workspace() as workspace:
        doc_counts = (
            _build_duplicate_groups(docs, likeness, workspace)
            .groupBy("doc_id", "kept")
            .count()
        )
        duplicates = save(doc_counts.where("NOT kept OR count > 1"))
    bloom_filter = BloomFilter(duplicates.rows, "doc_id", duplicates.n_rows)
    dropped_ids = duplicates.rows.where("NOT kept").select("doc_id")
    deduplicated_df = (
        bloom_filter.passing(docs)
        .dropDuplicates(["doc_id"])
        .join(dropped_ids, "doc_id", "left_anti")
    )
    return bloom_filter.stopped(docs).unionByName(deduplicated_df)


def _build_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long").alias("node"), text_or_empty().alias("text")
    )
    sketches = workspace.materialize(_with_signatures(texts, likeness))
    eligible_df = sketches.where("n_shingles > 0 AND node IS NOT NULL")
    signatures = workspace.save(
        eligible_df.groupBy("fingerprint", "signature").agg(F.min("node").alias("node"))
    )
    canonical_nodes = signatures.rows.select("fingerprint", col("node").alias("dst"))
    exact_matches = eligible_df.join(canonical_nodes, "fingerprint").select(
        col("node").alias("src"), "dst"
    )
    edge_tables = [
        workspace.save(exact_matches.where("src != dst")),
        *_find_duplicate_edges(signatures, texts, likeness, workspace),
    ]
    component = coalesce("component", "node")
    return sketches.join(
        _compute_components(edge_tables, workspace), "node", "left"
    ).select(
        col("node").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("node")).alias("kept"),
    )


def _find_duplicate_edges(
    signatures: MaterializedTable,
    texts: DataFrame,
    likeness: SimilarityConfig,
    workspace: Workspace,
) -> list[MaterializedTable]:
    """Return tables of verified edges with the same connectivity as the full similarity graph."""
    index = likeness.index
    members = buckets.find_candidate_buckets(signatures, index, workspace)
    nodes = workspace.save(buckets.compute_centralities(members))
    texts = workspace.materialize(_select_node_texts(nodes, texts, once=True))
    pairs = buckets.pair_with_bucket_centres(
        members, nodes.rows, signatures.rows, index
    )
    centre_edges = workspace.save(
        _confirmed(workspace.materialize(pairs), texts, likeness)
    )

    members = workspace.materialize(
        buckets.find_unresolved_members(
            members, _compute_components([centre_edges], workspace)
        )
    )
    nodes = workspace.save(members.select("node").distinct())
    if not nodes.n_rows:
        return [centre_edges]
    texts = workspace.materialize(_select_node_texts(nodes, texts))
    shingle_sets = workspace.materialize(_with_shingle_sets(texts, likeness))
    pairs = buckets.find_cross_component_pairs(
        members, shingle_sets, index, likeness.threshold, workspace
    )
    return [
        centre_edges,
        workspace.save(_confirmed(workspace.materialize(pairs), texts, likeness)),
    ]


def _select_node_texts(
    nodes: MaterializedTable, texts: DataFrame, once: bool = False
) -> DataFrame:
    prefiltered_df = BloomFilter(nodes.rows, "node", nodes.n_rows).passing(texts)
    return (prefiltered_df.distinct() if once else prefiltered_df).join(
        nodes.rows, "node", "left_semi"
    )


def _compute_components(
    edge_tables: list[MaterializedTable], workspace: Workspace
) -> DataFrame:
    # Larger partitions merge more of the graph locally, which reduces the number of iterations.
    n_partitions = sum(table.n_rows for table in edge_tables) // EDGES_PER_PIECE + 1
    return connected_components(
        read_union(edge_tables).coalesce(n_partitions), workspace
    )


def _with_signatures(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    index = likeness.index
    shingle_words = likeness.shingle_words

    def compute_sketches(batch: pa.Array) -> dict:
        shingle_sets = compute_shingle_sets(batch, shingle_words)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            "signature": matrix_to_binary(index.signatures(shingle_sets)),
        }

    output_ddl = "n_shingles long, fingerprint binary, signature binary"
    return with_kernel_columns(texts, compute_sketches, output_ddl).drop("text")


def _with_shingle_sets(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    index = likeness.index
    shingle_words = likeness.shingle_words

    def compute_features(batch: pa.Array) -> dict:
        shingle_sets = compute_shingle_sets(batch, shingle_words)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "shingles": [shingles.view(np.int64) for shingles in shingle_sets],
            "signature": matrix_to_binary(index.signatures(shingle_sets)),
            "parity": matrix_to_binary(compute_parity_bitmaps(shingle_sets)),
        }

    output_ddl = (
        "n_shingles long, shingles array<long>, signature binary, parity binary"
    )
    features_df = with_kernel_columns(texts, compute_features, output_ddl).drop("text")
    return features_df.withColumn("set_id", monotonically_increasing_id())


def _confirmed(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the candidate ``pairs`` whose full shingle sets meet the Jaccard threshold."""
    shingle_words = likeness.shingle_words
    threshold = likeness.threshold

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        n_shared = intersection_size(left, right)
        return n_shared > 0 and n_shared >= threshold * (
            len(left) + len(right) - n_shared
        )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch["src_text"]):
                shingle_sets = (
                    compute_shingle_sets(batch[text_col][batch_slice], shingle_words)
                    for text_col in ("src_text", "dst_text")
                )
                yield batch[batch_slice].select(["src", "dst"]).filter(
                    list(map(is_similar, *shingle_sets))
                )

    return join_node_attribute(pairs, texts, "text").mapInArrow(
        verify_pairs, "src long, dst long"
    )
