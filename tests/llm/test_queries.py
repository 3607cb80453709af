"""Tests for the built-in corpus queries on the sample corpus, edge-case rows and empty tables."""

import hashlib
import zlib

import duckdb
import pytest

from countinghouse.llm import queries
from countinghouse.llm.corpus import read_labels
from countinghouse.sql import load_reference_sql
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, write_corpus
from tests.support import assert_same_rows

PER_DOCUMENT_QUERIES = [
    "near_duplicate_groups",
    "quality_scores",
    "toxicity_scores",
    "language_model_scores",
    "quality_rule_verdicts",
    "licence_findings",
    "personal_data_spans",
    "byte_pair_round_trips",
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", ["near_duplicate_groups", "embedding_neighbours"])
def test_matches_reference_sql(spark, sample_dir, side_by_side, name):
    def check(name):
        conn = duckdb.connect()
        for table in ("documents", "embeddings"):
            conn.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{sample_dir}/{table}.parquet'"
            )
        expected = conn.sql(load_reference_sql(name))
        result_df = getattr(queries, name)(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())

    side_by_side(check)


@pytest.mark.parametrize(
    "query, column, fold, n_folds",
    [
        (queries.quality_scores, "quality", 2, 4),
        (queries.toxicity_scores, "toxic", 0, 5),
    ],
)
def test_accuracy_on_held_out_labels(
    spark, large_sample_dir, query, column, fold, n_folds
):
    labels_df = read_labels(spark, large_sample_dir, column)
    rows = query(spark, large_sample_dir).join(labels_df, "doc_id").collect()
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % n_folds == fold)
        for r in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.label == label
        ]
        assert sum(is_correct) > 0.9 * len(is_correct)


@pytest.mark.parametrize(
    "name", [*PER_DOCUMENT_QUERIES, "packed_pieces", "embedding_neighbours"]
)
def test_empty_tables_return_no_rows(spark, tmp_path, side_by_side, name):
    data_dir = write_corpus(tmp_path)

    def check(name):
        assert getattr(queries, name)(spark, data_dir).collect() == []

    side_by_side(check)


@pytest.mark.parametrize("name", PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_edge_case_document(
    spark, tmp_path_factory, side_by_side, name
):
    def check(name):
        for docs, data_dir in corpora:
            actual = collect_sorted(getattr(queries, name)(spark, data_dir))
            assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in docs]

    edge_case_docs = [
        (-1, "twice"),
        (-1, "twice"),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, None),
    ]
    label_rows = [
        (0, 1, 0),
        (0, 0, 1),
        (1, None, None),
        (None, 1, 1),
        (2, 1, 0),
        (5, 0, 1),
        (6, 1, 0),
    ]
    corpora = [
        (docs, write_corpus(tmp_path_factory.mktemp("corpus"), docs, label_rows))
        for docs in (edge_case_docs, [(0, None), (1, ""), (2, None)])
    ]
    side_by_side(check)


def test_digests_match_known_values(spark, tmp_path):
    # The addresses are synthetic.
    texts = ["Hello world", "é 192.0.2.1 a@example.org"]
    data_dir = write_corpus(tmp_path, list(enumerate(texts)))
    encoded = collect_sorted(queries.byte_pair_round_trips(spark, data_dir))[0]
    assert encoded == (0, 2, sha256("15496 995"), sha256("Hello world"))
    spans = "email:12:25,ip:2:11"
    assert collect_sorted(queries.personal_data_spans(spark, data_dir)) == [
        (0, 0, 0, 0, 0, sha256(""), ""),
        (1, 1, 1, 0, 0, sha256(spans), spans),
    ]
