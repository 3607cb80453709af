"""End-to-end tests for the corpus pipeline. All PII is synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from countinghouse.llm.corpus import read_documents
from countinghouse.llm.queries import PACKING_TOKENIZER
from countinghouse.llm.tokens.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    collect_sorted,
    junk,
    prose,
    write_corpus,
)

FILTER_STAGES = dict(corpus_pipeline.STAGES[:-1])


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_docs = {n: prose(n, 120) for n in range(60)}
    junk_docs = {n: junk(n) for n in range(60, 90)}
    unlabelled_docs = {
        100: None,
        101: "too short",
        102: clean_docs[1],
        103: replace_random_words(clean_docs[2], 1, 0),
    }
    unlabelled_docs |= {104: junk(300), 105: f"{prose(105)} jo@example.org"}
    label_rows = [(n, int(n in clean_docs), 0) for n in range(90)]
    data_dir = write_corpus(
        tmp_path,
        [*(clean_docs | junk_docs | unlabelled_docs).items(), (0, clean_docs[0])],
        label_rows,
    )

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    expected = clean_docs | {105: f"{prose(105)} [EMAIL]"}
    pieces = collect_sorted(corpus_pipeline.run(spark, data_dir))
    assert [
        (piece.doc_id, np.frombuffer(piece.ids, "<u4").tolist()) for piece in pieces
    ] == [
        (doc_id, [*tokenizer.encode(text).ids, 0]) for doc_id, text in expected.items()
    ]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("name", FILTER_STAGES)
def test_stages_preserve_edge_case_rows_and_extra_columns(
    spark, tmp_path, side_by_side, name
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, prose(0)),
        (50, prose(0)),
        (None, prose(1)),
    ]
    data_dir = write_corpus(tmp_path, rows, [(50, 1, 0), (12, 0, 0)])
    conflicting_cols = [
        "kept",
        "score",
        "predicted",
        "spans",
        "document",
        "n_words",
        "node",
        "a.b",
    ]
    docs_df = read_documents(spark, data_dir).withColumns(
        dict.fromkeys(conflicting_cols, lit("mine"))
    )
    docs_df = docs_df.select(
        "lang", *(f"`{name}`" for name in docs_df.columns if name != "lang")
    )

    def check(name):
        result_df = FILTER_STAGES[name](spark, docs_df, data_dir)
        assert result_df.dtypes == docs_df.dtypes
        output_rows = set(result_df.collect())
        assert output_rows <= set(docs_df.collect()) and {50, None} <= {
            row.doc_id for row in output_rows
        }

    side_by_side(check)


def test_redaction_updates_n_chars(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [(1, "é jo@example.org")])
    (row,) = corpus_pipeline.redact(
        spark, read_documents(spark, data_dir), data_dir
    ).collect()
    assert (row.text, row.n_chars) == ("é [EMAIL]", 9)
