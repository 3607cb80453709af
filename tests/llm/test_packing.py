"""Tests for chunking against the tokenizer and packing against sequential best-fit decreasing."""

from bisect import bisect_left, insort
from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from countinghouse.functions.frames import create_literal_df
from countinghouse.llm.tokens import packing
from countinghouse.llm.tokens.packing import assemble_sequences, pack_sequences
from countinghouse.llm.tokens.pieces import tokenize_into_pieces
from countinghouse.llm.tokens.vocabulary import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, junk, prose


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(spark, lengths, capacity):
    """Pack pieces of the given lengths, validate the packing and return the sequence count."""
    pieces_df = create_literal_df(
        spark, id=range(len(lengths)), length=lengths, offset=lengths
    ).repartition(3)
    rows = pack_sequences(pieces_df, capacity).collect()
    sequences = defaultdict(list)
    assert sorted((row.id, row.length) for row in rows) == list(enumerate(lengths))
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for sequence_rows in sequences.values():
        *offsets, total = accumulate((row.length for row in sequence_rows), initial=0)
        assert [row.offset for row in sequence_rows] == offsets and total <= capacity
    return len(sequences)


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_tokenizer_ids_chunked_by_capacity(spark, file_name):
    texts = (
        EDGE_CASE_TEXTS
        + [junk(0), junk(1), prose(0, 20_000)]
        + ["a " * n for n in (62, 63, 64, 127)]
    )
    path = resolve_tokenizer_path(file_name)
    expected = []
    tokenizer = Tokenizer.from_file(str(path))
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 64)):
            piece_ids = ids[start : start + 64]
            expected.append(
                (doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes())
            )
    docs_df = documents(spark, texts).withColumns({"pieces": lit(1), "length": lit(2)})
    assert sorted(tokenize_into_pieces(docs_df, path, 64).collect()) == expected


def test_mixed_lengths_pack_within_one_sequence_of_best_fit_decreasing(spark):
    rng = Random(0)
    lengths = [int(rng.lognormvariate(6.3, 1)) % 2048 + 1 for _ in range(3_000)]
    assert (
        count_sequences(spark, lengths, 2048) <= best_fit_decreasing(lengths, 2048) + 1
    )


def test_assigns_piece_to_best_fitting_sequence(spark):
    assert count_sequences(spark, [10, 8, 7, 6, 4, 3, 2], 10) == 4


def test_skewed_lengths_are_split_and_packed_in_few_iterations(
    spark, tiny_groups, monkeypatch
):
    original_sweep, calls = packing._sweep, []
    monkeypatch.setattr(
        packing, "_sweep", lambda *args: calls.append(1) or original_sweep(*args)
    )
    lengths = [1] * 9_000 + [700] * 40
    assert count_sequences(spark, lengths, 2048) == best_fit_decreasing(lengths, 2048)
    assert len(calls) <= 3


def test_sequences_include_duplicate_and_null_id_rows(spark):
    docs_df = documents(spark, ["a b c", "a b c", None, "d " * 9], [1, 1, None, 2])
    packed_df = pack_sequences(
        tokenize_into_pieces(docs_df, resolve_tokenizer_path("word_bpe_49k.json"), 8), 8
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    assert (
        sorted(piece.length for piece in pieces) == [1, 2, 4, 4, 8]
        and len(sequences) == 3
    )
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_sequences(create_literal_df(spark, length=[3, length]), 8)
