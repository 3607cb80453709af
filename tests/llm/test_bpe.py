"""Tests for byte-pair encoding, using tiktoken as the reference implementation."""

import sys
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import lit

from countinghouse.llm.queries import BYTE_RANKS
from countinghouse.llm.tokens import vocabulary
from countinghouse.llm.tokens.bpe import SPLIT_PATTERN, ByteCodec, decode, encode
from countinghouse.llm.tokens.merging import BpeMerger
from countinghouse.llm.tokens.vocabulary import read_ranks, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_sorted, junk, prose


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(BYTE_RANKS))


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks):
    noise = "".join(Random(0).choices("abcdeé字", k=30_000))
    texts = (
        EDGE_CASE_TEXTS * 2
        + [junk(n) for n in range(9)]
        + [prose(0, 200_000), noise, " " * 9_000]
    )
    codec = ByteCodec(ranks)
    docs_df = documents(spark, texts).withColumns({"ids": lit(1), "decoded": lit(2)})
    rows = collect_sorted(decode(encode(docs_df, codec), codec))
    assert [row.ids for row in rows] == list(
        map(make_reference_encoder(ranks), (text or "" for text in texts))
    )
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]


def test_pretokenization_matches_tiktoken_across_unicode(ranks):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    characters = characters[:0x34000] + characters[0x34000::97]
    offsets = range(0, len(characters), 256)
    texts = [
        "".join(f"{c}'s" for c in characters[offset : offset + 256])
        for offset in offsets
    ]
    assert ByteCodec(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(ranks), texts)
    )


@pytest.mark.parametrize("seed", range(5))
def test_batched_and_single_encoding_merge_leftmost_lowest_rank_pair(seed):
    rng = Random(seed)
    tokens = [
        bytes(token) for size in (2, 3, 4) for token in product(b"ab", repeat=size)
    ]
    tokens = [*(bytes([byte]) for byte in range(256)), *rng.sample(tokens, 18)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    pieces = [bytes(rng.choices(b"ab", k=rng.randint(1, 70))) for _ in range(600)]
    merger = BpeMerger(ranks)
    reference_encode = make_reference_encoder(ranks, ".+")
    expected = [
        np.array(reference_encode(piece.decode()), "<i4").tobytes() for piece in pieces
    ]
    assert merger.encode(pieces) == expected
    assert [merger.encode([piece])[0] for piece in pieces] == expected


def test_full_cache_does_not_affect_encoding(ranks, monkeypatch):
    monkeypatch.setattr(vocabulary, "CACHE_BYTES", 2_000)
    codec = ByteCodec(ranks)
    texts = [prose(n) for n in range(20)]
    actual = [codec.encode(pa.array([text])).to_pylist()[0] for text in texts]
    assert actual == list(map(make_reference_encoder(ranks), texts))


def test_decode_returns_empty_for_null_array_and_rejects_invalid_ids(spark, ranks):
    codec = ByteCodec(ranks)
    assert (
        decode(spark.range(1).withColumn("ids", lit(None)), codec).first().decoded
        == b""
    )
    for invalid_id in (len(ranks), -1, None):
        with pytest.raises(IndexError):
            codec.decode(pa.array([[1, invalid_id]]))
