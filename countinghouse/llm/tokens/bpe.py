"""Byte-level BPE encoding and decoding using a given rank table."""

from __future__ import annotations

import sys
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from countinghouse.llm.arrays import lengths_to_offsets
from countinghouse.llm.batches import (
    to_binary_array,
    flatten,
    to_python_list,
    with_kernel_columns,
)
from countinghouse.llm.tokens.merging import BpeMerger
from countinghouse.llm.tokens.vocabulary import PieceCache

# The pre-tokenization pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_UNASSIGNED_CHAR = "\uffff"


class ByteCodec:
    """Byte-level BPE codec. Encodes each ``pattern`` match independently, with no special tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        merger = BpeMerger(ranks)
        self._pattern = regex.compile(pattern)
        self._too_new = _build_unsupported_char_class()
        self._cache = PieceCache(
            lambda pieces: pa.array(merger.encode(to_python_list(pieces))), np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        matches = [self._pattern.findall(text) for text in texts.to_pylist()]
        for row in np.flatnonzero(pc.match_substring_regex(texts, self._too_new)):
            text = texts[row].as_py()
            masked = pc.replace_substring_regex(
                texts[row], self._too_new, _UNASSIGNED_CHAR
            ).as_py()
            matches[row] = [
                text[slice(*match.span())] for match in self._pattern.finditer(masked)
            ]
        pieces = pa.array(
            list(chain.from_iterable(matches)), pa.large_binary()
        ).dictionary_encode()
        offsets = lengths_to_offsets(list(map(len, matches)))
        ids, offsets = self._cache.encode(
            pieces.indices.to_numpy(), pieces.dictionary, offsets
        )
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("an id is null or not in the vocabulary")
        data, token_offsets = flatten(tokens)
        return to_binary_array(
            data, token_offsets[lengths_to_offsets(ids.value_lengths().to_numpy())]
        )


def encode(docs: DataFrame, codec: ByteCodec) -> DataFrame:
    """Add an ``ids`` column of token ids to ``docs``. Null or empty text gives an empty array."""
    return with_kernel_columns(
        docs, lambda texts: {"ids": codec.encode(texts)}, "ids array<int>"
    )


def decode(df: DataFrame, codec: ByteCodec) -> DataFrame:
    """Decode the ``ids`` column of ``df`` into a binary ``decoded`` column.

    The output is binary because a token sequence can end partway through a character. A null array
    is treated as empty, and an out-of-vocabulary id raises an error.
    """
    ids = coalesce(col("ids").cast("array<int>"), array())
    return with_kernel_columns(
        df, lambda ids: {"decoded": codec.decode(ids)}, "decoded binary", ids
    )


def round_trip(docs: DataFrame, codec: ByteCodec) -> DataFrame:
    """Compute ``decode(encode(docs))`` in one pass, for verifying that an encoding is lossless."""

    def encode_and_decode(texts: pa.Array) -> dict:
        ids = codec.encode(texts)
        return {"ids": ids, "decoded": codec.decode(ids)}

    return with_kernel_columns(
        docs, encode_and_decode, "ids array<int>, decoded binary"
    )


def _build_unsupported_char_class() -> str:
    """Build a character class of the letters and digits known to ``regex`` but not ``tiktoken``.

    The two libraries use different Unicode versions. Models are trained on ``tiktoken``'s
    pre-tokenization, so these characters must be split as if they were unassigned code points.
    """
    alnum_pattern = r"[\p{L}\p{N}]"
    regex_chars = "".join(
        regex.findall(f"{alnum_pattern}+", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "", pat_str=alnum_pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    unsupported = sorted(
        set(regex_chars) - set(bytes(encoding.encode_ordinary(regex_chars)).decode())
    )
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(unsupported), lambda item: ord(item[1]) - item[0]
        )
    )
    return (
        "["
        + "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs)
        + f"{_UNASSIGNED_CHAR}]"
    )
