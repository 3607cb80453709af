"""Subword tokenization for the attention model."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from countinghouse.llm.batches import (
    to_binary_array,
    flatten,
    to_python_list,
    with_kernel_columns,
)
from countinghouse.llm.tokens.vocabulary import PieceCache
from countinghouse.llm.words import WordBatch, split_words

# Never matches across word boundaries, and splits long words to keep BPE merges cheap.
_PRETOKENIZE_PATTERN = r" ?\p{L}{1,32}| ?[^ \p{L}]{1,32}"


class SubwordTokenizer:
    """A byte-level BPE tokenizer built from merge ranks, with an extra end-of-text id."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self.n_ids = max(ranks.values()) + 2
        self._dtype = np.min_scalar_type(self.n_ids)
        self.unpack = partial(flatten, dtype=self._dtype)

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Add packed ``ids``: the lower-cased, space-prefixed words followed by end-of-text."""
        encode = self.encoder()
        return with_kernel_columns(
            docs_df,
            lambda texts: {"ids": encode(split_words(texts, lower=True))},
            "ids binary",
        )

    def encoder(self) -> Callable[[WordBatch], pa.Array]:
        """Return a function that applies the same encoding as ``encode`` inside a task."""
        dtype, end_id = self._dtype, self.n_ids - 1
        encoding = tiktoken.Encoding(
            "subwords",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        is_word_start = np.zeros(self.n_ids, bool)
        is_word_start[
            [rank for token, rank in self._ranks.items() if token[:1] == b" "]
        ] = True

        def encode_words(words: pa.Array) -> pa.Array:
            joined = b" ".join([b"", *to_python_list(words)])
            ids = encoding.encode_to_numpy(joined.decode(errors="replace"))
            offsets = np.append(np.flatnonzero(is_word_start[ids]), len(ids))
            return to_binary_array(ids.astype(dtype), offsets)

        cache = PieceCache(encode_words, dtype)

        def encode_texts(words: WordBatch) -> pa.Array:
            ids, offsets = cache.encode_words(words)
            return to_binary_array(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )

        return encode_texts
