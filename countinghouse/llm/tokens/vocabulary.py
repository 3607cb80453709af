"""Tokenizer file loading, and a cache to encode each distinct word only once per task."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from countinghouse.llm.batches import flatten
from countinghouse.llm.words import BinaryArrayBuilder, WordIndex, WordBatch

CACHE_BYTES = 64 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file does not need to be accessible from executors.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file. Each line holds a Base64 token and its rank, which is also its id."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class PieceCache:
    """Caches the packed ids that ``encode_fn`` returns for text pieces, up to ``CACHE_BYTES``."""

    def __init__(self, encode_fn: Callable[[pa.Array], pa.Array], dtype: type):
        self._encode, self._dtype = encode_fn, dtype
        self._index = WordIndex()
        self._packed = BinaryArrayBuilder()

    def encode(
        self, pieces: np.ndarray, dictionary: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, given ``pieces`` as indices into ``dictionary``."""
        if self._index.words.values.nbytes + self._packed.values.nbytes > CACHE_BYTES:
            self._index, self._packed = WordIndex(), BinaryArrayBuilder()
        cache_indices = self._index.find(dictionary)
        if len(misses := dictionary.filter(cache_indices < 0)):
            self._packed.extend(self._encode(misses))
            cache_indices[cache_indices < 0] = self._index.add(misses)
        ids, piece_offsets = flatten(
            self._packed.values.take(cache_indices).take(pieces), self._dtype
        )
        return ids, piece_offsets[offsets]

    def encode_words(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        return self.encode(*words.numbered(), words.bounds)
