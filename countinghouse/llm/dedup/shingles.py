"""Word shingling and set sketches (MinHash signatures and parity bitmaps)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from countinghouse.llm.arrays import lengths_to_offsets, distinct, mix_hashes
from countinghouse.llm.words import split_words

PARITY_BITS = 2048


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct lower-cased word shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = split_words(texts, lower=True)
    hashes = np.append(words.hashes(), np.zeros(shingle_size, np.uint64))
    n_words = len(words.starts)
    remaining = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(n_words)
    shingles = np.zeros(n_words, np.uint64)
    for offset in range(shingle_size):
        shingles = mix_hashes(
            shingles + hashes[offset : offset + n_words] * (remaining > offset)
        )
    return [
        distinct(shingles[start : min(end, max(start + 1, end - shingle_size + 1))])
        for start, end in pairwise(words.bounds.tolist())
    ]


def compute_minhashes(shingle_sets: list[np.ndarray], n_hashes: int) -> np.ndarray:
    """Return each set's MinHash signature under ``n_hashes`` fixed random permutations."""
    offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
    non_empty = np.flatnonzero(np.diff(offsets))
    shingles = np.concatenate(shingle_sets).astype(np.uint32)
    multipliers = (
        np.random.RandomState(0).randint(1 << 32, size=n_hashes, dtype=np.uint32) | 1
    )
    signatures = np.zeros((len(shingle_sets), n_hashes), np.uint64)
    permuted = np.empty_like(shingles)
    for column, multiplier in enumerate(multipliers):
        np.multiply(shingles, multiplier, out=permuted)
        signatures[non_empty, column] = np.minimum.reduceat(
            permuted, offsets[non_empty]
        )
    return mix_hashes(signatures)


def compute_parity_bitmaps(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return a parity bitmap for each set, in which every shingle toggles one bit.

    The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
    """
    buckets = (
        (shingles % np.uint64(PARITY_BITS)).astype(np.intp) for shingles in shingle_sets
    )
    return np.array(
        [np.packbits(np.bincount(ids, minlength=PARITY_BITS) & 1) for ids in buckets]
    )


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the number of elements common to both sets."""
    return len(np.intersect1d(left, right, assume_unique=True))
