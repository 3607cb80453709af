"""Hashed word and character n-gram features for a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from countinghouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    mix_hashes,
    segment_sums,
)
from countinghouse.llm.batches import to_python_list
from countinghouse.llm.words import hash_each, split_words

CHAR_NGRAM_SIZES = (2, 3, 4)
_REPEAT_BUCKET = 0


class SubwordBags:
    """Hash bucket features for every word in a batch of texts.

    Each word has three equally weighted components: its unigram, its bigram with the previous word,
    and the mean of its character n-grams. Averaging cannot capture repetition, so a bigram maps to
    a reserved bucket if the trigram ending at that word has already occurred in the same text.
    """

    def __init__(self, texts: pa.Array, n_buckets: int):
        words = split_words(texts)
        self._bounds = words.bounds
        self._numbers, vocabulary = words.numbered()
        word_hashes = hash_each(vocabulary)
        text_ids = offsets_to_segment_ids(words.bounds)
        char_ngrams, self._gram_bounds = _hash_char_ngrams(vocabulary)
        unigrams = word_hashes[self._numbers]
        has_previous = ~run_start_mask(text_ids)
        bigrams = mix_hashes(np.roll(unigrams, 1)) * has_previous + unigrams
        trigrams = mix_hashes(np.roll(bigrams, 1)) * has_previous + unigrams
        _, first_occurrences = np.unique(
            mix_hashes(trigrams) + text_ids.astype(np.uint64), return_index=True
        )
        self._words = _hash_to_bucket(word_hashes, n_buckets)
        self._grams = _hash_to_bucket(char_ngrams, n_buckets)
        self._pairs = np.full(len(bigrams), _REPEAT_BUCKET, np.int32)
        self._pairs[first_occurrences] = _hash_to_bucket(
            bigrams[first_occurrences], n_buckets
        )

    def means(self, vectors: np.ndarray) -> np.ndarray:
        """Return the weighted mean of each text's bucket ``vectors``, or zero if it has no words."""
        ngram_sums = segment_sums(vectors[self._grams], self._gram_bounds)
        word_vectors = (
            vectors[self._words] + ngram_sums / np.diff(self._gram_bounds)[:, None]
        )
        totals = segment_sums(
            word_vectors[self._numbers] + vectors[self._pairs], self._bounds
        )
        return totals / np.maximum(1, 3 * np.diff(self._bounds))[:, None]

    def shares(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and their weights in the mean computed by ``means``."""
        ngram_counts = np.diff(self._gram_bounds)
        for start, end in pairwise(self._bounds):
            word_ids, counts = np.unique(self._numbers[start:end], return_counts=True)
            ngram_buckets = self._grams[
                concat_ranges(self._gram_bounds[word_ids], ngram_counts[word_ids])
            ]
            ngram_weights = np.repeat(
                counts / ngram_counts[word_ids], ngram_counts[word_ids]
            )
            buckets, inverse = np.unique(
                np.concatenate(
                    [self._words[word_ids], ngram_buckets, self._pairs[start:end]]
                ),
                return_inverse=True,
            )
            weights = np.concatenate([counts, ngram_weights, np.ones(end - start)])
            yield buckets, (
                np.bincount(inverse, weights) / max(1, weights.sum())
            ).astype(np.float32)


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (mix_hashes(hashes) % np.uint64(n_buckets - 1)).astype(np.int32) + 1


def _hash_char_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-gram hashes of each space-padded word, and the per-word offsets."""
    padded_text = b" ".join([b"", *to_python_list(vocabulary), b""]).decode(
        errors="replace"
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    space_positions = np.flatnonzero(code_points == ord(" "))
    padded_lengths = np.diff(space_positions) + 1
    remaining_chars = (
        np.repeat(space_positions[1:], padded_lengths - 1)
        - np.arange(space_positions[-1])
        + 1
    )
    rolling_hash = np.zeros(len(code_points), np.uint64)
    hashes_by_length = {}
    for length in range(1, max(CHAR_NGRAM_SIZES) + 1):
        rolling_hash = hashes_by_length[length] = mix_hashes(
            rolling_hash + np.roll(code_points, 1 - length)
        )
    ngram_hashes = np.column_stack(
        [hashes_by_length[length][:-1] for length in CHAR_NGRAM_SIZES]
    )
    counts = sum(
        np.maximum(0, padded_lengths - length + 1) for length in CHAR_NGRAM_SIZES
    )
    return ngram_hashes[
        remaining_chars[:, None] >= CHAR_NGRAM_SIZES
    ], lengths_to_offsets(counts)
