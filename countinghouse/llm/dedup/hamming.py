"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over b-bit MinHash signatures."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

from countinghouse.llm.dedup.shingles import compute_minhashes

SYMBOL_BITS = 8


@dataclass(frozen=True)
class HammingIndex:
    """Index in which signatures within Hamming distance ``radius`` always share a bucket key.

    Each signature is split into enough chunks that, by the pigeonhole principle, at least one has
    at most ``chunk_errors`` mismatched symbols. Each combination of that many positions in a chunk
    produces one key: the hash of the chunk's remaining symbols.
    """

    n_symbols: int
    radius: int
    chunk_errors: int

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float, n_symbols: int, chunk_errors: int
    ) -> HammingIndex:
        """Build the smallest-radius index that meets ``miss_rate`` at this Jaccard similarity."""
        mismatch_prob = (1 - similarity) * (1 - 2.0**-SYMBOL_BITS)
        tail_prob = 0.0
        for radius in range(n_symbols, -1, -1):
            n_combinations = comb(n_symbols, radius)
            tail_prob += (
                n_combinations
                * mismatch_prob**radius
                * (1 - mismatch_prob) ** (n_symbols - radius)
            )
            if tail_prob > miss_rate:
                break
        index = cls(n_symbols, radius, chunk_errors)
        if n_symbols // index.n_chunks <= chunk_errors:
            raise ValueError(
                f"a similarity of {similarity} is too low for this signature"
            )
        return index

    @property
    def n_chunks(self) -> int:
        return self.radius // (self.chunk_errors + 1) + 1

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set: the lowest ``SYMBOL_BITS`` bits of each MinHash value."""
        return compute_minhashes(shingle_sets, self.n_symbols).astype(np.uint8)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit bucket keys per signature."""
        rng = np.random.RandomState(1)
        symbols = np.ascontiguousarray(signatures.T).astype(np.uint64) + np.uint64(1)
        keys = [
            rng.randint(1 << 64, size=len(positions), dtype=np.uint64)
            @ symbols[list(positions)]
            for chunk in np.array_split(np.arange(self.n_symbols), self.n_chunks)
            for positions in combinations(chunk, len(chunk) - self.chunk_errors)
        ]
        return np.column_stack(keys).view(np.int64)

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each row-wise pair of signatures is within the Hamming radius."""
        return np.count_nonzero(left != right, axis=1) <= self.radius
