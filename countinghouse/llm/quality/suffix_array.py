"""Suffix arrays and repeat detection for a batch of word sequences, using linear memory."""

from __future__ import annotations

import numpy as np

from countinghouse.llm.arrays import offsets_to_segment_ids, run_start_mask

_COMPARISON_BATCH_SIZE = 1 << 20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions in sorted order. The last symbol must be a unique sentinel.

    Uses prefix doubling, where each iteration sorts only the suffixes that are still tied.
    """
    n = len(symbols)
    suffix_array = np.arange(n)
    rank = np.empty(n, np.int64)
    tied_indices = np.arange(n)
    keys = symbols
    prefix_length = 1
    while len(tied_indices):
        sort_order = np.argsort(keys)
        suffix_array[tied_indices] = suffixes = suffix_array[tied_indices][sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(tied_indices * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied_indices = tied_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * n + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its ``suffix_array`` predecessor.

    If both suffixes are preceded by the same symbol, the LCP is one less than at the previous text
    position. Only the remaining (irreducible) values are computed by comparison, and they sum to
    O(n log n) (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    n = len(symbols)
    positions = np.arange(n)
    prev_suffix = np.empty(n, np.int64)
    prev_suffix[suffix_array] = np.roll(suffix_array, 1)
    is_left_maximal = np.roll(symbols, 1) != symbols[prev_suffix - 1]
    active = np.flatnonzero(is_left_maximal & (symbols == symbols[prev_suffix]))
    lcp, width = np.zeros(n, np.int64), 1
    while len(active):
        width = max(1, min(2 * width, _COMPARISON_BATCH_SIZE // len(active)))
        offsets = lcp[active, None] + np.arange(width)
        window = symbols.take(active[:, None] + offsets, mode="clip")
        is_equal = window == symbols.take(
            prev_suffix[active, None] + offsets, mode="clip"
        )
        all_equal = is_equal.all(axis=1)
        lcp[active] += np.where(all_equal, width, is_equal.argmin(axis=1))
        active = active[all_equal]
    return (np.maximum.accumulate(positions + lcp) - positions)[suffix_array]


def compute_repeat_lengths(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeat starting at each word, within that word's text.

    This equals the depth of the innermost LCP interval containing the word's suffix. Each text
    gets a disjoint alphabet and its own sentinel, so repeats never match across texts.
    """
    n_texts = len(offsets) - 1
    text_ids = offsets_to_segment_ids(offsets)
    alphabet_size = int(word_ids.max(initial=0)) + 2
    symbols = np.repeat(np.arange(n_texts) * alphabet_size, np.diff(offsets) + 1)
    word_positions = np.arange(len(word_ids)) + text_ids
    symbols[word_positions] += word_ids + 1
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    depths = np.empty(len(symbols), np.int64)
    depths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    return depths[word_positions]


def repeat_coverage_mask(lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the words covered by a maximal repeat of at least ``min_length`` words."""
    positions = np.arange(len(lengths))
    return (
        np.maximum.accumulate((positions + lengths) * (lengths >= min_length))
        > positions
    )
