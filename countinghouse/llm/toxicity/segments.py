"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import numpy as np


def find_maximal_segments(
    scores: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first index, last index and total of each maximal segment.

    ``scores`` holds concatenated sequences, delimited by ``offsets``. The maximal segments are the
    highest-scoring segment of each sequence and, recursively, those to its left and right while the
    total is positive. Segments start and end on positive scores, so only those are visited.
    """
    positive_idx = np.flatnonzero(scores > 0)
    end_sums = np.cumsum(scores)[positive_idx]
    columns = (
        np.searchsorted(offsets, positive_idx, "right"),
        positive_idx,
        end_sums - scores[positive_idx],
        end_sums,
    )
    segments = []
    for _, positives in groupby(
        zip(*(column.tolist() for column in columns)), itemgetter(0)
    ):
        segments += _scan(positives)
    first, last, totals = zip(*segments) if segments else ((), (), ())
    return (
        np.array(first, np.int64),
        np.array(last, np.int64),
        np.array(totals, np.float64),
    )


def _scan(positives) -> list[tuple[int, int, float]]:
    """Merge the positive scores of one sequence into maximal segments.

    Each candidate segment stores the cumulative sums at its start and end, and the index of the
    nearest earlier segment with a lower starting sum.
    """
    segments: list[tuple[int, int, float, float, int]] = []
    for _, last, start_sum, end_sum in positives:
        first, prev_idx = last, len(segments) - 1
        while prev_idx >= 0:
            prev_first, _, prev_start_sum, prev_end_sum, prev_link = segments[prev_idx]
            if prev_start_sum < start_sum:
                if prev_end_sum >= end_sum:
                    break
                first, start_sum = prev_first, prev_start_sum
                del segments[prev_idx:]
            prev_idx = prev_link
        segments.append((first, last, start_sum, end_sum, prev_idx))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in segments
    ]
