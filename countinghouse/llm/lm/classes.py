"""The count-based component of a class-factored softmax (Goodman, 2001).

A softmax over 50,000 tokens would cost a hundred times as much as the rest of the network. Instead,
the network predicts one of a few token classes, and probabilities within a class come from bigram
counts. The same counts provide the softmax bias, so the network only has to learn the contribution
of the longer context.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_CLUSTERING_STEPS = 12


@dataclass(frozen=True)
class TokenClasses:
    """Maps tokens to slots (rows of the embedding table) and slots to output classes."""

    slot_of: np.ndarray
    share_of_slot: np.ndarray
    class_of: np.ndarray
    class_priors: np.ndarray
    slot_shares: np.ndarray

    @classmethod
    def from_counts(
        cls, token_counts: np.ndarray, bigram_counts: np.ndarray, n_classes: int
    ) -> TokenClasses:
        """Build the classes from token counts and slot bigram counts, indexed ``[previous, next]``."""
        token_to_slot = assign_slots(token_counts, len(bigram_counts))
        slot_totals = (
            np.bincount(token_to_slot, token_counts + 0.5, len(bigram_counts)) + 1e-9
        )
        # Witten-Bell smoothing: slots with more distinct successors give more weight to unseen ones.
        smoothed = (
            bigram_counts
            + (np.count_nonzero(bigram_counts, axis=1)[:, None] + 1)
            * slot_totals
            / slot_totals.sum()
        )
        slot_to_class = _cluster_slots(smoothed, n_classes)
        class_totals = smoothed @ np.eye(n_classes)[slot_to_class]
        return cls(
            token_to_slot,
            (token_counts + 0.5) / slot_totals[token_to_slot],
            slot_to_class,
            (class_totals / class_totals.sum(axis=1, keepdims=True)).astype(np.float32),
            (smoothed / class_totals[:, slot_to_class]).astype(np.float32, order="C"),
        )

    def share_of_class(self, previous_slots: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the probability of each token given its class and the previous slot."""
        bigram_ids = previous_slots * len(self.class_of) + self.slot_of.take(ids)
        return self.slot_shares.take(bigram_ids) * self.share_of_slot.take(ids)


def assign_slots(token_counts: np.ndarray, n_slots: int) -> np.ndarray:
    """Give the most frequent tokens dedicated slots; the rest share the last quarter of the slots."""
    rank = np.argsort(np.argsort(-token_counts, kind="stable"))
    n_shared = max(1, n_slots // 4)
    return np.where(
        rank < n_slots - n_shared, rank, n_slots - 1 - rank % n_shared
    ).astype(np.int32)


def _cluster_slots(bigram_counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Cluster slots by their predecessor distributions, using k-means with cross-entropy.

    The most frequent slots are pinned to separate classes, since the network gains most from
    distinguishing them.
    """
    centroids = bigram_counts[:, np.arange(n_classes) % len(bigram_counts)]
    for _ in range(_CLUSTERING_STEPS):
        slot_to_class = (
            bigram_counts.T @ np.log(centroids / centroids.sum(axis=0))
        ).argmax(axis=1)
        slot_to_class[:n_classes] = np.arange(min(n_classes, len(bigram_counts)))
        centroids = bigram_counts @ np.eye(n_classes)[slot_to_class] + 1e-9
    return slot_to_class.astype(np.int32)
