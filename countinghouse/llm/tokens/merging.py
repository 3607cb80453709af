"""Byte-pair merging with a segment tree over the byte positions of each piece.

Each leaf stores ``rank * n_leaves + position`` for the pair starting at that position, so the root
is the leftmost lowest-ranked pair. A merge updates three leaves: the merged token, its active left
neighbour, and the removed right token. Each update propagates to the root, so a piece of n bytes
takes O(n log n) time.
"""

from __future__ import annotations

import numpy as np

from countinghouse.llm.arrays import lengths_to_offsets
from countinghouse.llm.batches import to_binary_array, to_python_list

# Vectorized merging needs at least this many pieces to amortize the overhead of each NumPy call.
_MIN_VECTORIZED_PIECES = 16
_POSITION_BATCH_SIZE = 1 << 16


class BpeMerger:
    """Applies the BPE merges defined by a rank table, which must contain all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._none = max(ranks.values()) + 1
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*pairs, (2**63 - 1, self._none)]
        ).T.copy()

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Encode each piece as packed 32-bit token ids. A piece in the vocabulary is never split."""
        packed_ids: list = [None] * len(pieces)
        indices_by_size: dict[int, list[int]] = {}
        for index, piece in enumerate(pieces):
            if piece in self._ranks:
                packed_ids[index] = self._ranks[piece].to_bytes(4, "little")
            else:
                indices_by_size.setdefault(1 << len(piece).bit_length(), []).append(
                    index
                )
        for n_leaves, indices in indices_by_size.items():
            batch_size = _POSITION_BATCH_SIZE // n_leaves + 1
            for start in range(0, len(indices), batch_size):
                batch = indices[start : start + batch_size]
                for index, ids in zip(
                    batch, self._merge([pieces[i] for i in batch], n_leaves)
                ):
                    packed_ids[index] = ids
        return packed_ids

    def _merge(self, pieces: list[bytes], n_leaves: int) -> list[bytes]:
        if len(pieces) >= _MIN_VECTORIZED_PIECES:
            return self._merge_in_step(pieces, n_leaves)
        return [self._merge_alone(piece, n_leaves) for piece in pieces]

    def _merge_alone(self, piece: bytes, n_leaves: int) -> bytes:
        ranks = self._ranks
        sentinel = self._none
        length = len(piece)
        next_pos = list(range(1, length + 2))
        prev_pos = list(range(-1, length))
        tree = [sentinel * n_leaves] * (2 * n_leaves)

        def update_leaf(position: int, rank: int) -> None:
            node = n_leaves + position
            tree[node] = rank * n_leaves + position
            while node := node >> 1:
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update_pair_rank(position: int) -> None:
            end = next_pos[next_pos[position]]
            update_leaf(
                position,
                ranks.get(piece[position:end], sentinel) if end <= length else sentinel,
            )

        for position in range(length):
            update_pair_rank(position)
        while tree[1] < sentinel * n_leaves:
            position = tree[1] % n_leaves
            update_leaf(next_pos[position], sentinel)
            next_pos[position] = next_pos[next_pos[position]]
            prev_pos[next_pos[position]] = position
            update_pair_rank(position)
            if position:
                update_pair_rank(prev_pos[position])
        ids, position = [], 0
        while position < length:
            ids.append(ranks[piece[position : next_pos[position]]])
            position = next_pos[position]
        return np.array(ids, "<i4").tobytes()

    def _merge_in_step(self, pieces: list[bytes], n_leaves: int) -> list[bytes]:
        """Merge pieces in a vectorized loop, with one tree per row and one merge per row per pass.

        Every row ends in padding that cannot be merged, so the rows can share one flat array.
        """
        sentinel, n_pieces = self._none, len(pieces)
        is_byte = np.arange(n_leaves) < np.fromiter(map(len, pieces), np.int64)[:, None]
        ids = np.full(n_pieces * n_leaves, sentinel)
        ids[is_byte.ravel()] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        next_pos = np.arange(len(ids)) + 1
        prev_pos = np.arange(len(ids)) - 1

        trees = np.full((n_pieces, 2 * n_leaves), sentinel * n_leaves)
        byte_pos = np.flatnonzero(is_byte)
        trees[:, n_leaves:][is_byte] = (
            self._rank(ids[byte_pos], ids[byte_pos + 1]) * n_leaves
            + byte_pos % n_leaves
        )
        depth = n_leaves.bit_length() - 1
        for width in (n_leaves >> level for level in range(1, depth + 1)):
            children = trees[:, 2 * width : 4 * width]
            trees[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        nodes = trees.ravel()
        active_rows = np.arange(n_pieces)
        while len(
            active_rows := active_rows[trees[active_rows, 1] < sentinel * n_leaves]
        ):
            merged_ids, position = np.divmod(trees[active_rows, 1], n_leaves)
            merge_pos = active_rows * n_leaves + position
            removed_pos = next_pos[merge_pos]
            ids[merge_pos], ids[removed_pos] = merged_ids, sentinel
            next_pos[merge_pos] = next_pos[removed_pos]
            prev_pos[next_pos[merge_pos]] = merge_pos
            update_pos = np.concatenate([merge_pos, prev_pos[merge_pos[position > 0]]])
            ranks = np.append(
                self._rank(ids[update_pos], ids[next_pos[update_pos]]), ids[removed_pos]
            )
            row, position = np.divmod(np.append(update_pos, removed_pos), n_leaves)
            tree_offset = row * 2 * n_leaves
            node = n_leaves + position
            nodes[tree_offset + node] = ranks * n_leaves + position
            for _ in range(depth):
                left_child = tree_offset + (node & ~1)
                node >>= 1
                nodes[tree_offset + node] = np.minimum(
                    nodes[left_child], nodes[left_child + 1]
                )

        is_token = ids != sentinel
        offsets = lengths_to_offsets(is_token.reshape(n_pieces, n_leaves).sum(axis=1))
        return to_python_list(to_binary_array(ids[is_token].astype("<i4"), offsets))

    def _rank(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pair_keys = left_ids << 32 | right_ids
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], self._none
        )
