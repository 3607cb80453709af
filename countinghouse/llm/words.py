"""Vectorised tokenization of text batches, without creating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from countinghouse.llm.arrays import lengths_to_offsets, concat_ranges, mix_hashes
from countinghouse.llm.batches import to_binary_array, flatten

WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_COUNT_BYTES = 24 << 20
_MAX_BUFFERED_ROWS = 1 << 16


@dataclass
class WordBatch:
    """The words of a batch of texts, in order.

    ``data`` is the concatenated UTF-8 of all texts. ``text_bounds``, ``starts`` and ``ends`` are
    byte offsets into it. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``.
    """

    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    values: pa.Array
    _encoded: pa.DictionaryArray | None = None

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their ids and the vocabulary."""
        if self._encoded is None:
            self._encoded = self.values.dictionary_encode()
        return self._encoded.indices.to_numpy(), self._encoded.dictionary

    def hashes(self) -> np.ndarray:
        word_ids, vocabulary = self.numbered()
        return hash_each(vocabulary)[word_ids]

    def in_code_points(self, *byte_offsets: np.ndarray) -> list[np.ndarray]:
        """Convert arrays of byte offsets into ``data`` to code point offsets."""
        continuations = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        return [
            offsets - np.searchsorted(continuations, offsets)
            for offsets in byte_offsets
        ]

    def spans(
        self, first: np.ndarray, last: np.ndarray, **fields: np.ndarray
    ) -> pa.ListArray:
        """Convert sorted word ranges to a list per text of ``start``, ``end`` and ``fields``.

        Offsets are in code points from the start of the text, and ``end`` is exclusive.
        """
        text_ids = np.searchsorted(self.bounds, first, "right") - 1
        text_starts, starts, ends = self.in_code_points(
            self.text_bounds[text_ids], self.starts[first], self.ends[last]
        )
        columns = {"start": starts - text_starts, "end": ends - text_starts, **fields}
        items = pa.StructArray.from_arrays(list(columns.values()), list(columns))
        return pa.ListArray.from_arrays(np.searchsorted(first, self.bounds), items)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> WordBatch:
    """Split ``texts`` into words on runs of the ASCII ``separators``.

    ``lower`` lower-cases ASCII letters only.
    """
    contents, text_offsets = flatten(texts)
    data = contents.tobytes().lower() if lower else contents.tobytes()
    is_word_byte = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    word_bytes = np.frombuffer(data.translate(None, separators), np.uint8)
    values = to_binary_array(word_bytes, lengths_to_offsets(ends - starts))
    return WordBatch(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets), values
    )


def hash_each(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value, stable across processes. Reads 8-byte blocks."""
    contents, offsets = flatten(values)
    padded = np.append(contents, np.zeros(8, np.uint8))
    sliding_blocks = np.ndarray(len(contents) + 1, "<u8", padded, strides=1)
    n_blocks = np.diff(offsets) // 8 + 1
    starts = np.repeat(offsets[:-1], n_blocks) + 8 * concat_ranges(0, n_blocks)
    remaining = np.repeat(offsets[1:], n_blocks) - starts
    blocks = sliding_blocks[starts] & _PREFIX_BYTE_MASKS.take(remaining, mode="clip")
    mixed = mix_hashes(
        mix_hashes(mix_hashes(blocks) + mix_hashes(remaining.view(np.uint64)))
    )
    return np.add.reduceat(mixed, lengths_to_offsets(n_blocks)[:-1])


class BinaryArrayBuilder:
    """An append-only binary array, backed by a data buffer and an offsets buffer."""

    def __init__(self) -> None:
        self._contents = np.empty(0, np.uint8)
        self._bounds = np.zeros(1, np.int64)
        self._count = 0

    @property
    def values(self) -> pa.Array:
        return to_binary_array(self._contents, self._bounds[: self._count + 1])

    def extend(self, values: pa.Array) -> None:
        contents, offsets = flatten(values)
        size = self._bounds[self._count]
        self._contents = _write_to_buffer(self._contents, size, contents)
        self._bounds = _write_to_buffer(self._bounds, self._count, size + offsets)
        self._count += len(values)


class WordIndex:
    """Maps binary values to insertion-order ids, in a quarter of a dict's time and memory."""

    def __init__(self) -> None:
        self.words = BinaryArrayBuilder()
        self._hashes = np.empty(0, np.uint64)
        self._numbers = np.empty(0, np.int32)

    def add(self, words: pa.Array) -> np.ndarray:
        """Add ``words``, which must be distinct and not yet indexed, and return their ids."""
        hashes = hash_each(words)
        word_ids = len(self._numbers) + np.arange(len(words))
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, positions, hashes[order])
        self._numbers = np.insert(self._numbers, positions, word_ids[order])
        self.words.extend(words)
        return word_ids

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's id, or -1 if absent. Hash collisions are resolved by full comparison."""
        word_ids = np.full(len(words), -1)
        hashes = hash_each(words)
        pending = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[pending])
        while len(pending):
            is_hit = positions < len(self._hashes)
            is_hit[is_hit] = self._hashes[positions[is_hit]] == hashes[pending[is_hit]]
            pending = pending[is_hit]
            positions = positions[is_hit]
            candidate_ids = self._numbers[positions]
            is_match = np.asarray(
                pc.equal(self.words.values.take(candidate_ids), words.take(pending))
            )
            word_ids[pending[is_match]] = candidate_ids[is_match]
            pending = pending[~is_match]
            positions = positions[~is_match] + 1
        return word_ids


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    end = start + len(values)
    if end > len(buffer):
        buffer = np.append(buffer[:start], np.empty(end, buffer.dtype))
    buffer[start:end] = values
    return buffer


def sum_by_word(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's numeric columns by ``word`` before the shuffle, in bounded memory."""

    def aggregate(tables: list[pa.Table]) -> pa.Table:
        names = tables[0].column_names
        groups = pa.concat_tables(tables).group_by("word", use_threads=False)
        totals = groups.aggregate([(name, "sum") for name in names[1:]])
        pa.default_memory_pool().release_unused()
        return totals.rename_columns(names)

    buffered: list[pa.Table] = []
    for table in tables:
        buffered.append(table)
        if sum(part.nbytes for part in buffered) > _COUNT_BYTES:
            buffered = [aggregate(buffered)]
            if buffered[0].nbytes > _COUNT_BYTES // 2:
                yield from buffered.pop().to_batches(_MAX_BUFFERED_ROWS)
    if buffered:
        yield from aggregate(buffered).to_batches(_MAX_BUFFERED_ROWS)
