"""Tokenize documents and split long ones into pieces that fit in a training sequence."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from countinghouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from countinghouse.llm.batches import to_binary_array, with_kernel_columns
from countinghouse.llm.tokens.wordwise import build_encoder
from countinghouse.parameters import validate_int

_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize ``docs`` into one row per piece, with only ``doc_id, piece, start, length, ids``.

    Each document is encoded with a ``tokenizers`` JSON file and terminated with ``end_id``, so null
    or empty text yields one token. Only documents longer than ``capacity`` are split, into
    full-length pieces and a remainder. ``ids`` holds little-endian unsigned 32-bit integers.
    Duplicate input rows each produce their own pieces.
    """
    validate_int("capacity", capacity)
    encode = build_encoder(Tokenizer.from_file(str(tokenizer_path)))

    def tokenize_and_split(texts: pa.Array) -> dict:
        ids, offsets = encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // capacity)
        piece_index = concat_ranges(0, n_pieces)
        lengths = np.minimum(
            capacity,
            n_tokens[offsets_to_segment_ids(lengths_to_offsets(n_pieces))]
            - piece_index * capacity,
        )
        columns = [
            piece_index,
            piece_index * capacity,
            lengths,
            to_binary_array(ids, lengths_to_offsets(lengths)),
        ]
        pieces = pa.StructArray.from_arrays(
            columns, ["piece", "start", "length", "ids"]
        )
        return {
            "pieces": pa.ListArray.from_arrays(lengths_to_offsets(n_pieces), pieces)
        }

    return with_kernel_columns(docs, tokenize_and_split, _PIECES_SCHEMA).select(
        "doc_id", inline("pieces")
    )
