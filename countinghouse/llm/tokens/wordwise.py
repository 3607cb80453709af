"""Word-level caching to reduce the number of calls to a ``tokenizers`` tokenizer."""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from countinghouse.llm.arrays import lengths_to_offsets
from countinghouse.llm.batches import to_binary_array, flatten, to_python_list
from countinghouse.llm.tokens.vocabulary import PieceCache
from countinghouse.llm.words import split_words

# Letters up to Latin Extended-A that lowercase to a single letter regardless of context.
_LETTERS = "".join(c for c in map(chr, range(0x180)) if c.lower().isalpha())
_PUNCTUATION = ".,;:!?)#$%&*"
_BYTE_CLASSES = bytes(
    1 if chr(b) in string.ascii_letters else 2 * (chr(b) in _PUNCTUATION)
    for b in range(256)
)
_PROBE_TEXT = f" {_LETTERS} It's 12,  parted\tby\r\nall \v\fspace \n{' b'.join(_PUNCTUATION)} end{_PUNCTUATION}"

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def build_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build a function that encodes texts into a flat array of token ids and per-text offsets.

    A tokenizer that drops whitespace and splits words from punctuation encodes a word the same way
    in any context. If a probe text confirms this, it is called only once per distinct word.
    """
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_by_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flatten(_encode_each(tokenizer, to_python_list(texts)), np.uint32)

    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return encode_by_text
    encode_by_word = _build_word_encoder(tokenizer)
    probe = pa.array([_PROBE_TEXT])
    return (
        encode_by_word
        if np.array_equal(encode_by_word(probe)[0], encode_by_text(probe)[0])
        else encode_by_text
    )


def _build_word_encoder(tokenizer: Tokenizer) -> Encoder:
    def preprocess(letter: str) -> str:
        parts = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(letter)
        )
        return "".join(part for part, _ in parts)

    translation_table = {ord(letter): preprocess(letter) for letter in _LETTERS} | {
        ord(" "): " "
    }

    def encode_words(words: pa.Array) -> pa.Array:
        """Encode words, preprocessing alphabetic ones in bulk and calling the model directly."""
        words = words.cast(pa.string())
        is_alpha = np.asarray(pc.match_substring_regex(words, f"^[{_LETTERS}]+$"))
        alpha_words = (
            " ".join(to_python_list(words.filter(is_alpha)))
            .translate(translation_table)
            .split()
        )
        ids, lengths = [], []
        for tokens in map(tokenizer.model.tokenize, alpha_words):
            ids.extend(map(attrgetter("id"), tokens))
            lengths.append(len(tokens))
        fallback_ids = _encode_each(tokenizer, to_python_list(words.filter(~is_alpha)))
        all_ids = pa.concat_arrays(
            [
                fallback_ids,
                to_binary_array(np.array(ids, "<u4"), lengths_to_offsets(lengths)),
            ]
        )
        return all_ids.take(np.argsort(np.argsort(is_alpha, kind="stable")))

    cache = PieceCache(encode_words, np.uint32)
    return lambda texts: cache.encode_words(split_words(_separate_punctuation(texts)))


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    return to_binary_array(
        np.fromiter(chain.from_iterable(ids), "<u4"),
        lengths_to_offsets(list(map(len, ids))),
    )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and trailing punctuation to reduce the distinct word count."""
    data, offsets = flatten(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    split_points = (
        np.flatnonzero((byte_classes[:-1] == 1) & (byte_classes[1:] == 2)) + 1
    )
    return to_binary_array(
        np.insert(data, split_points, ord(" ")),
        offsets + np.searchsorted(split_points, offsets),
    )
