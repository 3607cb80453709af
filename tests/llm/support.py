"""Helpers for small test corpora. All test texts are synthetic, some deliberately malformed."""

from __future__ import annotations

import re
import string
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "One TWO three four",
    "one two three four",
    " padded  \n\n twice \n\n twice \n twice\r\n",
    "no\u00a0break\u2003here\u0085or\x1chere \u2028",
    "ÉCOLE école İstanbul ΟΔΟΣ straße e\u0301 \u0301x",
    "😀 字字字 \x00 \ufeff 👩\u200d👩\u200d👧",
    "it's 12345 we'll <|endoftext|> #$%&|<>* a_b",
    "again " * 300,
    "x" * 5_000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeioé"]
_VOCABULARY = [
    "".join(Random(n).choices(_SYLLABLES, k=1 + n % 3)) for n in range(3_000)
]
_FREQUENCIES = [1 / (rank + 5) for rank in range(len(_VOCABULARY))]


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n_words=80):
    """Generate synthetic text with Zipf-like word frequencies."""
    return " ".join(Random(seed).choices(_VOCABULARY, _FREQUENCIES, k=n_words))


def replace_random_words(text, n_edits, seed):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    words, rng = text.split(), Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def junk(seed, n_words=80):
    """Generate low-quality text with excess symbols, all caps or repeated words."""
    words = prose(seed, n_words).split()
    variants = (
        [f"{w}###" for w in words],
        [f"{w.upper()}!!" for w in words],
        sorted(words[:9] * 9),
    )
    return " ".join(variants[seed % 3])


def table(schema, rows):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark, texts, ids=None):
    """Build a three-partition documents DataFrame. IDs start at 0 unless ``ids`` is given."""
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return spark.createDataFrame(table(DOCUMENTS_SCHEMA, rows)).repartition(3)


def labels(spark, pairs):
    return spark.createDataFrame(
        table(pa.schema({"doc_id": "int64", "label": "int32"}), pairs)
    )


def collect_sorted(df):
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def write_corpus(corpus_dir, docs=(), label_rows=(), vectors=()):
    """Write a Parquet corpus to ``corpus_dir`` and return its path.

    Takes ``(doc_id, text)``, ``(doc_id, quality, toxic)`` and ``(vec_id, embedding)`` rows.
    """
    docs_table = table(DOCUMENTS_SCHEMA, docs)
    lengths = pa.array([text and len(text) or None for _, text in docs], pa.int64())
    for name in ("lang", "source"):
        docs_table = docs_table.append_column(
            name, pa.nulls(len(docs_table), pa.string())
        )
    pq.write_table(
        docs_table.append_column("n_chars", lengths), corpus_dir / "documents.parquet"
    )
    pq.write_table(table(LABELS_SCHEMA, label_rows), corpus_dir / "labels.parquet")
    pq.write_table(table(EMBEDDINGS_SCHEMA, vectors), corpus_dir / "embeddings.parquet")
    return str(corpus_dir)
