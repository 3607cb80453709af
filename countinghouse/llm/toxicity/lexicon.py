"""Train a lexicon of toxic words and their log-odds."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    lit,
    log,
    log2,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from countinghouse.functions.frames import skew_join_key
from countinghouse.llm.arrays import distinct, offsets_to_segment_ids, mix_hashes
from countinghouse.llm.batches import (
    iter_slices,
    temp_column_name,
    text_or_empty,
    with_kernel_columns,
)
from countinghouse.llm.dedup.shingles import compute_minhashes, compute_shingle_sets
from countinghouse.llm.learning import to_binary_labels
from countinghouse.llm.sieve import BloomFilter
from countinghouse.llm.words import (
    NOT_ALPHANUMERIC,
    WordIndex,
    WordBatch,
    split_words,
    sum_by_word,
)
from countinghouse.sources.scratch import (
    MaterializedTable,
    Workspace,
    materialize,
    save,
)

# Size limit for the most frequent lexicon entries, which are sent to every task. The rest are joined.
COMMON_BYTES = 16 << 20
_BYTES_PER_ENTRY = 44

# Each word is also counted under its prefix stems, so that unseen inflections still match.
STEM_LENGTHS = (4, 5)
_N_FORMS = 1 + len(STEM_LENGTHS)

# Non-ASCII punctuation to trim from both ends of a word.
_PUNCTUATION = "“”„‘’‚«»‹›¿¡…–—\u00a0"
_FAMILY_BANDS = 4
_UNLABELLED = 2


@dataclass(frozen=True)
class CommonEntries:
    """Log-odds of the most frequent lexicon entries. The last row is for out-of-vocabulary words.

    Columns 0 and 1 of ``log_odds`` are leave-one-out estimates for that label, so that a training
    text can be scored as if it were unseen. Column 2 is for unlabelled texts.
    """

    index: WordIndex
    log_odds: np.ndarray

    def score_words(
        self, texts: pa.Array, label: int, rare: pa.StructArray | None = None
    ) -> tuple[WordBatch, np.ndarray]:
        """Tokenize ``texts`` and return the words with the maximum log-odds over each word's forms.

        ``rare`` holds the ``word`` and ``log_odds`` of the rare entries that occur in ``texts``.
        """
        words, word_ids, forms = _tokenize(texts)
        log_odds = self.log_odds[self.index.find(forms.dictionary), label]
        if rare is not None:
            rare_indices = pc.index_in(
                rare.field("word").cast(pa.binary()), forms.dictionary
            )
            log_odds[rare_indices.to_numpy()] = rare.field("log_odds").to_numpy()
        return (
            words,
            log_odds[forms.indices.to_numpy()]
            .reshape(_N_FORMS, -1)
            .max(axis=0)[word_ids],
        )

    def lacking(self, texts: pa.Array) -> dict:
        """Return the distinct ``forms`` of each text that are missing from the common entries."""
        words, word_ids, forms = _tokenize(texts)
        form_ids = forms.indices.to_numpy().reshape(_N_FORMS, -1)[:, word_ids]
        is_missing = self.index.find(forms.dictionary) < 0
        n_forms = len(forms.dictionary)
        pair_keys = distinct(
            (offsets_to_segment_ids(words.bounds) * n_forms + form_ids)[
                is_missing[form_ids]
            ]
        )
        text_ids, form_ids = np.divmod(pair_keys, n_forms)
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return {
            "forms": pa.ListArray.from_arrays(offsets, forms.dictionary.take(form_ids))
        }


@dataclass(frozen=True)
class Lexicon:
    """Words and stems that indicate toxicity. Entries beyond ``COMMON_BYTES`` are in ``rare``."""

    common: CommonEntries
    rare: MaterializedTable | None = None

    def with_scanned(
        self,
        docs: DataFrame,
        scan_fn: Callable[[WordBatch, np.ndarray], dict],
        columns: str,
        label: int = _UNLABELLED,
    ) -> DataFrame:
        """Add the ``columns`` that ``scan_fn`` computes from the words and their log-odds."""
        common = self.common
        if self.rare is None:
            return with_kernel_columns(
                docs, lambda batch: scan_fn(*common.score_words(batch, label)), columns
            )

        def scan_joined(rows: pa.StructArray) -> dict:
            texts, entries = rows.flatten()
            return scan_fn(*common.score_words(texts, label, entries.flatten()))

        digest_col = temp_column_name()
        entries_col = temp_column_name()
        rare_entries = materialize(self._rare_entries(docs, label)).toDF(
            digest_col, entries_col
        )
        joined = docs.join(rare_entries, _text_digest() == col(digest_col), "left")
        kernel_input = struct(text_or_empty().alias("text"), entries_col)
        return with_kernel_columns(joined, scan_joined, columns, kernel_input).drop(
            digest_col, entries_col
        )

    def _rare_entries(self, docs: DataFrame, label: int) -> DataFrame:
        """Return the digest and matching entries of each distinct text that has ``rare`` words."""
        texts = docs.select("text", _text_digest().alias("digest"))
        forms = with_kernel_columns(texts, self.common.lacking, "forms array<binary>")
        candidates = forms.select("digest", explode("forms").alias("word"))
        # Nearly all candidates are out of vocabulary, so Bloom-filter them before the shuffle.
        key = xxhash64("word")
        bloom_filter = BloomFilter(
            self.rare.rows.withColumn("key", key), "key", self.rare.n_rows
        )
        matches = bloom_filter.passing(candidates.withColumn("key", key)).join(
            self.rare.rows, "word"
        )
        entry = struct("word", col("log_odds")[label].alias("log_odds"))
        return matches.groupBy("digest").agg(collect_set(entry))


def build_weighted_examples(
    docs: DataFrame, labels: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return ``text, label, weight`` for all labelled rows, down-weighting duplicates.

    Exact and near duplicates share a total weight of 1. Otherwise a heavily duplicated toxic text
    would make all of its harmless words look toxic.
    """

    def compute_lsh_buckets(texts: pa.Array) -> dict:
        hashes = compute_minhashes(compute_shingle_sets(texts, 5), 2 * _FAMILY_BANDS)
        return {
            "families": list(
                (mix_hashes(hashes[:, ::2]) + hashes[:, 1::2]).view(np.int64)
            )
        }

    labelled = workspace.save(to_binary_labels(labels))
    bloom_filter = BloomFilter(labelled.rows, "doc_id", labelled.n_rows)
    texts = bloom_filter.passing(docs.select("doc_id", text_or_empty().alias("text")))
    bucket_members = workspace.materialize(
        with_kernel_columns(texts, compute_lsh_buckets, "families array<long>")
        .drop("text")
        .join(labelled.rows, "doc_id")
        .select("doc_id", "label", explode(array_distinct("families")).alias("family"))
    )
    bucket_sizes = bucket_members.groupBy(col("family").alias("group")).agg(
        skew_join_key("family").alias("family"), F.count("*").alias("size")
    )
    weights = bucket_members.join(bucket_sizes, "family").groupBy("doc_id", "label")
    weights = workspace.materialize(weights.agg((1 / F.max("size")).alias("weight")))
    # The weights grow with the labels, so never broadcast them. A hash join avoids sorting the texts.
    return texts.join(weights.hint("shuffle_hash"), "doc_id").drop("doc_id")


def train_lexicon(
    examples: DataFrame,
    prior: float,
    min_log_odds: float,
    min_support: float,
    workspace: Workspace,
) -> Lexicon:
    """Train a lexicon by comparing document frequencies in toxic and clean ``examples``.

    A Dirichlet prior adds ``prior`` to each word, split between the classes in proportion to their
    size. A word is included if its log-odds reach ``min_log_odds`` and its log-likelihood ratio
    against the null hypothesis of no difference reaches ``min_support``. The table of rare words
    outlives ``workspace``.
    """
    toxic, clean = col("toxic"), col("clean")
    partial_counts = examples.mapInArrow(
        lambda batches: sum_by_word(_count_words(batches)),
        "word binary, toxic double, clean double",
    )
    totals = {"toxic": F.sum(toxic), "clean": F.sum(clean)}
    by_word = partial_counts.groupBy("word").agg(*totals.values()).toDF("word", *totals)
    counts = workspace.save(by_word, **totals)
    n_toxic, n_clean = (counts.figures[name] or 0.0 for name in totals)
    if not (n_toxic and n_clean):
        return Lexicon(CommonEntries(WordIndex(), np.zeros((1, 3))))
    toxic_share = n_toxic / (n_toxic + n_clean)

    def log_odds(toxic: Column, clean: Column) -> Column:
        toxic, clean = greatest(toxic, lit(1e-9)), greatest(clean, lit(1e-9))
        log_ratio = log(
            (toxic / toxic_share + prior) / (clean / (1 - toxic_share) + prior)
        )
        support = sum(
            count * log(count / (toxic + clean) / expected)
            for count, expected in ((toxic, toxic_share), (clean, 1 - toxic_share))
        )
        return when((log_ratio >= min_log_odds) & (support >= min_support), log_ratio)

    variants = (
        log_odds(toxic, clean - 1),
        log_odds(toxic - 1, clean),
        log_odds(toxic, clean),
    )
    in_lexicon = variants[_UNLABELLED].isNotNull()
    entries = workspace.save(
        counts.rows.where(variants[0].isNotNull()),
        **{name: F.sum(when(in_lexicon, col(name))) for name in totals},
    )
    lexicon_toxic, lexicon_clean = (entries.figures[name] or 0.0 for name in totals)
    oov_log_odds = math.log(
        ((n_toxic - lexicon_toxic) / toxic_share + prior)
        / ((n_clean - lexicon_clean) / (1 - toxic_share) + prior)
    )
    log_odds_col = array(
        *(coalesce(variant, lit(oov_log_odds)) for variant in variants)
    ).alias("log_odds")
    is_common = _is_common(entries.rows)
    words, scores = (
        entries.rows.where(is_common).select("word", log_odds_col).toArrow().columns
    )
    table = np.append(
        pc.list_flatten(scores).to_numpy(), np.full(3, oov_log_odds)
    ).reshape(-1, 3)
    index = WordIndex()
    index.add(words)
    rare = entries.rows.where(~is_common).select("word", log_odds_col)
    return Lexicon(
        CommonEntries(index, table), save(rare) if len(words) < entries.n_rows else None
    )


def _is_common(entries: DataFrame) -> Column:
    """Return a predicate for the highest-frequency buckets that fit in ``COMMON_BYTES``."""
    bucket = floor(4 * log2(col("toxic") + col("clean")))
    bucket_sizes = entries.groupBy(bucket).agg(
        F.sum(F.length("word") + _BYTES_PER_ENTRY)
    )
    remaining_bytes = COMMON_BYTES
    for bucket_id, n_bytes in sorted(bucket_sizes.collect(), reverse=True):
        if (remaining_bytes := remaining_bytes - n_bytes) < 0:
            return bucket > bucket_id
    return lit(True)


def _text_digest() -> Column:
    """Hash the text for use as a join key, since ids may be missing or duplicated."""
    return unhex(sha2(text_or_empty(), 256))


def _tokenize(texts: pa.Array) -> tuple[WordBatch, np.ndarray, pa.DictionaryArray]:
    """Return the words, their vocabulary ids and the dictionary-encoded forms of the vocabulary.

    The forms are concatenated in blocks: the normalised words, then the stems of each length.
    """
    words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
    word_ids, vocabulary = words.numbered()
    normalised = pc.utf8_trim(pc.utf8_lower(vocabulary.cast(pa.string())), _PUNCTUATION)
    stems = (
        pc.utf8_replace_slice(normalised, length, 1 << 30, "-")
        for length in STEM_LENGTHS
    )
    return (
        words,
        word_ids,
        pa.concat_arrays([normalised, *stems]).cast(pa.binary()).dictionary_encode(),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            examples = batch[row_slice]
            words, word_ids, forms = _tokenize(examples["text"])
            pair_keys = distinct(
                word_ids.astype(np.int64) * len(examples)
                + offsets_to_segment_ids(words.bounds)
            )
            pair_word_ids, example_ids = np.divmod(pair_keys, len(examples))
            form_ids = (
                forms.indices.to_numpy().reshape(_N_FORMS, -1)[:, pair_word_ids].ravel()
            )
            example_ids = np.tile(example_ids, _N_FORMS)
            label, weight = (
                examples[name].to_numpy()[example_ids] for name in ("label", "weight")
            )
            counts = np.bincount(
                2 * form_ids + label, weight, 2 * len(forms.dictionary)
            ).astype(float)
            yield pa.table(
                {"word": forms.dictionary, "toxic": counts[1::2], "clean": counts[::2]}
            )
