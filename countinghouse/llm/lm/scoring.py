"""Score each text in a corpus with the attention model and a unigram baseline."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from countinghouse.llm.batches import with_kernel_columns
from countinghouse.llm.lm.attention import AttentionConfig, AttentionModel
from countinghouse.llm.lm.subwords import SubwordTokenizer
from countinghouse.llm.lm.training import train_attention_model
from countinghouse.llm.lm.unigrams import CommonWords, compute_base_scores, count_words
from countinghouse.llm.words import split_words
from countinghouse.sources.scratch import Workspace, materialize


def score_encoded(
    encoded_df: DataFrame, tokenizer: SubwordTokenizer, model: AttentionModel
) -> DataFrame:
    """Add ``score`` (the log10 probability of ``ids``) and ``n_subwords`` (the token count)."""
    unpack = tokenizer.unpack

    def score_batch(packed_ids: pa.Array) -> dict:
        ids, offsets = unpack(packed_ids)
        scores = model.log10_probabilities(ids, offsets)
        return {"score": scores, "n_subwords": offsets[1:] - offsets[:-1]}

    return with_kernel_columns(
        encoded_df, score_batch, "score double, n_subwords long", col("ids")
    )


def score_corpus(
    docs_df: DataFrame,
    held_out: Column,
    tokenizer: SubwordTokenizer,
    config: AttentionConfig = AttentionConfig(),
) -> DataFrame:
    """Train on all rows that are not ``held_out``, and score every row.

    Returns only ``doc_id``, ``held_out``, the word-level ``n_tokens``, ``n_known``,
    ``train_tokens`` and ``base_score``, and the attention model's ``score`` and ``n_subwords``.
    Unlike the baseline, the model incurs a cost for every subword of an out-of-vocabulary word.

    A null or empty text is scored as a single end-of-text token. Duplicate rows are all counted and
    returned, null ids are treated like any other id, and a null ``held_out`` is treated as false.
    """
    texts_df = docs_df.select(
        "doc_id", "text", coalesce(held_out, lit(False)).alias("held_out")
    )
    is_training = ~col("held_out")
    with Workspace() as workspace:
        word_counts = count_words(texts_df.where(is_training), workspace)
        encoded_df = workspace.materialize(
            _encoded(texts_df, tokenizer, word_counts.common)
        )
        train_df = encoded_df.where(is_training).select("doc_id", "ids")
        model = train_attention_model(train_df, tokenizer, config)
        scored_df = score_encoded(
            encoded_df.select("row", "doc_id", "held_out", "ids"), tokenizer, model
        )
        joined_df = scored_df.drop("ids").join(
            compute_base_scores(encoded_df, word_counts), "row"
        )
        train_tokens = lit(word_counts.n_tokens).cast("long").alias("train_tokens")
        baseline_cols = ["n_tokens", "n_known", train_tokens, "base_score"]
        return materialize(
            joined_df.select(
                "doc_id", "held_out", *baseline_cols, "score", "n_subwords"
            )
        )


def _encoded(
    texts_df: DataFrame, tokenizer: SubwordTokenizer, common_words: CommonWords
) -> DataFrame:
    """Compute the inputs of both models in a single pass, and add a unique ``row`` id."""
    encode = tokenizer.encoder()

    def extract_features(batch: pa.Array) -> dict:
        words = split_words(batch, lower=True)
        return {"ids": encode(words), **common_words.look_up(words)}

    features_df = with_kernel_columns(
        texts_df, extract_features, f"ids binary, {common_words.COLUMNS}"
    )
    return features_df.drop("text").withColumn("row", monotonically_increasing_id())
