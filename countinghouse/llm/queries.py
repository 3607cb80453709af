"""Predefined corpus jobs. Each takes a session and a corpus directory and processes a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from countinghouse.llm.corpus import read_documents, read_embeddings, read_labels
from countinghouse.llm.dedup.groups import SimilarityConfig, find_duplicate_groups
from countinghouse.llm.learning import in_fold
from countinghouse.llm.licences.scan import scan_licences
from countinghouse.llm.lm.scoring import score_corpus
from countinghouse.llm.lm.subwords import SubwordTokenizer
from countinghouse.llm.neighbours import find_nearest_neighbours
from countinghouse.llm.pii.detector import detect_pii, train_pii_model
from countinghouse.llm.pii.examples import generate_synthetic_examples
from countinghouse.llm.quality.classifier import score_quality, train_quality_model
from countinghouse.llm.quality.rules import apply_quality_rules
from countinghouse.llm.tokens.bpe import ByteCodec, round_trip
from countinghouse.llm.tokens.packing import pack_sequences
from countinghouse.llm.tokens.pieces import tokenize_into_pieces
from countinghouse.llm.tokens.vocabulary import read_ranks, resolve_tokenizer_path
from countinghouse.llm.toxicity.scoring import score_toxicity, train_toxicity_model

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicates at a similarity threshold of 0.85 and flag the document to keep."""
    return find_duplicate_groups(
        read_documents(spark, sf_dir), SimilarityConfig(similarity=0.85)
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 75% of the labels."""
    docs = read_documents(spark, sf_dir)
    is_held_out = in_fold(2, 4)
    model = train_quality_model(
        docs, read_labels(spark, sf_dir, "quality").where(~is_held_out)
    )
    scored_df = score_quality(docs, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    pieces = tokenize_into_pieces(
        read_documents(spark, sf_dir), tokenizer_path, SEQUENCE_TOKENS
    )
    return pack_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score toxicity and extract toxic passages with a model trained on 80% of the labels."""
    docs = read_documents(spark, sf_dir)
    is_held_out = in_fold(0, 5)
    model = train_toxicity_model(
        docs, read_labels(spark, sf_dir, "toxic").where(~is_held_out)
    )
    scored_df = score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "passages"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 80% of the corpus."""
    tokenizer = SubwordTokenizer(read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS)))
    return score_corpus(read_documents(spark, sf_dir), in_fold(1, 5), tokenizer)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read_embeddings(spark, sf_dir)
    return find_nearest_neighbours(
        embeddings.where(col("vec_id") % 20 == 0), embeddings, k=20
    )


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the rules."""
    evaluated_df = apply_quality_rules(read_documents(spark, sf_dir))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    repeat_cols = ["repeated_chars", "longest_repeat"]
    return evaluated_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", *repeat_cols
    )


def licence_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences detected in each document and the resulting licence terms."""
    scanned_df = scan_licences(read_documents(spark, sf_dir))
    match_cols = ["n_base", "first_word", "last_word"]
    label_cols = [
        array_join(name, ",").alias(name) for name in ("base_labels", "labels")
    ]
    return scanned_df.select(
        "doc_id", "n_words", *match_cols, *label_cols, "score", "terms"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of those flagged ``certain``."""
    model = train_pii_model(generate_synthetic_examples(spark))
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return detect_pii(read_documents(spark, sf_dir), model).select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def byte_pair_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte-level token count, with hashes of the ids and decoded bytes."""
    codec = ByteCodec(read_ranks(resolve_tokenizer_path(BYTE_RANKS)))
    return round_trip(read_documents(spark, sf_dir), codec).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
