"""Pipeline that turns a raw corpus into packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory. All stages
except the last preserve their input columns, including extra ones. Empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from countinghouse.llm.corpus import read_documents, read_labels
from countinghouse.llm.dedup.groups import drop_near_duplicates
from countinghouse.llm.pii.detector import redact_pii, train_pii_model
from countinghouse.llm.pii.examples import generate_synthetic_examples
from countinghouse.llm.quality.classifier import score_quality, train_quality_model
from countinghouse.llm.quality.rules import apply_quality_rules
from countinghouse.llm.queries import PACKING_TOKENIZER, SEQUENCE_TOKENS
from countinghouse.llm.tokens.packing import pack_sequences
from countinghouse.llm.tokens.pieces import tokenize_into_pieces
from countinghouse.llm.tokens.vocabulary import resolve_tokenizer_path
from countinghouse.sources.scratch import save


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short or too repetitive."""
    return apply_quality_rules(_wrap_rows(docs)).where("kept").select("document.*")


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the quality classifier rejects. Keep all if there is no training data.

    The model is trained on the raw corpus so that it sees every kind of labelled low-quality text.
    """
    labels = read_labels(spark, sf_dir, "quality")
    model = train_quality_model(read_documents(spark, sf_dir), labels)
    if not model.n_examples:
        return docs
    return (
        score_quality(_wrap_rows(docs), model)
        .where("predicted = 1")
        .select("document.*")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, with the smallest id. Keep all rows with a null id."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` for changed texts. Keep all rows."""
    redacted_df = redact_pii(
        _wrap_rows(docs), train_pii_model(generate_synthetic_examples(spark))
    )
    document, text = col("document"), col("text")
    is_changed = text != document["text"]
    n_chars = when(is_changed, length(text)).otherwise(document["n_chars"])
    updates = {"text": text, "n_chars": n_chars}
    return redacted_df.select(
        *(updates.get(name, document[name]).alias(name) for name in docs.columns)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a sequence."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS
    )
    return pack_sequences(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the corpus, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    previous_table = None
    for _, stage in STAGES:
        stage_table = save(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.discard()
        docs = stage_table.rows
        previous_table = stage_table
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so operators cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("document"))
