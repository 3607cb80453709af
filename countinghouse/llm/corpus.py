"""Readers for the tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text`` and any metadata columns.

    Arrow batches sent to Python are copied several times outside the executor heap, so this sets
    ``BATCH_BYTES_SETTING`` to a size suitable for text unless the session already configures it.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "6m")
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{corpus_dir}/embeddings.parquet")


def read_labels(spark: SparkSession, corpus_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and one label column (``quality`` or ``toxic``), aliased as ``label``."""
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    return labels.select("doc_id", col(label_col).alias("label"))
