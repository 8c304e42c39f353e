"""Helpers for reading corpus tables and joining filter results back to their documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Composite key that identifies a document even if ids are null or not unique. Rows with equal keys are duplicates.
DOCUMENT_KEY = ["doc_order", "text_key"]
MAX_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels`` or ``embeddings`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns: the id, with nulls sorting last, and a hash of the text."""
    return [
        F.coalesce(document_id(), F.lit(MAX_ID)).alias("doc_order"),
        F.xxhash64(text_or_empty()).alias("text_key"),
    ]


def select_documents_by_key(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs_df``, with all columns, per ``DOCUMENT_KEY`` in ``keys_df``. Requires one shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("row_key")
    )
    metadata_json = F.to_json(F.struct("*").withField("text", F.col("text").isNull()))
    return (
        docs_df.select(
            *document_key(),
            F.xxhash64(metadata_json).alias("row_key"),
            F.struct("*").alias("document"),
        )
        .join(keys_df.select(*DOCUMENT_KEY), DOCUMENT_KEY, "left_semi")
        .withColumn("repeat", row_number)
        .filter(F.col("repeat") == 1)
        .select("document.*")
    )


def get_valid_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one (doc_id, label) row per id labelled 0 or 1 in ``label_col``, excluding ids with both labels."""
    typed_df = labels_df.select(
        document_id(), F.col(label_col).cast("int").alias("label")
    )
    return (
        typed_df.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )
