"""From raw documents to packed training sequences: quality filter, two deduplications, mixing and packing.

Each stage takes (spark, docs, sf_dir) and processes all rows of ``docs``. Every stage except the last returns
unmodified rows of ``docs``, including any extra columns. Null text is treated as empty, null ids sort
last, text is never truncated, and empty input produces empty output.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_mart.llm.corpus import read_corpus_table
from indicator_mart.llm.exact_dedup import drop_exact_duplicates
from indicator_mart.llm.mixing import mix_sources
from indicator_mart.llm.near_dedup import drop_near_duplicates
from indicator_mart.llm.packing import pack_documents
from indicator_mart.llm.quality import extract_quality_features, drop_low_quality
from indicator_mart.llm.queries import (
    DECISION_THRESHOLD,
    SOURCE_WEIGHTS,
    packing_options,
    train_quality_model,
)
from indicator_mart.llm.shingles import SimilarityOptions
from indicator_mart.session import build_session
from indicator_mart.workspace import list_child_names, scratch_folder, temporary_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    Duplicate rows are kept or dropped together. If no document is labelled bad, all rows are kept.
    """
    model = train_quality_model(
        spark,
        sf_dir,
        extract_quality_features(read_corpus_table(spark, sf_dir, "documents")),
    )
    return drop_low_quality(docs, model, DECISION_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id per text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (80% five-word shingle overlap). Texts with no words are kept."""
    return drop_near_duplicates(
        docs, SimilarityOptions(shingle_words=5, min_percent=80)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, repeating a document up to three times. Null counts as a source."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed chunk, with its token ``ids`` and position. Every copy of a document is packed."""
    return pack_documents(
        docs, packing_options(), carry=[F.crc32("ids").alias("ids_crc32"), "ids"]
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, checkpointing each stage's output to shared storage."""
    return run_with_checkpoints(spark, sf_dir, scratch_folder(spark, "pipeline"))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Run the pipeline, checkpointing each stage under ``work_dir`` and reusing existing checkpoints.

    A resumed run repeats only the interrupted stage. Each attempt writes to its own directory, which is
    valid once Spark writes the ``_SUCCESS`` marker. Use a separate ``work_dir`` for each input dataset.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_path = _find_successful_attempt(spark, f"{work_dir}/{name}")
        if checkpoint_path is None:
            checkpoint_path = f"{work_dir}/{name}/{uuid.uuid4().hex}"
            with temporary_tables(spark):
                stage(spark, docs, sf_dir).write.parquet(checkpoint_path)
        docs = spark.read.parquet(checkpoint_path)
    return docs


def _find_successful_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    attempts = (
        f"{stage_dir}/{name}" for name in sorted(list_child_names(spark, stage_dir))
    )
    return next(
        (
            attempt
            for attempt in attempts
            if "_SUCCESS" in list_child_names(spark, attempt)
        ),
        None,
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    parser.add_argument(
        "--work-dir",
        help="shared folder for the stages' results; give it again to resume a run",
    )
    args = parser.parse_args()
    spark = build_session()
    with temporary_tables(spark):
        work_dir = args.work_dir or scratch_folder(spark, "pipeline")
        run_with_checkpoints(spark, args.data_dir, work_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
