"""Queries that run each corpus operator with production settings, given a SparkSession and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_mart.llm.corpus import document_id, read_corpus_table, text_or_empty
from indicator_mart.llm.embedding_dedup import find_similar_vectors
from indicator_mart.llm.exact_dedup import find_exact_duplicates
from indicator_mart.llm.mixing import measure_documents, plan_mixture
from indicator_mart.llm.near_dedup import find_near_duplicates
from indicator_mart.llm.packing import PackingOptions, pack_documents
from indicator_mart.llm.personal_data import find_personal_data
from indicator_mart.llm.quality import (
    QualityModel,
    extract_quality_features,
    fit_quality_model,
)
from indicator_mart.llm.sharding import assign_shards
from indicator_mart.llm.shingles import SimilarityOptions
from indicator_mart.llm.substring_dedup import (
    SubstringDedupOptions,
    remove_repeated_passages,
)
from indicator_mart.llm.toxicity import fit_toxicity_model, score_toxicity
from indicator_mart.workspace import materialize

SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 16
DECISION_THRESHOLD = 0.7
COUNTED_KINDS = ("email", "ip", "card", "phone")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mixture, with its source's size and target."""
    sizes_df = materialize(
        measure_documents(
            read_corpus_table(spark, data_dir, "documents"), carry=["doc_id"]
        )
    )
    sampled_words = F.col("size") * F.col("copies")
    return plan_mixture(sizes_df, SOURCE_WEIGHTS).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. A quarter of the IDs are held out for evaluation."""
    features_df = materialize(
        extract_quality_features(read_corpus_table(spark, data_dir, "documents"))
    )
    score = train_quality_model(spark, data_dir, features_df).score(F.col("statistics"))
    return _with_prediction(
        features_df.select("doc_id", score.alias("score")), _is_quality_holdout()
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 16 shards of nearly equal byte size, co-locating identical texts."""
    docs = read_corpus_table(spark, data_dir, "documents")
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    return assign_shards(
        docs, shards=NUM_SHARDS, carry=[document_id(), checksum]
    ).select(
        "document.doc_id",
        "size",
        "document.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. A third of the IDs are held out for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _in_fold(1, of=3)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return _with_prediction(score_toxicity(docs, model), is_holdout)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and cluster among vectors with the same label, at cosine similarity >= 0.93."""
    return find_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"),
        min_cosine=0.93,
        within="label",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by previously seen 100-byte substrings, and hash the remaining text."""
    deduped_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"),
        SubstringDedupOptions(window=100),
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the 4096-token sequences, with a checksum of its token IDs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks_df = pack_documents(
        docs, packing_options(), carry=[F.crc32("ids").alias("ids_crc32")]
    )
    return chunks_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalised text."""
    duplicates_df = find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return duplicates_df.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster, linking documents at Jaccard similarity >= 0.85 on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    clusters_df = find_near_duplicates(
        docs, SimilarityOptions(shingle_words=3, min_percent=85)
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id", "kept")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a hash of those in ``COUNTED_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ],
        F.sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def train_quality_model(
    spark: SparkSession, data_dir: str, features_df: DataFrame
) -> QualityModel:
    """Fit the quality model on the labels in ``data_dir``, excluding the holdout set."""
    return fit_quality_model(
        features_df,
        read_corpus_table(spark, data_dir, "labels").filter(~_is_quality_holdout()),
    )


def packing_options(tokenizer_dir: str | None = None) -> PackingOptions:
    """Return options for the word-level BPE tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return PackingOptions(
        os.path.join(directory, "word_bpe_49k.json"),
        end_id=2,
        window=4096,
        by_word=True,
    )


def _is_quality_holdout() -> Column:
    return _in_fold(2, of=4)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of the document ID modulo ``of`` equals ``fold``. Null IDs belong to no fold."""
    return (F.crc32(document_id().cast("string").cast("binary")) % of).eqNullSafe(fold)


def _with_prediction(scores_df: DataFrame, is_holdout: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )
