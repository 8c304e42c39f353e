"""Synthetic corpora and pure-Python reference implementations of the operators."""

import os
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "size count key group shard slot position document identity content digest run kept score statistics label "
    "start end length ids pool offset node root member sketch value doc_order text_key row_key repeat target copies "
    "spans anchor space vector copy_key _lane _key _draw a.b"
).split()


def sample_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, duplicate rows and IDs, and extreme IDs."""
    long_text = generate_text(1, 200_000)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r", "a"),
        (4, generate_text(2, 80), "b"),
        (4, generate_text(2, 80), "b"),
        (5, generate_text(3, 80), "b"),
        (5, generate_text(4, 80), None),
        (None, generate_text(3, 80), "a"),
        (None, generate_text(5, 80), "é"),
        (None, None, None),
        (6, long_text, "a"),
        (7, f"{long_text} tail", "B"),
        (-(2**63), "Ünï cödé 😀 \x00 \x1c İ é", "😀"),
        (2**63 - 2, "one", "￮"),
    ]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    df = spark.createDataFrame(
        [(*row, "a")[:3] for row in rows], "doc_id long, text string, source string"
    )
    return with_conflicting_columns(df.coalesce(3)) if clashing else df.coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    return min((row_id for row_id in ids if row_id is not None), default=None)


def reference_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each of the ``num_nodes`` nodes."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return components


def _make_word(word_id: int) -> str:
    return "".join(
        "ba de fi go ku la me ni po ru".split()[int(digit)] for digit in str(word_id)
    )
