"""Cluster near-duplicate pairs and select one representative per cluster.

Each row has a ``member`` struct that sorts by retention priority, and a ``copy_key`` that is shared by
exact duplicates and null for rows excluded from matching. Exact duplicates are collapsed into one node,
so searching a group of them costs no more than searching one row.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.llm.lanes import salted_left_join
from indicator_mart.operators.components import lowest_connected
from indicator_mart.workspace import materialize

EDGES_PER_TASK = 1_000_000


def collapse_duplicates(rows: DataFrame, shared_cols: Sequence[str]) -> DataFrame:
    """Return one row per ``copy_key`` with a ``node`` id, minimum ``member``, ``copies`` count and ``shared_cols``.

    Node ids are stable only after the result is materialized.
    """
    return (
        rows.filter(F.col("copy_key").isNotNull())
        .groupBy("copy_key")
        .agg(
            F.min("member").alias("member"),
            F.count("*").alias("copies"),
            *[F.first(c).alias(c) for c in shared_cols],
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Compute (node, root) rows from materialized (node, other) edges.

    A root is the smallest node in its component and has no row of its own. Each task first contracts
    its partition of the edges locally, so few distributed iterations are needed.
    """
    edges_per_task = EDGES_PER_TASK

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _contract_to_stars(buffer)
                buffer = []
        if buffer:
            yield _contract_to_stars(buffer)

    coalesced_df = edges_df.select("node", "other").coalesce(
        1 + edges_df.count() // edges_per_task
    )
    return lowest_connected(
        coalesced_df.mapInArrow(contract_partition, "node long, low long")
    ).withColumnRenamed("low", "root")


def with_root(rows: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add each ``node``'s ``root``, defaulting to the node itself."""
    return rows.join(roots_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def with_representative(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Replace the ``node`` and ``member`` columns with ``keeper``, the minimum member of the cluster."""
    clustered_df = materialize(with_root(nodes_df, roots_df))
    representatives_df = clustered_df.groupBy("root").agg(
        F.min("member").alias("keeper")
    )
    return salted_left_join(clustered_df, representatives_df, "root", ["node"]).drop(
        "root", "node", "member"
    )


def find_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node connected to each node in ``range(num_nodes)``, given the edges (left, right)."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"], edges["other"]]), return_inverse=True
    )
    roots = nodes[find_local_components(len(nodes), *endpoints.reshape(2, -1))]
    return pa.record_batch({"node": nodes[roots < nodes], "low": roots[roots < nodes]})
