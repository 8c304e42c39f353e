"""Near-duplicate embedding detection using cross-polytope LSH and exact cosine verification.

In each hash table, a vector is indexed in one bucket (as a "home") and probes several (as a "visitor").
Bucket sizes are computed from ids alone, and vectors are shuffled only to buckets with a candidate pair.
Large buckets are split into tiles of bounded size. A pair is counted only at its first collision, so tasks
can emit link counts and a spanning forest instead of every pair.

By the triangle inequality, vectors within half the threshold angle of the same leader are all linked.
Oversized buckets are searched for such cliques first, so large groups of near duplicates are counted
without pairwise comparison.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_mart.llm.batches import as_lists, as_matrix, sorted_groups
from indicator_mart.llm.clusters import (
    collapse_duplicates,
    find_connected_components,
    find_local_components,
    with_representative,
)
from indicator_mart.llm.cross_polytope import CrossPolytopeIndex, unit_vectors
from indicator_mart.llm.lanes import salted_left_join
from indicator_mart.llm.scratch import scratch_space
from indicator_mart.operators.skew import salted_join
from indicator_mart.session import shuffle_partitions
from indicator_mart.workspace import materialize

_BUCKET_KEY = ["space", "bucket"]
_TILE_KEY = [*_BUCKET_KEY, "tile"]
_ROUNDING_MARGIN = 1e-9


def find_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float,
    within: str | None = None,
    index: CrossPolytopeIndex = CrossPolytopeIndex(),
    tile_rows: int = 192,
) -> DataFrame:
    """Cluster similar vectors, returning (vec_id, n_links, component_id, kept) per (vec_id, embedding) row.

    Two vectors are linked if they have the same length, the same non-null value in the ``within`` column (if
    given), and a double-precision cosine similarity of at least ``min_cosine``. ``component_id`` is the
    smallest id in the connected component, and rows with that id are kept. ``index`` is scaled to the largest
    group of comparable vectors, so random collisions per bucket stay bounded as the data grows.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Otherwise,
    identical vectors, such as those in duplicate rows, are always linked. Rows with a null id are linked
    normally, but ``component_id`` is null only if every id in the component is null.
    """
    vec_id = F.col("vec_id").cast("long")
    vector = F.col("embedding")
    group_key = F.col(within).cast("string") if within else F.lit("")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    rows = embeddings.select(
        F.struct(vec_id.isNull().alias("unnamed"), vec_id.alias("vec_id")).alias(
            "member"
        ),
        F.when(
            is_valid, F.unhex(F.sha2(F.concat(vector.cast("string"), group_key), 256))
        ).alias("copy_key"),
        F.xxhash64(group_key, F.size(vector)).alias("space"),
        F.size(vector).alias("length"),
        vector.alias("vector"),
    )
    with scratch_space(embeddings.sparkSession) as persist_result:
        rows = materialize(rows)
        index = _scale_index(rows, index)
        nodes = materialize(
            collapse_duplicates(rows, ["space", "vector"]).withColumn(
                "buckets", _lsh_buckets(index)
            )
        )
        cliques = materialize(_find_cliques(nodes, index, min_cosine, tile_rows))
        tiles = materialize(_plan_tiles(nodes, cliques, index, tile_rows))
        links = materialize(
            _verify_tiles(tiles, nodes, index, min_cosine).union(_clique_links(cliques))
        )
        degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
        n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
        node_results = with_representative(
            nodes.join(degrees, "node", "left").select(
                "node", "member", "copy_key", n_links.alias("n_links")
            ),
            find_connected_components(links.filter(F.col("node") != F.col("other"))),
        )
        representative = F.coalesce("keeper", "member")
        return persist_result(
            salted_left_join(rows, node_results, "copy_key", ["member"]).select(
                "member.vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                representative["vec_id"].alias("component_id"),
                (representative == F.col("member")).alias("kept"),
            )
        )


def _scale_index(rows: DataFrame, index: CrossPolytopeIndex) -> CrossPolytopeIndex:
    group_sizes = (
        rows.filter(F.col("copy_key").isNotNull()).groupBy("space", "length").count()
    )
    largest_group = group_sizes.agg(F.max(F.struct("count", "length"))).first()[0]
    return index.grown_for(*largest_group) if largest_group else index


def _lsh_buckets(index: CrossPolytopeIndex) -> Column:
    """Return the bucket ids of the ``vector`` column as a flat array, ordered by table and then by probe."""

    @F.arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        return as_lists(
            _apply_to_unit_vectors(index.buckets, vectors).ravel(),
            np.full(len(vectors), index.tables * index.probes),
        )

    return hash_vectors("vector")


def _apply_to_unit_vectors(
    func: Callable[..., np.ndarray], *columns: pa.Array
) -> np.ndarray:
    """Apply ``func`` to vector columns as matrices of L2-normalized rows, batched by vector length."""
    lengths = pc.list_value_length(columns[0]).to_numpy()
    groups = [np.flatnonzero(lengths == length) for length in np.unique(lengths)]
    results = [
        func(*[unit_vectors(as_matrix(column.take(indices))) for column in columns])
        for indices in groups
    ]
    return np.concatenate(results)[np.argsort(np.concatenate(groups))]


def _probe_buckets(
    nodes: DataFrame, index: CrossPolytopeIndex, *extra_cols: str
) -> DataFrame:
    """Explode to one row per node and probed bucket, with ``at_home`` flagging the node's home buckets."""
    probes = nodes.select(
        "node", "space", *extra_cols, F.posexplode("buckets").alias("probe", "bucket")
    )
    return probes.withColumn("at_home", F.col("probe") % index.probes == 0).drop(
        "probe"
    )


def _find_cliques(
    nodes: DataFrame, index: CrossPolytopeIndex, min_cosine: float, size_threshold: int
) -> DataFrame:
    """Return the nodes within half the threshold angle of their leader.

    The leader, stored in ``clique``, is the smallest node id across a node's oversized home buckets.
    """

    @F.arrow_udf("double")
    def cosine(vectors_a: pa.Array, vectors_b: pa.Array) -> pa.Array:
        return pa.array(
            _apply_to_unit_vectors(
                lambda left, right: (left * right).sum(axis=1), vectors_a, vectors_b
            )
        )

    home_probes = _probe_buckets(nodes, index).filter("at_home")
    buckets = home_probes.groupBy(*_BUCKET_KEY).agg(
        F.min("node").alias("clique"), F.count("*").alias("count")
    )
    oversized = materialize(buckets.filter(F.col("count") > size_threshold))
    candidates = salted_join(
        home_probes, oversized, _BUCKET_KEY, spread_by=["node"], counts=oversized
    )
    candidates = nodes.join(
        materialize(candidates.groupBy("node").agg(F.min("clique").alias("clique"))),
        "node",
    )
    leaders = nodes.select(
        F.col("node").alias("clique"), F.col("vector").alias("centre")
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN
    members = salted_left_join(candidates, leaders, "clique", ["node"]).filter(
        cosine("vector", "centre") >= half_angle_cosine
    )
    return members.select("node", "clique", "copies", "space", "buckets")


def _clique_links(cliques: DataFrame) -> DataFrame:
    """Return intra-clique link counts, matching the (node, other, links) column order of ``_verify_tiles``."""
    sizes = cliques.groupBy("clique").agg(F.sum("copies").alias("size"))
    return salted_left_join(cliques, sizes, "clique", ["node"]).select(
        "node", "clique", F.col("size") - F.col("copies")
    )


def _plan_tiles(
    nodes: DataFrame, cliques: DataFrame, index: CrossPolytopeIndex, tile_rows: int
) -> DataFrame:
    """Assign nodes to tiles, returning (node, clique, space, bucket, tile, is_home, is_visitor).

    A bucket's tiles form a grid with home nodes as rows and visitors as columns. Its largest clique occupies
    the last rows and columns, and tiles that would only compare that clique with itself are skipped. A node
    without a clique gets a unique negative clique id.
    """
    counts = F.struct(
        F.count("*").alias("visitors"), F.count_if("at_home").alias("homes")
    )
    buckets = (
        _probe_buckets(nodes, index).groupBy(*_BUCKET_KEY).agg(counts.alias("total"))
    )
    by_clique = (
        _probe_buckets(cliques, index, "clique")
        .groupBy(*_BUCKET_KEY, "clique")
        .agg(counts.alias("counts"))
    )
    largest = by_clique.groupBy(*_BUCKET_KEY).agg(
        F.max(F.struct("counts.*", "clique")).alias("largest")
    )
    grids = materialize(
        buckets.filter("total.homes > 0 AND total.visitors > 1").join(
            largest, _BUCKET_KEY, "left"
        )
    )
    in_largest_clique = F.coalesce(
        F.col("clique") == F.col("largest.clique"), F.lit(False)
    )

    def plan_axis(role: str) -> Column:
        """Return the node's row or column index (``own``) and the indices to compare it against (``meet``)."""
        clique_size = F.coalesce(F.col("largest")[role], F.lit(0))
        other_blocks = F.ceil((F.col("total")[role] - clique_size) / tile_rows)
        clique_blocks = F.ceil(clique_size / tile_rows)
        num_blocks = F.greatest(
            F.when(in_largest_clique, clique_blocks).otherwise(other_blocks), F.lit(1)
        )
        block_idx = F.when(in_largest_clique, other_blocks).otherwise(0) + F.pmod(
            F.xxhash64("node"), num_blocks
        )
        end_idx = F.when(in_largest_clique, other_blocks).otherwise(
            other_blocks + clique_blocks
        )
        return F.struct(
            block_idx.alias("own"),
            F.array_remove(F.sequence(F.lit(0), end_idx), end_idx).alias("meet"),
        )

    def encode_tile(row: Column, column: Column) -> Column:
        return F.shiftleft(row, 32) + column

    visitor_tiles = F.transform(
        "rows.meet", lambda row: encode_tile(row, F.col("columns.own"))
    )
    all_tiles = F.array_union(
        visitor_tiles,
        F.transform(
            "columns.meet", lambda column: encode_tile(F.col("rows.own"), column)
        ),
    )
    probes = _probe_buckets(
        nodes.join(cliques.select("node", "clique"), "node", "left"), index, "clique"
    )
    probe_counts = grids.withColumn("count", F.col("total.visitors"))
    return (
        salted_join(probes, grids, _BUCKET_KEY, spread_by=["node"], counts=probe_counts)
        .withColumns({"rows": plan_axis("homes"), "columns": plan_axis("visitors")})
        .withColumn(
            "tile",
            F.explode(F.when(F.col("at_home"), all_tiles).otherwise(visitor_tiles)),
        )
        .select(
            "node",
            F.coalesce("clique", F.bitwise_not("node")).alias("clique"),
            *_TILE_KEY,
            (F.col("at_home") & (F.shiftright("tile", 32) == F.col("rows.own"))).alias(
                "is_home"
            ),
            (F.col("tile") % 2**32 == F.col("columns.own")).alias("is_visitor"),
        )
    )


def _verify_tiles(
    tiles: DataFrame, nodes: DataFrame, index: CrossPolytopeIndex, min_cosine: float
) -> DataFrame:
    """Verify the candidate pairs in each tile, returning (node, other, links).

    ``links`` counts the node's new links in the tile, and ``other`` is the root of its tile-local component.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_batches in sorted_groups(batches, _TILE_KEY):
            tile = pa.concat_batches(list(tile_batches))
            home_idx, visitor_idx = _find_new_similar_pairs(tile, index, min_cosine)
            if len(home_idx):
                ids = tile["node"].to_numpy()
                copies = tile["copies"].to_numpy()
                degrees = np.bincount(
                    home_idx, copies[visitor_idx], len(ids)
                ) + np.bincount(visitor_idx, copies[home_idx], len(ids))
                roots = ids[find_local_components(len(ids), home_idx, visitor_idx)]
                yield pa.record_batch(
                    {"node": ids, "other": roots, "links": degrees.astype(np.int64)}
                ).filter(degrees > 0)

    return (
        salted_join(
            tiles,
            nodes.select("node", "copies", "vector", "buckets"),
            ["node"],
            spread_by=_TILE_KEY,
        )
        .repartition(shuffle_partitions(nodes.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(verify_partition, "node long, other long, links long")
    )


def _find_new_similar_pairs(
    tile: pa.RecordBatch, index: CrossPolytopeIndex, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (home, visitor) row indices of similar pairs, each in one direction only.

    Pairs that share a clique or already collided in an earlier table are excluded.
    """
    home_idx, visitor_idx = (
        np.flatnonzero(tile[role].to_numpy(False)) for role in ("is_home", "is_visitor")
    )
    vectors = unit_vectors(as_matrix(tile["vector"]))
    cliques = tile["clique"].to_numpy()
    is_match = (vectors[home_idx] @ vectors[visitor_idx].T >= min_cosine) & (
        cliques[home_idx, None] != cliques[visitor_idx]
    )
    current_table = tile["bucket"][0].as_py() % index.tables
    buckets = as_matrix(tile["buckets"]).reshape(-1, index.tables, index.probes)[
        :, : current_table + 1
    ]
    # Most similar pairs share a home bucket in an earlier table, so mask those cheaply before enumerating pairs.
    for earlier_table in range(current_table):
        if not is_match.any():
            return home_idx[:0], visitor_idx[:0]
        is_match &= (
            buckets[home_idx, earlier_table, :1]
            != buckets[visitor_idx, earlier_table, 0]
        )

    rows, columns = np.nonzero(is_match)
    home_idx = home_idx[rows]
    visitor_idx = visitor_idx[columns]
    ids = tile["node"].to_numpy()
    for table in range(current_table + 1):
        forward = (buckets[home_idx, table, :1] == buckets[visitor_idx, table]).any(
            axis=1
        )
        backward = (buckets[visitor_idx, table, :1] == buckets[home_idx, table]).any(
            axis=1
        )
        is_redundant = (
            forward | backward
            if table < current_table
            else backward & (ids[visitor_idx] < ids[home_idx])
        )
        home_idx = home_idx[~is_redundant]
        visitor_idx = visitor_idx[~is_redundant]
    return home_idx, visitor_idx
