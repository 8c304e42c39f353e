"""Near-duplicate document detection using bottom-k sketches, an inverted index and exact verification.

1. Sketch each text with one hash function. Texts with identical shingle sets collapse into one node.
2. Apply prefix filtering: index each node under just enough of its rarest sketch values that any matching
   node must share a posting list with it. Boilerplate is frequent, so it is rarely indexed.
3. Group nodes that share posting lists into blocks of bounded size and link them within each block. This
   connects even a very large group of near duplicates in linear time.
4. Compare across blocks for posting lists that still span several clusters, so no candidate is missed.

Within a tile, pairs that share a posting list are filtered by their union sketch and verified on their full
shingle sets. Candidate pairs are never materialized as rows: tasks emit only the edges of a spanning forest.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.llm.batches import as_lists, sorted_groups, text_slices
from indicator_mart.llm.clusters import (
    collapse_duplicates,
    find_connected_components,
    with_representative,
    with_root,
)
from indicator_mart.llm.corpus import (
    DOCUMENT_KEY,
    document_id,
    document_key,
    select_documents_by_key,
    text_or_empty,
)
from indicator_mart.llm.lanes import salted_left_join
from indicator_mart.llm.scratch import scratch_space
from indicator_mart.llm.shingles import SimilarityOptions, hashed_shingles, link_tile
from indicator_mart.operators.skew import salted_join
from indicator_mart.session import shuffle_partitions
from indicator_mart.workspace import materialize

# Approximate nodes per block, where a long text counts as one node per SHINGLES_PER_NODE shingles. Small blocks
# are enough to connect a cluster; cross-block comparison uses large ones to replicate each text to fewer tiles.
HOME_BLOCK_NODES, CROSSING_BLOCK_NODES = 24, 512
SHINGLES_PER_NODE = 1024
_LINKS_PER_BATCH = 10_000


def drop_near_duplicates(
    docs: DataFrame, options: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return one row, with all its columns, per ``find_near_duplicates`` cluster, even if that row is duplicated."""
    return select_documents_by_key(
        docs, find_near_duplicates(docs, options).filter("kept")
    )


def find_near_duplicates(
    docs: DataFrame, options: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) and ``DOCUMENT_KEY`` for each row of ``docs``.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than the shingle
    size yields one shingle; a null or blank text yields none and is never linked. Texts are never truncated.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    Duplicate rows get the same result. Null ids sort last, and a hash of the text breaks ties when different
    texts in a cluster share the smallest id.
    """
    with scratch_space(docs.sparkSession) as persist_result:
        sketched = materialize(_sketch(docs, options))
        nodes = materialize(collapse_duplicates(sketched, ["n_shingles", "sketch"]))
        candidates = materialize(
            _with_texts(_build_posting_lists(nodes, options).join(nodes, "node"), docs)
        )

        links = materialize(
            _link_tiles(_build_leader_tiles(candidates), candidates, options)
        )
        roots = find_connected_components(links)
        unresolved = materialize(_unresolved_entries(with_root(candidates, roots)))
        if not unresolved.isEmpty():
            cross_block_links = materialize(
                _link_tiles(_build_cross_block_tiles(unresolved), candidates, options)
            )
            roots = (
                roots
                if cross_block_links.isEmpty()
                else find_connected_components(links.union(cross_block_links))
            )

        representatives = with_representative(
            nodes.select("node", "member", "copy_key"), roots
        )
        representative = F.coalesce("keeper", "member")
        return persist_result(
            salted_left_join(sketched, representatives, "copy_key", ["member"]).select(
                "member.doc_id",
                "n_shingles",
                representative["doc_id"].alias("component_id"),
                (representative == F.col("member")).alias("kept"),
                *[f"member.{name}" for name in DOCUMENT_KEY],
            )
        )


def _sketch(docs: DataFrame, options: SimilarityOptions) -> DataFrame:
    """Return (member, n_shingles, copy_key, sketch) rows; ``copy_key`` is a 128-bit digest of the full shingle set."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            shingle_sets = list(hashed_shingles(batch["text"], options.shingle_words))
            sizes = np.array([len(hashes) for hashes in shingle_sets])
            digests = pa.array(
                [
                    xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                    for hashes in shingle_sets
                ],
                pa.binary(),
            )
            bottom_k = np.concatenate(
                [hashes[: options.sketch_size] for hashes in shingle_sets]
            )
            sketches = as_lists(bottom_k, np.minimum(sizes, options.sketch_size))
            yield pa.record_batch(
                dict(
                    member=batch["member"],
                    n_shingles=sizes,
                    copy_key=digests,
                    sketch=sketches,
                )
            )

    texts = docs.select(
        F.struct(*document_key(), document_id()).alias("member"), text_or_empty()
    )
    member_type = texts.schema["member"].dataType.simpleString()
    return texts.mapInArrow(
        sketch_partition,
        f"member {member_type}, n_shingles long, copy_key binary, sketch array<long>",
    )


def _build_posting_lists(nodes: DataFrame, options: SimilarityOptions) -> DataFrame:
    """Return (node, listed, leader) rows: each node's shared posting lists and the smallest id in them.

    If at most ``max_missing`` of a sketch's values are absent from a matching sketch, their rarest shared
    value is among the ``max_missing`` + 1 rarest of both. Values unique to a sketch count toward that prefix.
    """
    exact_bound = F.floor(
        F.col("n_shingles") * (100 - options.min_percent) / options.min_percent
    )
    max_missing = F.least(exact_bound, F.lit(options.stray_values()))
    sketch_values = nodes.select(
        "node",
        "member.doc_order",
        (F.size("sketch") - max_missing - 1).alias("spare"),
        F.explode("sketch").alias("value"),
    )
    shared_values = sketch_values.groupBy("value").count().filter(F.col("count") > 1)
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "value")
    )
    ranked = _join_posting_lists(sketch_values, shared_values).withColumn(
        "place", frequency_rank
    )
    entries = materialize(
        ranked.filter(F.col("place") > F.col("spare")).select(
            "node", "doc_order", "value"
        )
    )
    posting_lists = entries.groupBy("value").agg(
        F.min("doc_order").alias("leader"), F.count("*").alias("count")
    )
    return (
        _join_posting_lists(entries, posting_lists.filter(F.col("count") > 1))
        .groupBy("node")
        .agg(F.collect_list("value").alias("listed"), F.min("leader").alias("leader"))
    )


def _join_posting_lists(entries: DataFrame, posting_lists: DataFrame) -> DataFrame:
    """Join entries to their posting list on ``value``, using its ``count`` to salt long lists."""
    posting_lists = materialize(posting_lists)
    return salted_join(
        entries, posting_lists, ["value"], spread_by=["node"], counts=posting_lists
    )


def _with_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    weight = F.ceil(F.col("n_shingles") / SHINGLES_PER_NODE).alias("weight")
    candidates = nodes.select("member.*", "node", "listed", "leader", "sketch", weight)
    return (
        docs.select(*document_key(), text_or_empty())
        .join(candidates, DOCUMENT_KEY)
        .dropDuplicates(DOCUMENT_KEY)
    )


def _with_block_count(
    nodes: DataFrame, group_key: Column, block_size: int, *agg_exprs: Column
) -> DataFrame:
    """Add ``group_key`` as ``crowd``, the number of ``blocks`` each group needs, and the per-group ``agg_exprs``."""
    nodes = nodes.withColumn("crowd", group_key)
    group_stats = nodes.groupBy("crowd").agg(
        F.ceil(F.sum("weight") / block_size).alias("blocks"), *agg_exprs
    )
    return salted_left_join(nodes, group_stats, "crowd", ["node"])


def _hash_block(seed: int) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(seed)), F.col("blocks"))


def _build_leader_tiles(listed: DataFrame) -> DataFrame:
    """Split nodes with the same leader into blocks and build one tile per block.

    Nodes are hashed to blocks with two seeds, so blocks overlap and links propagate across them. Duplicates
    are often closer to the original than to each other, so the node in the most posting lists (the hub) is
    added to every block. Each block emits the hub itself, so no row or task has to enumerate a group's blocks.
    """
    nodes = listed.select(
        "node",
        "leader",
        "weight",
        F.struct(-F.size("listed"), "doc_order").alias("remoteness"),
    )
    nodes = _with_block_count(
        nodes,
        F.col("leader"),
        HOME_BLOCK_NODES,
        F.min_by("node", "remoteness").alias("hub"),
    )
    return (
        nodes.withColumn("block", F.explode(F.array(_hash_block(0), _hash_block(1))))
        .select(
            F.explode(F.array("node", "hub")).alias("node"),
            F.xxhash64("crowd", "block").alias("tile"),
        )
        .distinct()
        .withColumns({"root": F.col("node"), "side": F.lit(0)})
    )


def _unresolved_entries(clustered_nodes: DataFrame) -> DataFrame:
    """Return the entries of posting lists that span several clusters.

    ``outsider`` flags entries outside their list's largest cluster.
    """
    entries = clustered_nodes.select(
        "node", "root", "leader", "weight", F.explode("listed").alias("value")
    )
    unresolved_lists = (
        entries.groupBy("value", "root")
        .count()
        .groupBy("value")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("largest"),
            F.count("*").alias("clusters"),
            F.sum("count").alias("count"),
        )
        .filter(F.col("clusters") > 1)
    )
    is_outsider = F.col("root") != F.col("largest")
    return _join_posting_lists(entries, unresolved_lists).select(
        *entries.columns, is_outsider.alias("outsider")
    )


def _build_cross_block_tiles(entries: DataFrame) -> DataFrame:
    """Build one tile per pair of blocks to compare.

    A block with an ``outsider`` entry in a posting list is paired with every block in that list, including itself.
    """
    nodes = entries.groupBy("node", "root", "leader", "weight").agg(
        F.max("outsider").alias("outsider")
    )
    grouped_nodes = _with_block_count(
        nodes, F.xxhash64("leader", "outsider"), CROSSING_BLOCK_NODES
    )
    blocks = materialize(
        grouped_nodes.select(
            "node", "root", F.xxhash64("crowd", _hash_block(0)).alias("block")
        )
    )
    block_postings = (
        entries.join(blocks, "node")
        .groupBy("value", "block")
        .agg(F.max("outsider").alias("outsider"))
    )
    block_postings = materialize(block_postings)
    probe_blocks = block_postings.filter("outsider").select(
        "value", F.col("block").alias("visitor")
    )
    block_pairs = (
        salted_join(block_postings, probe_blocks, ["value"], spread_by=["block"])
        .select(
            F.array_distinct(F.sort_array(F.array("visitor", "block"))).alias("pair")
        )
        .distinct()
    )
    tile_blocks = block_pairs.select(
        F.xxhash64("pair").alias("tile"), F.posexplode("pair").alias("side", "block")
    )
    return salted_join(
        materialize(tile_blocks), blocks, ["block"], spread_by=["tile"]
    ).drop("block")


def _link_tiles(
    tiles: DataFrame, listed: DataFrame, options: SimilarityOptions
) -> DataFrame:
    """Compute (node, other) links from (node, root, tile, side) tile assignments.

    The join is salted so that a text used in many tiles is replicated by several tasks.
    """
    min_estimate = (options.sketch_size - options.stray_values()) / options.sketch_size

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        complete_tiles = (
            pa.concat_batches(list(tile_batches))
            for tile_batches in sorted_groups(batches, ["tile"])
        )
        links = (
            pair
            for tile in complete_tiles
            for pair in link_tile(tile, options, min_estimate)
        )
        while pairs := list(islice(links, _LINKS_PER_BATCH)):
            yield pa.record_batch(list(np.array(pairs).T), ["node", "other"])

    texts = listed.select("node", "doc_order", "listed", "sketch", "text")
    return (
        salted_join(materialize(tiles), texts, ["node"], spread_by=["tile"])
        .repartition(shuffle_partitions(listed.sparkSession), "tile")
        .sortWithinPartitions("tile", "side", "doc_order")
        .mapInArrow(link_partition, "node long, other long")
    )
