"""Mix data sources to target weights by fitting token budgets as a subset-sum problem.

Each source is repeated in full as many times as its target allows. The remaining budget is fitted on its
histogram of exact document lengths, which has at most sqrt(2 * tokens) rows regardless of document count.
This gives a quota per length, which is filled with documents in seeded random order.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_mart.llm.corpus import document_key, text_or_empty
from indicator_mart.llm.lanes import RowNumbering
from indicator_mart.operators.ordering import with_rank
from indicator_mart.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Tokens reserved from each budget for the knapsack solver, so it has enough documents to choose from.
KNAPSACK_RESERVE = 8192


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mixture by emitting each row of ``docs``, unchanged, as many times as ``plan_mixture`` specifies."""
    plan = plan_mixture(measure_documents(docs), weights, share, max_repeats, seed)
    return plan.select(
        "document", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("document.*")


def measure_documents(
    docs: DataFrame, carry: Sequence[str] = ("*",), size: Column | None = None
) -> DataFrame:
    """Return (document, source, size, identity) rows, where ``document`` is a struct of the ``carry`` columns.

    ``size`` is the token count, which defaults to the number of words separated by ASCII whitespace.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+"))
        if size is None
        else F.coalesce(size, F.lit(0))
    )
    return docs.select(
        F.struct(*carry).alias("document"),
        F.col("source").cast("string").alias("source"),
        size.cast("long").alias("size"),
        F.xxhash64(*document_key()).alias("identity"),
    )


def plan_mixture(
    measured_docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add per-source ``source_size`` and ``target`` and per-document ``copies`` to ``measure_documents`` output.

    The total budget is the fraction ``share`` of all tokens, split across sources by weight. ``weights`` is
    either a mapping from source to weight (unlisted sources get 0) or a sequence assigned round-robin to the
    sources in code-point order. Targets are capped at ``max_repeats`` times the source size, and the excess
    is redistributed to the other sources.

    Null is a separate source and sorts last. Empty or null texts have size 0 and are included only in full
    passes over their source. Duplicate rows and rows with a null id are counted and sampled individually.
    """
    numbering = RowNumbering(
        measured_docs, ["source", "size"], F.xxhash64("identity", F.lit(seed))
    )
    histogram = materialize(numbering.counts())
    sources = materialize(
        histogram.groupBy("source").agg(
            F.sum(F.col("size") * F.col("count")).alias("source_size")
        )
    )
    targets = _with_targets(_with_weights(sources, weights), share, max_repeats)

    def fit_source_budget(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by([("size", "descending")])
        source_size = bins["source_size"][0].as_py()
        target = bins["target"][0].as_py()
        full_passes, remaining_budget = divmod(round(target), max(source_size, 1))
        extra_counts = fit_token_budget(
            bins["size"].to_numpy(), bins["count"].to_numpy(), remaining_budget, seed
        )
        bins = bins.append_column(
            "passes", pa.array(np.full(len(extra_counts), full_passes, np.int32))
        )
        return bins.append_column("extra", pa.array(extra_counts))

    # Wrap the source in a struct to make the join null-safe.
    join_key = F.struct("source").alias("key")
    quotas = (
        histogram.select(join_key, "*")
        .join(targets.select(join_key, "source_size", "target"), "key")
        .drop("key")
        .groupBy("source")
        .applyInArrow(
            fit_source_budget,
            "source string, size long, count long, source_size long, target double, passes int, extra long",
        )
    )
    copies = F.col("passes") + (F.col("position") < F.col("extra")).cast("int")
    return numbering.rows(materialize(quotas)).select(
        "document", "source", "size", "source_size", "target", copies.alias("copies")
    )


def fit_token_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each length to select to total approximately ``budget`` tokens.

    ``lengths`` must be in descending order. All but ``KNAPSACK_RESERVE`` tokens are allocated proportionally,
    which preserves the source's length distribution. The knapsack solver fills the remainder, which is less
    than the reserve plus the longest document.
    """
    fraction = max(budget - KNAPSACK_RESERVE, 0) / max(int(lengths @ counts), 1)
    selected = np.diff(
        np.floor(np.cumsum(counts) * fraction).astype(np.int64), prepend=0
    )
    return selected + bounded_knapsack(
        lengths, counts - selected, budget - int(lengths @ selected), seed
    )


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Select up to ``counts`` documents per length so the total is closest to ``budget``, the lower total on ties.

    Counts are binary-split into items of 1, 2, 4, ... documents, and each sum records the item that first
    reached it for backtracking. Lengths are tried in seeded random order to avoid length bias.
    """
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    last_item = np.zeros(len(reachable), np.int32)
    items = []
    for index in np.random.default_rng(seed).permutation(np.flatnonzero(lengths)):
        remaining, num_docs = int(counts[index]), 1
        while (
            remaining
            and not reachable[budget]
            and (weight := num_docs * int(lengths[index])) < len(reachable)
        ):
            new_sums = weight + np.flatnonzero(
                reachable[:-weight] & ~reachable[weight:]
            )
            reachable[new_sums], last_item[new_sums] = True, len(items)
            items.append((index, num_docs, weight))
            remaining -= num_docs
            num_docs = min(2 * num_docs, remaining)

    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    selected = np.zeros(len(lengths), np.int64)
    while total:
        index, num_docs, weight = items[last_item[total]]
        selected[index] += num_docs
        total -= weight
    return selected


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one.")
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    ranked = with_rank(
        sources.withColumn("unnamed", F.col("source").isNull()),
        [],
        ["unnamed", "source"],
    )
    weight = F.get(
        F.lit([float(value) for value in values]),
        ((F.col("rank") - 1) % len(values)).cast("int"),
    )
    return materialize(ranked.select("source", "source_size", weight.alias("weight")))


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add each source's token ``target`` using water-filling.

    Tokens per unit of weight are raised until the sources still below their cap absorb the remaining budget.
    """
    max_tokens = (F.col("source_size") * max_repeats).cast("double")
    level = 0.0
    while True:
        is_capped = max_tokens <= F.col("weight") * level
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_tokens).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (share * total_tokens - capped_tokens) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(max_tokens, F.col("weight") * level)
            )
        level = next_level
