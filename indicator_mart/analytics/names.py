"""Entity resolution for the group dimension: find members that refer to the same company.

The mart matches names exactly, so each spelling variant creates a new member and splits the company's series.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.analytics.panel import REPORTER_KEY
from indicator_mart.functions.numbers import ratio
from indicator_mart.functions.periods import first_day
from indicator_mart.functions.text import fold_name
from indicator_mart.model import (
    ACTIVE_LINES,
    COMPLAINTS,
    RESOLUTION_RATE,
    STORED_BATCH_KEY,
)
from indicator_mart.operators.components import lowest_connected
from indicator_mart.workspace import materialize

_MEASURES = {"lines": ACTIVE_LINES, "complaints": COMPLAINTS, "rate": RESOLUTION_RATE}
# (weight, scale) per feature: the evidence an exact match gives for a rename, and its Gaussian decay scale.
_MATCH_FEATURES = {
    "name_gap": (0.85, 0.25),
    "lines_gap": (0.6, 0.04),
    "complaints_gap": (0.2, 0.3),
    "rate_gap": (0.3, 6.0),
}
# Splits the required evidence between the name and line-count blocking thresholds. Any split preserves recall.
_NAME_WEIGHT = 0.9
_TRANSITION_KEY = ["service_id", "from_year", "to_year"]


def find_name_variants(
    groups: DataFrame, facts: DataFrame, preferred: Sequence[str] = ()
) -> DataFrame:
    """Find members whose names differ only in case, spacing or accents, and pick a canonical member per set.

    Members with a ``preferred`` name take priority, followed by those with the most facts.
    """
    fact_counts = facts.groupBy("group_id").agg(F.count("*").alias("fact_count"))
    members = materialize(
        _with_normalized_name(groups)
        .join(fact_counts, "group_id", "left")
        .fillna(0, "fact_count")
    )
    canonical_id = F.min(
        F.struct(
            ~F.col("group_name").isin(list(preferred)), -F.col("fact_count"), "group_id"
        )
    )["group_id"]
    names = members.groupBy("folded_name").agg(
        F.count("*").alias("members"), canonical_id.alias("keep_id")
    )
    duplicate_names = materialize(names.filter(F.col("members") > 1))
    return members.join(duplicate_names, "folded_name").select(
        *members.columns, "keep_id"
    )


def remap_facts(facts: DataFrame, variants: DataFrame) -> DataFrame:
    """Remap each fact's ``group_id`` to its canonical member, using ``variants`` from ``find_name_variants``."""
    id_mapping = variants.filter(F.col("group_id") != F.col("keep_id")).select(
        "group_id", "keep_id"
    )
    joined = facts.join(materialize(id_mapping), "group_id", "left")
    return joined.withColumn("group_id", F.coalesce("keep_id", "group_id")).select(
        *facts.columns
    )


def canonicalize_names(groups: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace each group name that is a variant of one of ``names`` with that canonical spelling."""
    names_df = groups.sparkSession.range(1).select(
        F.explode(F.lit(list(names))).alias("name")
    )
    name_lookup = names_df.groupBy(fold_name(F.col("name")).alias("folded_name")).agg(
        F.min("name").alias("name")
    )
    joined = _with_normalized_name(groups).join(
        F.broadcast(name_lookup), "folded_name", "left"
    )
    return joined.select(
        "group_id", F.coalesce("name", "group_name").alias("group_name")
    )


def cluster_aliases(groups: DataFrame, min_length: int = 6) -> DataFrame:
    """Cluster members whose normalized names are equal or transitively connected by single-character edits.

    Names shorter than ``min_length`` must match exactly, since one character may distinguish two companies.
    """
    members = materialize(_with_normalized_name(groups))
    nodes = materialize(
        members.groupBy("folded_name").agg(F.min("group_id").alias("node"))
    )
    components = lowest_connected(
        _build_typo_edges(nodes.filter(F.length("folded_name") >= min_length))
    )
    cluster_ids = nodes.join(components, "node", "left").withColumn(
        "cluster_id", F.coalesce("low", "node")
    )
    clustered = members.join(cluster_ids, "folded_name")
    clusters = clustered.groupBy("cluster_id").agg(
        F.min_by("group_name", "group_id").alias("cluster_name"),
        F.count("*").alias("cluster_size"),
    )
    return clustered.join(materialize(clusters), "cluster_id").select(
        "group_id", "group_name", *clusters.columns
    )


def detect_renames(
    facts: DataFrame, groups: DataFrame, min_score: float = 0.7
) -> DataFrame:
    """Match a group that stops reporting in a service to one that starts in the same or the next loaded year.

    Candidates are blocked on name q-grams and similar line counts. The thresholds are derived from
    ``min_score``, so no qualifying pair is missed. A pair is kept if it reaches ``min_score``
    and is a mutual best match.
    """
    boundaries = materialize(
        _reporting_boundaries(facts).join(_with_normalized_name(groups), "group_id")
    )
    scored = (
        _with_score(_candidate_pairs(boundaries, min_score))
        .filter(F.col("score") >= min_score)
        .distinct()
    )
    for side, other_side in (("old", "new"), ("new", "old")):
        candidate_window = Window.partitionBy(
            "service_id", f"{side}.group_id", f"{side}.month"
        )
        scored = scored.withColumn(
            f"{side}_choice",
            F.row_number().over(candidate_window.orderBy(F.desc("score"), other_side)),
        )
    return scored.filter(
        (F.col("old_choice") == 1) & (F.col("new_choice") == 1)
    ).select(
        "service_id",
        *[
            F.col(side)[name].alias(f"{side}_{name}")
            for side in ("old", "new")
            for name in ("group_id", "group_name")
        ],
        first_day(F.col("old.month")).alias("last_month"),
        first_day(F.col("new.month")).alias("first_month"),
        *_MATCH_FEATURES,
        "score",
    )


def _with_normalized_name(groups: DataFrame) -> DataFrame:
    return groups.select(
        "group_id", "group_name", fold_name(F.col("group_name")).alias("folded_name")
    )


def _build_typo_edges(nodes: DataFrame) -> DataFrame:
    """Build enough edges to connect all names at edit distance 1, without enumerating every pair.

    Each name gets one blocking key per deletion or insertion position. Names in a block differ only
    at that position, so block size is bounded by the alphabet size, and linking each name to the
    block's minimum node is sufficient.
    """
    name = F.col("folded_name")
    position = F.col("position")
    deletion_variant = F.when(
        position <= F.length(name), F.overlay(name, F.lit(""), position, 1)
    )
    return (
        nodes.withColumn(
            "position", F.explode(F.sequence(F.lit(1), F.length(name) + 1))
        )
        .select(
            "node", position, F.explode(F.array(name, deletion_variant)).alias("rest")
        )
        .filter(F.col("rest").isNotNull())
        .withColumn("low", F.min("node").over(Window.partitionBy("position", "rest")))
        .filter(F.col("node") > F.col("low"))
    )


def _reporting_boundaries(facts: DataFrame) -> DataFrame:
    """Find where a group starts or ``stops`` reporting in an ongoing service, with its measures at that point.

    Each event falls either between two loaded years, ``from_year`` and ``to_year``, or within a single year.
    """
    reporter_years = materialize(
        facts.groupBy(*REPORTER_KEY, "source_year").agg(
            _boundary_agg(F.min, "opening"), _boundary_agg(F.max, "closing")
        )
    )
    year = F.col("source_year")
    prev_year = F.col("before")
    next_year = F.col("after")
    service_window, reporter_window = (
        Window.partitionBy(*keys).orderBy(year)
        for keys in (["service_id"], REPORTER_KEY)
    )
    service_years = (
        reporter_years.groupBy(*STORED_BATCH_KEY)
        .agg(
            F.min("opening.month").alias("opens"),
            F.max("closing.month").alias("closes"),
        )
        .withColumns(
            {
                "before": F.lag(year).over(service_window),
                "after": F.lead(year).over(service_window),
            }
        )
    )
    is_entry = F.col("enters")
    is_exit = F.col("leaves")
    events = F.stack(
        F.lit(4),
        *[is_entry, F.lit(False), prev_year, year, "opening"],
        *[
            is_entry & (F.col("opening.month") > F.col("opens")),
            F.lit(False),
            year,
            year,
            "opening",
        ],
        *[
            is_exit & (F.col("closing.month") < F.col("closes")),
            F.lit(True),
            year,
            year,
            "closing",
        ],
        *[is_exit, F.lit(True), year, next_year, "closing"],
    )
    return (
        reporter_years.join(materialize(service_years), STORED_BATCH_KEY)
        .withColumn(
            "enters",
            F.coalesce(F.lag(year).over(reporter_window) != prev_year, F.lit(True)),
        )
        .withColumn(
            "leaves",
            F.coalesce(F.lead(year).over(reporter_window) != next_year, F.lit(True)),
        )
        .select(
            *REPORTER_KEY,
            events.alias("happens", "stops", "from_year", "to_year", "figures"),
        )
        .filter("happens AND from_year IS NOT NULL AND to_year IS NOT NULL")
        .select(*REPORTER_KEY, "stops", "from_year", "to_year", "figures.*")
    )


def _boundary_agg(agg_func: Callable[[Column], Column], name: str) -> Column:
    """Build an aggregate struct of the first or last ``month`` and the first or last value of each measure."""
    observation = F.struct("month", "fact_id", "value")
    measure_aggs = [
        agg_func(F.when(F.col("indicator") == indicator, observation))["value"].alias(
            measure
        )
        for measure, indicator in _MEASURES.items()
    ]
    return F.struct(agg_func(F.col("month")).alias("month"), *measure_aggs).alias(name)


def _candidate_pairs(boundaries: DataFrame, min_score: float) -> DataFrame:
    """Pair ``old`` groups that stop reporting with ``new`` groups that start, one row per shared blocking key.

    An edit changes at most q of a padded name's q-grams, so names with a gap of at most 1 / q share one. Line
    counts within the relative gap threshold fall into the same or adjacent log-scale buckets.
    """
    max_name_gap, max_lines_gap = _gap_thresholds(min_score)
    q = int(1 / max_name_gap)
    padded = F.concat(F.lit(" " * (q - 1)), "folded_name", F.lit(" " * (q - 1)))
    qgrams = F.transform(
        F.sequence(F.lit(1), F.length(padded) - q + 1),
        lambda start: F.substring(padded, start, q),
    )
    bucket = F.floor(F.log(F.abs("lines")) / -math.log1p(-max_lines_gap))

    def explode_blocking_keys(
        side: str, df: DataFrame, offsets: Sequence[int]
    ) -> DataFrame:
        bucket_keys = F.array(
            *[
                F.concat(F.lit("lines "), (bucket + offset).cast("string"))
                for offset in offsets
            ]
        )
        blocking_key = F.explode(
            F.array_compact(F.array_union(qgrams, bucket_keys))
        ).alias("clue")
        return df.select(
            *_TRANSITION_KEY,
            F.struct(*boundaries.drop(*_TRANSITION_KEY).columns).alias(side),
            blocking_key,
        )

    return (
        explode_blocking_keys("old", boundaries.filter("stops"), (-1, 0, 1))
        .join(
            explode_blocking_keys("new", boundaries.filter("NOT stops"), (0,)),
            [*_TRANSITION_KEY, "clue"],
        )
        .filter("old.group_id != new.group_id AND old.month <= new.month")
        .select("service_id", "old", "new")
    )


def _gap_thresholds(min_score: float) -> tuple[float, float]:
    """Return name and line-count gap thresholds such that a pair exceeding both cannot reach ``min_score``."""
    max_mismatch = (1 - min_score) / math.prod(
        1 - _MATCH_FEATURES[feature][0] for feature in ("complaints_gap", "rate_gap")
    )

    def compute_threshold(feature: str, share: float) -> float:
        weight, scale = _MATCH_FEATURES[feature]
        min_evidence = 1 - max(max_mismatch, 0) ** share
        return (
            scale * math.sqrt(max(2 * math.log(weight / min_evidence), 1))
            if min_evidence > 0
            else math.inf
        )

    thresholds = compute_threshold("name_gap", _NAME_WEIGHT), compute_threshold(
        "lines_gap", 1 - _NAME_WEIGHT
    )
    if max(thresholds) >= 1:
        raise ValueError(
            f"A score of {min_score} can be reached with no likeness of names or lines; ask for more."
        )
    return thresholds


def _with_score(pairs: DataFrame) -> DataFrame:
    """Add each feature's gap and a noisy-OR match ``score`` from 0 to 1; smaller gaps score higher."""
    old, new = F.col("old"), F.col("new")

    def relative_gap(measure: str) -> Column:
        return ratio(
            F.abs(new[measure] - old[measure]),
            F.greatest(F.abs(old[measure]), F.abs(new[measure])),
        )

    names = old["folded_name"], new["folded_name"]
    gaps = {
        "name_gap": ratio(F.levenshtein(*names), F.greatest(*map(F.length, names))),
        "lines_gap": relative_gap("lines"),
        "complaints_gap": relative_gap("complaints"),
        "rate_gap": F.abs(new["rate"] - old["rate"]).cast("double"),
    }
    mismatch_factors = [
        F.coalesce(
            1 - weight * F.exp(-F.pow(F.col(feature) / scale, 2) / 2), F.lit(1.0)
        )
        for feature, (weight, scale) in _MATCH_FEATURES.items()
    ]
    return pairs.withColumns(gaps).withColumn(
        "score", 1 - reduce(mul, mismatch_factors)
    )
