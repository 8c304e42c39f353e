"""Salted joins for skewed keys, independent of the session's adaptive query execution settings."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.session import shuffle_partitions


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    counts: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``left`` to ``right``, salting keys with more rows than the average shuffle partition.

    Each hot key is salted with a hash of the ``spread_by`` columns of ``left``, and its matches in ``right`` are
    replicated for each salt. There are always fewer hot keys than shuffle partitions, which bounds the data
    collected to the driver. Null keys never match, as in a regular join.

    ``counts`` contains the row ``count`` per key. Pass it if it is already materialized; otherwise it is computed
    from ``left``. The counts affect only partitioning, never the result.
    """
    join_keys = list(join_keys)
    # Hashes depend on the data type, so cast the keys of all three tables to their types in ``left``.
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(left.schema[key].dataType) for key in join_keys]
    )
    total_rows = (
        left.count() if counts is None else counts.agg(F.sum("count")).first()[0]
    )
    counts = left.groupBy(*join_keys).count() if counts is None else counts
    skew_threshold = max((total_rows or 0) / shuffle_partitions(left.sparkSession), 1.0)
    hot_keys = dict(
        counts.filter(F.col("count") > skew_threshold)
        .select(key_hash, "count")
        .collect()
    )
    if not hot_keys:
        return left.join(right, join_keys, how)

    salt_count = F.when(
        key_hash.isin(list(hot_keys)),
        math.ceil(max(hot_keys.values()) / skew_threshold),
    ).otherwise(1)
    salted_left = left.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), salt_count))
    replicated_right = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_left.join(replicated_right, [*join_keys, "_salt"], how).drop("_salt")
