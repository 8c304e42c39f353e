"""Row numbering and joins for skewed data, where one key may hold a third of a table.

Each key's rows are salted into hash buckets (``_lane``), so tasks process buckets rather than whole keys.
Only one summary row per bucket is combined with the key's other buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.session import shuffle_partitions
from indicator_mart.workspace import materialize


class RowNumbering:
    """Number each key's rows consecutively from 0, in ascending order of the 64-bit ``order_hash``.

    Null is treated as a regular key. The input is scanned twice: once for the counts and again by ``rows``.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_hash: Column):
        self._rows = rows.withColumns(
            {
                "_key": F.struct(*keys),
                "_lane": _hash_bucket(rows, order_hash),
                "_draw": order_hash,
            }
        )
        self._lanes = materialize(self._rows.groupBy(*keys, "_lane").count())
        self._keys = keys

    def counts(self) -> DataFrame:
        """Return the row ``count`` for each key."""
        return self._lanes.groupBy(*self._keys).agg(F.sum("count").alias("count"))

    def rows(self, lookup: DataFrame | None = None) -> DataFrame:
        """Return the rows with their ``position``, inner-joined to ``lookup`` (one row per key) if given."""
        key = F.struct(*self._keys).alias("_key")
        running_count = F.sum("count").over(Window.partitionBy("_key").orderBy("_lane"))
        offsets = self._lanes.select(key, "*").select(
            "_key", "_lane", (running_count - F.col("count")).alias("_start")
        )
        if lookup is not None:
            offsets = offsets.join(lookup.select(key, "*").drop(*self._keys), "_key")
        position = (
            F.col("_start")
            + F.row_number().over(Window.partitionBy("_key", "_lane").orderBy("_draw"))
            - 1
        )
        numbered = self._rows.join(offsets, ["_key", "_lane"]).withColumn(
            "position", position
        )
        return numbered.drop("_key", "_lane", "_draw", "_start")


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, join_key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup``, which has one row per ``join_key``, salting on the ``spread_by`` columns of ``rows``."""
    salted_rows = rows.withColumn("_lane", _hash_bucket(rows, F.xxhash64(*spread_by)))
    salted_lookup = (
        salted_rows.select(join_key, "_lane").distinct().join(lookup, join_key)
    )
    return salted_rows.join(salted_lookup, [join_key, "_lane"], "left").drop("_lane")


def _hash_bucket(rows: DataFrame, hash_col: Column) -> Column:
    """Bucket a hash by its leading bits, using enough bits for at least one bucket per shuffle partition.

    Buckets preserve hash order, so results do not depend on the bucket count.
    """
    return F.shiftright(
        hash_col, 64 - shuffle_partitions(rows.sparkSession).bit_length()
    )
