"""The star schema as four DataFrames, and the joins between natural and surrogate keys.

No join here uses a broadcast hint. Services and groups grow with the data, so the planner
chooses by size: it broadcasts a small dimension, and shuffles a large one with skew handling.
Either way the facts are the streamed side of the join; see ``with_lookup_join_hint``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from indicator_mart.model import (
    DIMENSIONS,
    FACT_TABLE,
    GROUP_DIM,
    PERIOD_DIM,
    SERVICE_DIM,
    Dimension,
)
from indicator_mart.partitioning import with_lookup_join_hint

NAMED_FACT_COLUMNS = [
    "fact_id",
    "service",
    "source_year",
    "group_name",
    "indicator",
    "period",
    "value",
]


@dataclass(frozen=True)
class Dimensions:
    """The three dimension tables."""

    services: DataFrame
    groups: DataFrame
    periods: DataFrame

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The DataFrames by table name."""
        return {
            SERVICE_DIM.table: self.services,
            GROUP_DIM.table: self.groups,
            PERIOD_DIM.table: self.periods,
        }

    def members(self, dimension: Dimension) -> DataFrame:
        """Return the surrogate and natural key of each member of a dimension."""
        return self.tables[dimension.table].select(dimension.id, dimension.key)


@dataclass(frozen=True)
class Star(Dimensions):
    """The dimension tables and the fact table that references them."""

    facts: DataFrame

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The DataFrames by table name, dimensions first."""
        return {**super().tables, FACT_TABLE: self.facts}


def flatten(star: Star, how: str = "inner") -> DataFrame:
    """Join the facts to every dimension. Use ``how="left"`` to keep facts with no matching dimension row."""
    joined = star.facts
    for dimension in DIMENSIONS:
        joined = joined.join(
            with_lookup_join_hint(star.tables[dimension.table]), dimension.id, how
        )
    return joined.select(*NAMED_FACT_COLUMNS, "year", "month")


def denormalize_facts(star: Star) -> DataFrame:
    """Return every fact with its dimensions' natural keys, which are null where no dimension row matches."""
    return flatten(star, "left").select(*NAMED_FACT_COLUMNS)


def resolve_keys(
    rows: DataFrame,
    dimensions: Dimensions,
    lookup_dims: Sequence[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Add the surrogate keys of ``lookup_dims`` by exact natural key match, or null where there is no match."""
    resolved = rows
    for dimension in lookup_dims:
        resolved = resolved.join(
            with_lookup_join_hint(dimensions.members(dimension)), dimension.key, "left"
        )
    return resolved.select(*rows.columns, *[dimension.id for dimension in lookup_dims])
