"""Expressions that generate rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def stack_values(values: Mapping[str, Column]) -> Column:
    """Unpivot ``values`` into one (label, value) row per entry, using a single scan instead of a union."""
    return F.stack(
        F.lit(len(values)),
        *[arg for label, value in values.items() for arg in (F.lit(label), value)]
    )


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive ``expression`` in a generator so Spark does not re-evaluate it in each filter on it."""
    return F.explode(F.array(expression))
