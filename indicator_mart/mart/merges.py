"""Merge group dimension members that are spelling variants of the same name."""

from collections.abc import Sequence

from pyspark.sql import functions as F

from indicator_mart.analytics.names import remap_facts, find_name_variants
from indicator_mart.mart.loads import new_load_id
from indicator_mart.mart.store import Mart
from indicator_mart.model import GROUP_DIM, NATIONAL_GROUP_NAMES, STORED_BATCH_KEY
from indicator_mart.workspace import materialize, temporary_tables


def merge_members(
    mart: Mart, preferred_names: Sequence[str] = NATIONAL_GROUP_NAMES
) -> None:
    """Merge each ``find_name_variants`` set into one surviving member, remapping facts and retiring the rest.

    Fact ids are preserved, and only batches with remapped facts are rewritten. Retirements are recorded first
    and members are deleted last, so referential integrity always holds and an interrupted merge can be rerun.
    """
    with temporary_tables(mart.spark):
        star = mart.star()
        survivors = star.groups.toDF("keep_id", "survivor_name")
        variants = find_name_variants(star.groups, star.facts, preferred_names)
        retired_groups = materialize(
            variants.filter(F.col("group_id") != F.col("keep_id")).join(
                survivors, "keep_id"
            )
        )
        if retired_groups.isEmpty():
            return
        audit_entries = retired_groups.select(
            "group_id",
            "group_name",
            F.col("keep_id").alias("survivor_id"),
            "survivor_name",
        )
        new_entries = audit_entries.join(
            mart.records("retired_groups"), ["group_id", "survivor_id"], "left_anti"
        )
        mart.record("retired_groups", new_entries, new_load_id())

        affected_batches = materialize(
            star.facts.join(retired_groups, "group_id", "left_semi")
            .select(*STORED_BATCH_KEY)
            .distinct()
        )
        if not affected_batches.isEmpty():
            mart.commit_facts(
                remap_facts(mart.facts_of(affected_batches), retired_groups),
                replaced=affected_batches,
            )
        mart.rewrite_members(
            GROUP_DIM, star.groups.join(retired_groups, "group_id", "left_anti")
        )
