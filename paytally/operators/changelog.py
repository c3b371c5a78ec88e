"""Operators for merging a change data capture (CDC) log into a snapshot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from paytally.operators.joins import split_by_key_filter


def is_delete() -> Column:
    """Return a predicate matching deletes. It is false for snapshot rows, whose ``op`` is null."""
    return expr("op <=> 'D'")


def latest_per_key(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version``. Nulls count as oldest.

    Spark applies the rank-one filter within each input partition before the shuffle, so even a hot
    key shuffles only one row per partition.
    """
    window = Window.partitionBy(*keys).orderBy(desc(version))
    ranked = rows.withColumn("_rank", row_number().over(window))
    return ranked.where("_rank = 1").drop("_rank")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each id, regardless of duplicate or out-of-order delivery."""
    return latest_per_key(changes, ["id"], "change_id")


def get_unchanged_rows(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Return rows whose id has no change. Rows ruled out by the key filter skip the shuffle."""
    changed_ids = changes.select("id")
    maybe_changed, unchanged = split_by_key_filter(rows, changed_ids)
    return unchanged.unionByName(
        maybe_changed.join(changed_ids.distinct(), "id", "left_anti")
    )


def apply_changelog(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest change for each id to the snapshot as an upsert or a delete."""
    upserts = latest_changes(changes).where(~is_delete())
    return get_unchanged_rows(snapshot, changes).unionByName(
        upserts.select(*snapshot.columns)
    )
