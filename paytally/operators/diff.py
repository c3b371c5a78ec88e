"""Change detection between stored (target) rows and recomputed (source) rows.

Both operators return every row with a ``change`` label, which is null for unchanged rows. Keys
must not be null. Value comparisons are null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when


def _pack_values(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], alias: str
) -> DataFrame:
    return df.select(*keys, struct(*value_cols).alias(alias))


def diff_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label the inserts, updates and deletes needed to make ``target`` match ``source``.

    Deleted rows keep their target values; all other rows take their source values.
    """
    value_cols = [name for name in target.columns if name not in keys]
    old, new = col("_old"), col("_new")
    change = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old != new, "update")
    )
    return (
        _pack_values(target, keys, value_cols, "_old")
        .join(_pack_values(source, keys, value_cols, "_new"), list(keys), "full")
        .select(*keys, coalesce(new, old).alias("_kept"), change.alias("change"))
        .select(*keys, "_kept.*", "change")
    )


def patch(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    watched: Sequence[str],
    written: Sequence[str],
) -> DataFrame:
    """Update the ``target`` rows whose ``watched`` columns differ in ``source``.

    Only the ``written`` columns are overwritten with source values, including nulls.
    No rows are inserted or deleted.
    """
    new = col("_new")
    has_changed = struct(*watched) != struct(*[f"_new.{name}" for name in watched])
    is_update = col("change").isNotNull()
    return (
        target.join(
            _pack_values(source, keys, sorted({*watched, *written}), "_new"),
            list(keys),
            "left",
        )
        .withColumn("change", when(new.isNotNull() & has_changed, "update"))
        .withColumns(
            {name: when(is_update, new[name]).otherwise(col(name)) for name in written}
        )
        .drop("_new")
    )
