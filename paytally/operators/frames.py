"""Helpers for creating and unioning DataFrames and estimating their input size."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL schema, in a form the optimizer can prune."""
    return (
        spark.range(1)
        .selectExpr(f"inline(cast(null AS array<struct<{schema}>>))")
        .limit(0)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(tag_col: str, **dfs: DataFrame) -> DataFrame:
    """Like ``union_by_name``, with each DataFrame's keyword in a leading ``tag_col`` column."""
    return union_by_name(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate total input file size; very large if any input size is unknown (e.g. a stream)."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
