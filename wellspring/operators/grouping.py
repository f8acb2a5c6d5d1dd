"""Per-group moments and modes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.functions.expressions import melt
from wellspring.functions.stats import top_level


def group_moments(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Count, mean and sample std of each column per group (nulls skipped)."""
    long = melt(df, keys, columns, "double")
    return long.groupBy(*keys, "column").agg(
        F.count("value").cast("long").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"))


def group_mode(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Most frequent non-null value per group and column, ties to the smallest.

    Counts per (group, value) are combined map-side, so a hot group or value
    never gathers its raw rows in one task. All-null groups give a null mode.
    """
    long = melt(df, keys, columns, "string")
    counts = long.groupBy(*keys, "column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    per = counts.groupBy(*keys, "column").agg(top_level(F.col("value"), F.col("cnt")).alias("_t"))
    return per.select(*keys, "column", F.col("_t.value").alias("mode"),
                      F.coalesce(-F.col("_t.neg"), F.lit(0)).cast("long").alias("mode_rows"))
