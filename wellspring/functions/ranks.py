"""Ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.session import write_scratch


def rank_within(df: DataFrame, groups: list[str], order: list[str | Column], name: str) -> DataFrame:
    """Add each row's number from 1 within its group by ``order``, which has to tell all rows of a group apart.

    Rows are dealt to partitions by ranges of (groups, order) and numbered there; a
    partition's part of a group starts after those before it. So a group with most of
    the rows is spread over many tasks. The ordered rows are written first, as their
    numbers depend on how they were dealt.
    """
    ordered = write_scratch(df.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
                              .withColumn("__number", F.monotonically_increasing_id()), "ordered")
    ordered = ordered.withColumn("__part", F.shiftright("__number", 33))
    parts = ordered.groupBy(*groups, "__part").agg(F.count("*").alias("rows"), F.min("__number").alias("first"))
    before = F.sum("rows").over(Window.partitionBy(*groups).orderBy("__part")) - F.col("rows")
    parts = parts.select(*[F.col(g).alias(f"__{g}") for g in groups], F.col("__part").alias("__of"), (before - F.col("first") + 1).alias("__offset"))
    same = F.col("__part") == F.col("__of")
    for g in groups:
        same = same & ordered[g].eqNullSafe(F.col(f"__{g}"))
    return ordered.join(parts, same).select(*df.columns, (F.col("__number") + F.col("__offset")).cast("int").alias(name))
