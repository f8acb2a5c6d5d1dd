"""Look up what every text holds in a table that grows with the corpus.

A few values are in most texts, and most values are in a few. The former, up to a
fixed number, go to every task and are looked up where a text is read, so no key
is left that a large share of all rows meets under. Only the rest is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def most_frequent(table: DataFrame, count: str, limit: int) -> DataFrame:
    """Those rows of ``table`` with the greatest ``count``, down to a level that at most ``limit`` rows reach."""
    level = F.floor(4 * F.log2(F.col(count))).cast("int")
    levels, least, rows = table.groupBy(level.alias("level")).count().collect(), 1000, 0
    for r in sorted(levels, key=lambda r: -r["level"]):
        rows += r["count"]
        if rows > limit:
            break
        least = r["level"]
    return table.where(level >= least)


def add_rest(found: DataFrame, table: DataFrame, key: str, sums: dict[str, Column]) -> DataFrame:
    """``found`` with each of ``sums`` added to the column of its name.

    ``found`` has a unique ``row`` and ``rest``, an array of structs of ``key`` and
    times. ``sums`` are expressions over times and the columns of ``table``, which
    holds every key once; they are summed over a row's ``rest``.
    """
    each = found.where(F.size("rest") > 0).select("row", F.inline("rest"))
    more = each.join(table, key).groupBy("row").agg(*[F.sum(value).alias(f"more_{name}") for name, value in sums.items()])
    return found.join(more, "row", "left").withColumns(
        {name: F.col(name) + F.coalesce(F.col(f"more_{name}"), F.lit(0)) for name in sums})
