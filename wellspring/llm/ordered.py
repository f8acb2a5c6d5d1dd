"""Let every row meet its successor in key order without a global sort in one task."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_PARTS = 20_000
SAMPLE = 20_000


def deal_in_order(df: DataFrame, key: str, ties: list[str], rows_per_part: int = 1000, around: bool = False) -> DataFrame:
    """Deal rows with neighbouring keys to the same partition, in order.

    Adds ``part`` and ``visitor``. Within a part, rows follow each other by
    ``key``, then ``ties``; after them comes a copy, marked as visitor, of the
    first row of the next part, so that every row but the last of all is followed
    by its successor. With ``around``, the first row of all visits the last part.
    Keys must not be null. Only a bounded sample of keys and one key for each of
    at most ``MOST_PARTS`` parts reach the driver.
    """
    parts = max(1, min(MOST_PARTS, df.count() // rows_per_part))
    sample = sorted(r[0] for r in df.select(key).orderBy(F.xxhash64(key)).limit(min(SAMPLE, 40 * parts)).collect())
    borders = np.array(sorted({sample[len(sample) * i // parts] for i in range(1, parts)})) if sample else np.array([])

    @F.pandas_udf("long")
    def part_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, keys.to_numpy(), side="right") if len(borders) else np.zeros(len(keys)))

    firsts = dict(df.select(key).groupBy(part_of(key).alias("part")).agg(F.min(key)).collect())
    order = sorted(firsts)
    before = {first: order[i - 1] for i, first in enumerate(order) if i or around}

    @F.pandas_udf("array<long>")
    def places(keys: pd.Series) -> pd.Series:
        home = np.searchsorted(borders, keys.to_numpy(), side="right") if len(borders) else np.zeros(len(keys), dtype=int)
        return pd.Series([[2 * p, 2 * before[p] + 1] if firsts[p] == k and p in before else [2 * p]
                          for p, k in zip(home.tolist(), keys)])

    dealt = df.withColumn("place", F.explode(places(key)))
    dealt = dealt.withColumns({"part": F.floor(F.col("place") / 2), "visitor": F.col("place") % 2 == 1}).drop("place")
    return dealt.repartition("part").sortWithinPartitions("part", "visitor", key, *ties)
