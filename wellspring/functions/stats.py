"""Distributed statistics helpers with bounded driver state.

* ``select_ranks`` finds exact order statistics (the value at a 0-based rank)
  for many groups at once by iterative histogram refinement: each pass is one
  partial/final hash aggregate of (group, bucket) counts, so no group's values
  are ever buffered in one task and only a few thousand bucket rows reach the
  driver per pass. ``exact_quantiles`` builds linear-interpolated quantiles
  (position (n - 1) p) on top of it.
* ``cumulative_below`` gives, for every distinct value of a group, the counts
  of strictly smaller values, using approximate-quantile range buckets so the
  ordering work is spread over many tasks instead of one per group.
* ``lookup_join`` broadcasts a lookup side only after checking its row count.
* ``top_level`` picks the most frequent level (ties to the smallest) with a
  bounded struct aggregate instead of buffering a value map.
"""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1024
COLLECT_LIMIT = 4096
MAX_PASSES = 12
BROADCAST_ROWS = 2_000_000


def lookup_join(df: DataFrame, lookup: DataFrame, on, how: str = "left",
                max_broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join with a lookup table, broadcasting it only when its size is checked small.

    Larger lookups use a shuffle join; AQE's skew-join handling splits hot keys.
    """
    n = lookup.count()
    side = F.broadcast(lookup) if n <= max_broadcast_rows else lookup
    return df.join(side, on, how)


SMALL_LOOKUP_ROWS = 20_000


def collect_if_small(lookup: DataFrame, max_rows: int = SMALL_LOOKUP_ROWS):
    """Rows of a fitted lookup table when it has at most ``max_rows`` rows, else None.

    Small fitted tables are inlined into the replay plan as literal maps or
    sets, which keeps long cleaning chains free of joins; larger ones are
    joined instead.
    """
    rows = lookup.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def literal_map(pairs) -> Column:
    """A literal map column from (key, value) pairs."""
    flat = []
    for k, v in pairs:
        flat += [F.lit(k), F.lit(v)]
    return F.create_map(*flat) if flat else F.create_map().cast("map<string,string>")


def join_values(df: DataFrame, key: Column, names: list[str], values: dict[str, tuple], kind: pa.DataType) -> DataFrame:
    """Append the columns ``names``, whose values a small fitted table holds for each text ``key``; null for other keys.

    A hash join finds a row's values at once, where a literal map is searched from its start for every row.
    """
    held = {"__key": pa.array(list(values), pa.string())} | \
        {n: pa.array([v[i] for v in values.values()], kind) for i, n in enumerate(names)}
    return df.join(F.broadcast(df.sparkSession.createDataFrame(pa.table(held))), key == F.col("__key"), "left").drop("__key")


def top_level(value: Column, count: Column) -> Column:
    """Aggregate giving struct(neg, value) of the most frequent value, ties to smallest.

    Use on a (group, value, count) table; ``.value`` of the result is the mode.
    Rows with a null value are ignored.
    """
    return F.min(F.when(value.isNotNull(), F.struct((-count).alias("neg"), value.alias("value"))))


def _as_double(col: Column) -> Column:
    return col.cast("double")


def select_ranks(long_df: DataFrame, requests: dict, group: str = "column",
                 value: str = "value", with_below: bool = False) -> dict:
    """Exact values at 0-based ranks.

    ``long_df`` holds (group, value) rows with non-null, non-NaN numeric
    values. ``requests`` maps group -> iterable of ranks. Returns a dict
    (group, rank) -> value (a double), or -> (value, rows below value) with
    ``with_below``.
    """
    spark = long_df.sparkSession
    data = long_df.select(F.col(group).cast("string").alias("g"), _as_double(F.col(value)).alias("v"))
    groups = sorted(requests)
    if not groups:
        return {}
    bounds = {r["g"]: (r["lo"], r["hi"]) for r in
              data.where(F.col("g").isin(groups)).groupBy("g")
              .agg(F.min("v").alias("lo"), F.max("v").alias("hi")).collect()}
    state = {}
    for g in groups:
        if g not in bounds:
            continue
        lo, hi = bounds[g]
        for r in set(int(x) for x in requests[g]):
            state[(g, r)] = [lo, hi, 0, None]  # lo, hi, below, bucket count
    result = {}
    for _ in range(MAX_PASSES):
        active = {k: s for k, s in state.items() if k not in result}
        for k, s in list(active.items()):
            if s[0] == s[1]:
                result[k] = (s[0], s[2])
                del active[k]
        if not active:
            break
        small = {k: s for k, s in active.items() if s[3] is not None and s[3] <= COLLECT_LIMIT}
        if small:
            _collect_ranks(spark, data, small, result)
            continue
        intervals = sorted({(k[0], s[0], s[1]) for k, s in active.items()})
        iv = spark.createDataFrame([(i, g, lo, hi) for i, (g, lo, hi) in enumerate(intervals)],
                                   "tid int, g string, lo double, hi double")
        joined = data.join(F.broadcast(iv), (data.g == iv.g) & (data.v >= iv.lo) & (data.v <= iv.hi))
        width = F.col("hi") - F.col("lo")
        bucket = F.least(F.floor((F.col("v") - F.col("lo")) / width * BUCKETS).cast("int"),
                         F.lit(BUCKETS - 1))
        hist = (joined.groupBy("tid", bucket.alias("b"))
                .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("mn"), F.max("v").alias("mx"))
                .collect())
        per_tid = defaultdict(list)
        for row in hist:
            per_tid[row["tid"]].append((row["b"], row["n"], row["mn"], row["mx"]))
        index = {t: i for i, t in enumerate(intervals)}
        for k, s in active.items():
            rows = sorted(per_tid[index[(k[0], s[0], s[1])]])
            cum = s[2]
            for _, n, mn, mx in rows:
                if k[1] < cum + n:
                    state[k] = [mn, mx, cum, n]
                    break
                cum += n
    for k in state:
        if k not in result:  # refinement stalled: collect what is left
            _collect_ranks(spark, data, {k: state[k]}, result)
    if with_below:
        return result
    return {k: v[0] for k, v in result.items()}


def _collect_ranks(spark: SparkSession, data: DataFrame, small: dict, result: dict) -> None:
    intervals = sorted({(k[0], s[0], s[1]) for k, s in small.items()})
    iv = spark.createDataFrame([(i, g, lo, hi) for i, (g, lo, hi) in enumerate(intervals)],
                               "tid int, g string, lo double, hi double")
    joined = data.join(F.broadcast(iv), (data.g == iv.g) & (data.v >= iv.lo) & (data.v <= iv.hi))
    values = defaultdict(list)
    for row in joined.select("tid", "v").collect():
        values[row["tid"]].append(row["v"])
    index = {t: i for i, t in enumerate(intervals)}
    for k, s in small.items():
        vals = sorted(values[index[(k[0], s[0], s[1])]])
        v = vals[k[1] - s[2]]
        result[k] = (v, s[2] + bisect.bisect_left(vals, v))


def select_pairs(df: DataFrame, group: str, key: str, tiebreak: str, requests: dict) -> dict:
    """Rows at 0-based ranks in (key, tiebreak) order, per group.

    Returns (group, rank) -> (key value, tiebreak value). The key is selected
    first; ties on the key are resolved by a second selection on the
    tiebreak among the tied rows only, so a heavily repeated key value is
    still handled by aggregates rather than collected.
    """
    spark = df.sparkSession
    base = df.select(F.col(group).cast("string").alias("g"), F.col(key).cast("double").alias("k"),
                     F.col(tiebreak).cast("double").alias("t"))
    first = select_ranks(base.select("g", F.col("k").alias("v")), requests, "g", "v", with_below=True)
    if not first:
        return {}
    labels = []
    second_req = {}
    for i, ((g, r), (kv, below)) in enumerate(sorted(first.items())):
        label = f"r{i}"
        labels.append((label, g, kv))
        second_req[label] = [r - below]
    lab = spark.createDataFrame(labels, "label string, g string, kv double")
    tied = base.join(F.broadcast(lab), (base.g == lab.g) & (base.k == lab.kv)).select("label", F.col("t").alias("v"))
    second = select_ranks(tied, second_req, "label", "v")
    out = {}
    for i, ((g, r), (kv, _)) in enumerate(sorted(first.items())):
        out[(g, r)] = (kv, second[(f"r{i}", second_req[f"r{i}"][0])])
    return out


def at_or_after(key: Column, tiebreak: Column, bound: tuple) -> Column:
    """(key, tiebreak) >= bound in lexicographic order."""
    kv, tv = bound
    return (key > F.lit(kv)) | ((key == F.lit(kv)) & (tiebreak >= F.lit(tv)))


def exact_quantiles(long_df: DataFrame, probs: list[float], group: str = "column",
                    value: str = "value") -> dict:
    """Linear-interpolated quantiles at position (n - 1) p for every group.

    Returns group -> {"n": count, p: quantile, ...}; groups without values are absent.
    """
    data = long_df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
    counts = {r[0]: r[1] for r in data.groupBy(group).count().collect()}
    requests = {}
    for g, n in counts.items():
        ranks = set()
        for p in probs:
            h = (n - 1) * p
            k = int(math.floor(h))
            ranks.update({k, min(k + 1, n - 1)})
        requests[g] = ranks
    picked = select_ranks(data, requests, group, value)
    out = {}
    for g, n in counts.items():
        out[g] = {"n": n}
        for p in probs:
            h = (n - 1) * p
            k = int(math.floor(h))
            lo = picked[(g, k)]
            hi = picked[(g, min(k + 1, n - 1))]
            out[g][p] = lo + (h - k) * (hi - lo)
    return out


def cumulative_below(freq: DataFrame, group: str, value: str, counts: list[str],
                     buckets: int = 256) -> DataFrame:
    """Add ``below_<c>``: sum of ``c`` over rows of the same group with a smaller value.

    ``freq`` has one row per (group, value). Values are range-bucketed by
    approximate quantiles of the group's distinct values; bucket offsets come
    from a tiny aggregate and the ordering happens within (group, bucket).
    ``freq`` is read several times, so it should be a written table.
    """
    probs = [i / buckets for i in range(1, buckets)]
    edges = freq.groupBy(group).agg(
        F.percentile_approx(F.col(value).cast("double"), probs, 10000).alias("_edges"))
    bucketed = freq.join(F.broadcast(edges), group).withColumn("_bucket", F.lit(0))
    for step in (1 << i for i in reversed(range((buckets - 1).bit_length()))):  # binary search for the edges below a value
        below = F.get("_edges", F.col("_bucket") + (step - 1)) < F.col(value).cast("double")
        bucketed = bucketed.withColumn("_bucket", F.col("_bucket") + F.when(below, step).otherwise(0))
    bucketed = bucketed.drop("_edges")
    totals = bucketed.groupBy(group, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in counts])
    w_tot = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "_bucket",
                            *[F.coalesce(F.sum(f"_t_{c}").over(w_tot), F.lit(0)).alias(f"_o_{c}")
                              for c in counts])
    w_in = Window.partitionBy(group, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    inner = bucketed.select("*", *[F.coalesce(F.sum(c).over(w_in), F.lit(0)).alias(f"_i_{c}")
                                   for c in counts])
    joined = inner.join(F.broadcast(offsets), [group, "_bucket"])
    return joined.select(*freq.columns,
                         *[(F.col(f"_o_{c}") + F.col(f"_i_{c}")).alias(f"below_{c}") for c in counts])


def hash_unit(seed: int, key: Column) -> Column:
    """Reproducible 60-bit unsigned hash of (seed, key), as a long.

    The first 15 hex digits of md5('<seed>:<key>'), so the same number can be
    computed in any SQL engine.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


LONG = T.LongType()
