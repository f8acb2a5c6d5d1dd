"""Cleaning operators: clipping, rare levels, placeholder handling, recodes and imputation.

Fitted state is either a handful of scalars (bounds, modes) kept as literals
in the replay plan, or a per-level / per-group table replayed with a
size-checked lookup join.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.functions.expressions import clip, melt, nan_to_null
from wellspring.functions.stats import (SMALL_LOOKUP_ROWS, collect_if_small, exact_quantiles, join_values, literal_map, lookup_join,
                                        top_level)

RARE = "Rare"

# Synonym levels merged before modelling.
RECODES = {
    "payment": {"pay annually": "annually", "pay per bucket": "per bucket",
                "pay when scheme fails": "on failure", "pay monthly": "monthly"},
    "water_quality": {"soft": "good", "fluoride abandoned": "fluoride"},
    "waterpoint_type": {"dam": "other"},
    "region_code": {40: 60},
}


def recode(col: Column, mapping: Mapping) -> Column:
    """Replace exact whole values by their synonyms; others pass through."""
    out = col
    for old, new in mapping.items():
        out = F.when(col == F.lit(old), F.lit(new)).otherwise(out)
    return out


def recode_values(df: DataFrame, recodes: Mapping = RECODES) -> DataFrame:
    return df.withColumns({c: recode(F.col(c), m).cast(df.schema[c].dataType)
                           for c, m in recodes.items() if c in df.columns})


# --- clipping -------------------------------------------------------------------------------

CLIP_METHODS = ("sigma", "iqr", "upper", "lower", "quantiles")


def clip_bounds(df: DataFrame, columns: list[str], method: str, max_quantile: float = 0.99,
                min_quantile: float = 0.01) -> dict:
    """Per-column (lower, upper) bounds; a None bound is not applied."""
    long = melt(df, [], columns, "double").select("column", nan_to_null(F.col("value")).alias("value"))
    long = long.where(F.col("value").isNotNull())
    bounds = {c: (None, None) for c in columns}
    if method == "sigma":
        for r in long.groupBy("column").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("m"),
                                             F.stddev_samp("value").alias("s")).collect():
            if r["n"] >= 2:
                bounds[r["column"]] = (r["m"] - 3 * r["s"], r["m"] + 3 * r["s"])
        return bounds
    probs = {"iqr": [0.25, 0.75], "upper": [max_quantile], "lower": [min_quantile],
             "quantiles": [min_quantile, max_quantile]}[method]
    q = exact_quantiles(long, probs)
    for c, v in q.items():
        if method == "iqr":
            iqr = v[0.75] - v[0.25]
            bounds[c] = (v[0.25] - 1.5 * iqr, v[0.75] + 1.5 * iqr)
        elif method == "upper":
            bounds[c] = (None, v[max_quantile])
        elif method == "lower":
            bounds[c] = (v[min_quantile], None)
        else:
            bounds[c] = (v[min_quantile], v[max_quantile])
    return bounds


def apply_clip(df: DataFrame, bounds: dict) -> DataFrame:
    return df.withColumns({c: clip(F.col(c).cast("double"), lo, hi) for c, (lo, hi) in bounds.items()})


# --- rare levels ---------------------------------------------------------------------------

def level_table(df: DataFrame, columns: list[str]) -> DataFrame:
    long = melt(df, [], columns, "string", "column", "level").where(F.col("level").isNotNull())
    return long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("count"))


def fit_rare_levels(df: DataFrame, columns: list[str], min_count: int = 25) -> DataFrame:
    """(column, level) of levels held by at least ``min_count`` rows."""
    return level_table(df, columns).where(F.col("count") >= max(min_count, 1)).select("column", "level")


def apply_rare_levels(df: DataFrame, kept: DataFrame, columns: list[str]) -> DataFrame:
    """Kept levels stay, other non-null values (unseen ones too) become 'Rare', nulls stay null.

    Levels become literals, those of columns with few levels first; only columns that
    are left when ``SMALL_LOOKUP_ROWS`` are reached are joined with theirs.
    """
    rows, inlined = collect_if_small(kept), columns
    if rows is None:
        held = {r["column"]: r["count"] for r in kept.groupBy("column").count().collect()}
        ascending = sorted(columns, key=lambda c: held.get(c, 0))
        up_to = accumulate(held.get(c, 0) for c in ascending)
        inlined = [c for c, n in zip(ascending, up_to) if n <= SMALL_LOOKUP_ROWS]
        rows = kept.where(F.col("column").isin(inlined)).collect()
    levels = {c: [] for c in inlined}
    for r in rows:
        levels.setdefault(r["column"], []).append(r["level"])
    out = df.withColumns({c: F.when(F.col(c).isNull(), F.lit(None).cast("string"))
                         .when(F.col(c).cast("string").isin(levels[c]), F.col(c).cast("string"))
                         .otherwise(F.lit(RARE)) for c in inlined})
    for c in (c for c in columns if c not in inlined):
        k = kept.where(F.col("column") == c).select(F.col("level").alias(f"__k_{c}"))
        out = lookup_join(out, k, out[c].cast("string") == F.col(f"__k_{c}"), "left")
        out = out.withColumn(c, F.when(F.col(c).isNull(), F.lit(None).cast("string"))
                             .when(F.col(f"__k_{c}").isNotNull(), F.col(c).cast("string"))
                             .otherwise(F.lit(RARE))).drop(f"__k_{c}")
    return out


def single_level_columns(df: DataFrame, columns: list[str], min_count: int = 25) -> DataFrame:
    """Levels per column after rare grouping; ``dropped`` when exactly one remains."""
    counts = level_table(df, columns)
    per = counts.groupBy("column").agg(
        F.count_if(F.col("count") >= min_count).alias("kept"),
        F.count_if(F.col("count") < min_count).alias("rare"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    j = names.join(F.broadcast(per), "column", "left")
    levels = F.coalesce(F.col("kept"), F.lit(0)) + F.when(F.col("rare") > 0, 1).otherwise(0)
    return j.select("column", levels.cast("long").alias("levels"), (levels == 1).alias("dropped"))


# --- flags ---------------------------------------------------------------------------------

def two_valued_columns(df: DataFrame, columns: list[str]) -> dict:
    """Columns with exactly two distinct non-null values -> (lower, higher).

    Distinct counts come from one aggregate over the unpivoted levels; typed
    minimum and maximum are then taken only for the qualifying columns.
    """
    from wellspring.operators.profile import profile_distinct
    two = [r["column"] for r in profile_distinct(df, columns).collect() if r["distinct"] == 2]
    if not two:
        return {}
    agg = df.agg(*[F.min(F.col(c)).alias(f"lo_{c}") for c in two],
                 *[F.max(F.col(c)).alias(f"hi_{c}") for c in two]).first()
    return {c: (agg[f"lo_{c}"], agg[f"hi_{c}"]) for c in columns if c in two}


def flag_expr(c: str, hi) -> Column:
    return F.when(F.col(c).isNotNull(), F.when(F.col(c) == F.lit(hi), 1.0).otherwise(0.0))


# --- imputation ----------------------------------------------------------------------------

def fit_group_means(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    return df.groupBy(key).agg(*[F.avg(c).alias(f"__m_{c}") for c in columns])


def apply_group_means(df: DataFrame, means: DataFrame, key: str, columns: list[str]) -> DataFrame:
    rows = collect_if_small(means)
    if rows is not None:
        return df.withColumns({c: F.coalesce(F.col(c), F.try_element_at(
            literal_map([(r[key], r[f"__m_{c}"]) for r in rows if r[key] is not None and r[f"__m_{c}"] is not None]),
            F.col(key))) for c in columns}) if rows else df
    j = lookup_join(df, means, key, "left")
    return j.withColumns({c: F.coalesce(F.col(c), F.col(f"__m_{c}")) for c in columns}) \
        .drop(*[f"__m_{c}" for c in columns])


def global_mode(df: DataFrame, column: str):
    """Most frequent non-null value, ties to the smallest (one bounded aggregate)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("cnt"))
    row = counts.agg(top_level(F.col(column), F.col("cnt")).alias("t")).first()["t"]
    return None if row is None else row["value"]


def fit_mode_tables(df: DataFrame, key_sets: list[list[str]], columns: list[str]) -> list[DataFrame]:
    """One (keys..., __mode_<col>...) table per key set, modes from the given rows."""
    from wellspring.operators.grouping import group_mode
    tables = []
    for keys in key_sets:
        modes = group_mode(df, keys, columns)
        wide = modes.groupBy(*keys).pivot("column", columns).agg(F.first("mode"))
        tables.append(wide.select(*keys, *[F.col(c).alias(f"__mode_{c}") for c in columns]))
    return tables


def apply_mode_cascade(df: DataFrame, tables: list[DataFrame], key_sets: list[list[str]],
                       columns: list[str]) -> DataFrame:
    """Fill nulls from the first key set whose group mode exists; no global fallback."""
    filled = {c: F.col(c) for c in columns}
    small = [collect_if_small(t) for t in tables]
    if all(r is not None for r in small):
        out = df
        for i, (keys, rows) in enumerate(zip(key_sets, small)):
            key_expr = F.concat_ws("\u0001", *[F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in keys])
            modes = {"\u0001".join("\u0000" if r[k] is None else str(r[k]) for k in keys): tuple(r[f"__mode_{c}"] for c in columns) for r in rows}
            out = join_values(out, key_expr, [f"__m{i}_{c}" for c in columns], modes, pa.string())
            filled = {c: F.coalesce(filled[c], F.col(f"__m{i}_{c}")) for c in columns}
        return out.withColumns(filled).select(*df.columns)
    out = df
    for i, (keys, table) in enumerate(zip(key_sets, tables)):
        renamed = table.select(*[F.col(k).alias(f"__k{i}_{k}") for k in keys],
                               *[F.col(f"__mode_{c}").alias(f"__m{i}_{c}") for c in columns])
        cond = None
        for k in keys:
            e = out[k].eqNullSafe(F.col(f"__k{i}_{k}"))
            cond = e if cond is None else cond & e
        out = lookup_join(out, renamed, cond, "left").drop(*[f"__k{i}_{k}" for k in keys])
        for c in columns:
            filled[c] = F.coalesce(filled[c], F.col(f"__m{i}_{c}"))
    out = out.withColumns(filled)
    return out.drop(*[c for c in out.columns if c.startswith("__m")])
