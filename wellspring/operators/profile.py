"""Table profiles: types, nulls, distinct counts, numeric summaries, top levels.

Column-wise statistics are computed for all columns in one pass: either one
wide aggregate (counts, moments) or one aggregate over the unpivoted
(column, level) rows, which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring.functions.expressions import (COLUMN_MISSING_CODES, EXPORT_MISSING_TOKENS,
                                              LATITUDE_ZERO, UNKNOWN_TOKENS, melt, melt_levels,
                                              nan_to_null)
from wellspring.functions.stats import exact_quantiles, top_level


def _rows_frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def profile_nulls(df: DataFrame) -> DataFrame:
    """Type name, row count, non-null and null count per column."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(c)).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    types = F.create_map(*[x for f in df.schema.fields
                           for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    long = wide.unpivot(["__rows"], df.columns, "column", "non_null")
    return long.select(
        "column",
        F.lower(F.element_at(types, F.col("column"))).alias("dtype"),
        F.col("__rows").alias("rows"),
        F.col("non_null").cast("long").alias("non_null"),
        (F.col("__rows") - F.col("non_null")).cast("long").alias("nulls"))


def level_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, level, count) for every non-null level of the given columns."""
    long = melt_levels(df, [], columns)
    return (long.where(F.col("level").isNotNull())
            .groupBy("column", "level").agg(F.count(F.lit(1)).alias("count")))


def profile_distinct(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values per column (all columns listed)."""
    columns = columns or df.columns
    counts = level_counts(df, columns).groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return (names.join(F.broadcast(counts), "column", "left")
            .select("column", F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct")))


def profile_distinct_approx(df: DataFrame, rsd: float = 0.05, exact_below: int = 200) -> DataFrame:
    """HyperLogLog++ distinct counts; columns estimated under ``exact_below`` are recounted exactly.

    The exact recount only touches low-cardinality columns, so its
    aggregation state stays small whatever the table size.
    """
    long = melt_levels(df, [], df.columns)
    approx = long.groupBy("column").agg(
        F.approx_count_distinct("level", min(rsd / 5, 0.01)).alias("n"))
    row = {c: 0 for c in df.columns}
    row.update({r["column"]: r["n"] for r in approx.collect()})
    low = [c for c in df.columns if row[c] < exact_below]
    exact = {}
    if low:
        exact = {r["column"]: r["distinct"] for r in profile_distinct(df, low).collect()}
    rows = [(c, int(exact.get(c, row[c]))) for c in df.columns]
    return df.sparkSession.createDataFrame(rows, "column string, approx_distinct long")


def numeric_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, max per column, NaN and null skipped."""
    long = melt(df, [], columns, "double").select("column", nan_to_null(F.col("value")).alias("value"))
    return long.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))


def profile_numeric(df: DataFrame, columns: list[str], approx_accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample std, min, quartiles, max per numeric column.

    Exact quartiles use distributed order statistics; with ``approx_accuracy``
    they come from ``percentile_approx`` (rank error about 1 / accuracy).
    """
    spark = df.sparkSession
    long = melt(df, [], columns, "double").select("column", nan_to_null(F.col("value")).alias("value"))
    moments = long.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    probs = [0.25, 0.5, 0.75]
    if approx_accuracy:
        q = long.groupBy("column").agg(
            F.percentile_approx("value", probs, approx_accuracy).alias("_q"))
        q = q.select("column", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75"])])
    else:
        qs = exact_quantiles(long.where(F.col("value").isNotNull()), probs)
        q = spark.createDataFrame([(c, v[0.25], v[0.5], v[0.75]) for c, v in qs.items()],
                                  "column string, q25 double, q50 double, q75 double")
    names = spark.createDataFrame([(c,) for c in columns], "column string")
    out = names.join(moments, "column", "left").join(F.broadcast(q), "column", "left")
    return out.select("column", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      "mean", "std", "min", "q25", "q50", "q75", "max")


def profile_categorical(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, distinct, most frequent level (ties to smallest) and its frequency."""
    spark = df.sparkSession
    counts = level_counts(df, columns)
    per = counts.groupBy("column").agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).alias("distinct"),
        top_level(F.col("level"), F.col("count")).alias("_top"))
    names = spark.createDataFrame([(c,) for c in columns], "column string")
    out = names.join(F.broadcast(per), "column", "left")
    return out.select(
        "column", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
        F.col("_top.value").alias("top"),
        F.coalesce(-F.col("_top.neg"), F.lit(0)).cast("long").alias("freq"))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every non-null level with its count, ranked within its column."""
    counts = level_counts(df, columns)
    w = Window.partitionBy("column").orderBy(F.desc("count"), F.asc("level"))
    return counts.select("column", F.col("level").alias("value"),
                         F.col("count").cast("long").alias("count"),
                         F.row_number().over(w).cast("int").alias("rank"))


def sentinel_audit(df: DataFrame) -> DataFrame:
    """Zero placeholders per column and rows with all three geo columns zero."""
    lat0 = (F.col("latitude") == 0) | (F.col("latitude") == F.lit(LATITUDE_ZERO))
    checks = {
        "longitude": F.col("longitude") == 0,
        "latitude": lat0,
        "gps_height": F.col("gps_height") == 0,
        "population": F.col("population") == 0,
        "construction_year": F.col("construction_year") == 0,
        "geo_all_zero": (F.col("longitude") == 0) & lat0 & (F.col("gps_height") == 0),
    }
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(F.coalesce(e, F.lit(False))).alias(k) for k, e in checks.items()])
    long = wide.unpivot(["__rows"], list(checks), "check", "rows")
    return long.select("check", F.col("rows").cast("long").alias("rows"),
                       (F.col("rows") / F.col("__rows")).alias("share"))


def placeholder_predicate(name: str, dtype: T.DataType):
    """True where a non-null value is a missing-value placeholder."""
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        tokens = list(UNKNOWN_TOKENS) + list(EXPORT_MISSING_TOKENS) + COLUMN_MISSING_CODES.get(name, [])
        return c.isin(tokens)
    if name == "latitude":
        return (c == 0) | (c == F.lit(LATITUDE_ZERO))
    if name in ("longitude", "gps_height", "population", "construction_year"):
        return c == 0
    return None


def data_quality_report(df: DataFrame) -> DataFrame:
    """Nulls, placeholders, missing share and distinct values per column, plus copies."""
    spark = df.sparkSession
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        pred = placeholder_predicate(f.name, f.dataType)
        aggs.append((F.count_if(F.coalesce(pred, F.lit(False))) if pred is not None
                     else F.lit(0).cast("long")).alias(f"p_{f.name}"))
    stats = df.agg(*aggs).collect()[0].asDict()
    distinct_rows = df.distinct().count()
    rows = stats["__rows"]
    copies = rows - distinct_rows
    dist = {r["column"]: r["distinct"] for r in profile_distinct(df).collect()}
    out = [(c, rows, stats[f"n_{c}"], stats[f"p_{c}"],
            (stats[f"n_{c}"] + stats[f"p_{c}"]) / rows if rows else None, dist[c], copies)
           for c in df.columns]
    return spark.createDataFrame(out, "column string, rows long, nulls long, placeholders long, "
                                      "missing_share double, distinct long, copies long")


def class_distribution(labelled: DataFrame) -> DataFrame:
    """Rows and share per status class of labelled rows."""
    counts = labelled.groupBy("target", "status_group").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(F.col("target").cast("int").alias("target"), "status_group",
                         F.col("rows").cast("long").alias("rows"),
                         (F.col("rows") / total).alias("share"))
