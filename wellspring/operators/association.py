"""Association between features and the class: bins, contingency counts,
weight of evidence, information value, Cramér's V, Pearson, Spearman and
Kendall statistics, and the weak-feature filter built on them.

Everything starts from one long table of (column, level, target) rows so a
single shuffle serves all features; per-level class counts are kept wide
(one count column per class) so row and column margins need no windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring.functions.expressions import as_level, melt, nan_to_null
from wellspring.functions.stats import cumulative_below
from wellspring.session import write_scratch

CLASSES = [0, 1, 2]
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)


def numeric_columns(df: DataFrame, columns: list[str]) -> list[str]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [c for c in columns if isinstance(types[c], NUMERIC_TYPES)]


def bin_bounds(long_values: DataFrame) -> DataFrame:
    """Per-column min and max of a (column, value) table, NaN and null skipped."""
    return (long_values.where(F.col("value").isNotNull())
            .groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi")))


def equal_width_bin(value: Column, lo: Column, hi: Column, bins: int = 5) -> Column:
    """Right-closed equal-width bin: number of inner edges strictly below the value.

    The minimum lands in bin 0; a constant column puts every value in the middle bin.
    """
    width = (hi - lo) / F.lit(bins)
    count = sum(F.when(value > lo + F.lit(i) * width, 1).otherwise(0) for i in range(1, bins))
    return F.when(value.isNull(), None).when(hi == lo, F.lit(bins // 2)).otherwise(count).cast("int")


def numeric_long(df: DataFrame, ids: list[str], columns: list[str]) -> DataFrame:
    """(ids..., column, value double) with NaN turned to null."""
    long = melt(df, ids, columns, "double")
    return long.select(*ids, "column", nan_to_null(F.col("value")).alias("value"))


def binned_long(df: DataFrame, ids: list[str], columns: list[str], bins: int = 5) -> DataFrame:
    """Numeric columns as (ids..., column, value, bin, lo, hi) with equal-width bins."""
    long = numeric_long(df, ids, columns)
    bounds = bin_bounds(long)
    joined = long.join(F.broadcast(bounds), "column")
    return joined.withColumn("bin", equal_width_bin(F.col("value"), F.col("lo"), F.col("hi"), bins))


def equal_width_bins(df: DataFrame, columns: list[str], bins: int = 5) -> DataFrame:
    """Row counts of the non-empty equal-width bins of each numeric column, with edges."""
    b = binned_long(df, [], columns, bins).where(F.col("value").isNotNull())
    counts = b.groupBy("column", "bin", "lo", "hi").agg(F.count(F.lit(1)).alias("rows"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    const = F.col("hi") == F.col("lo")
    return counts.select(
        "column", F.col("bin").cast("int").alias("bin"),
        F.when(const, F.col("lo")).otherwise(F.col("lo") + F.col("bin") * width).alias("lower"),
        F.when(const, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
        F.col("rows").cast("long").alias("rows"))


def level_target_long(df: DataFrame, columns: list[str], target: str = "target",
                      bins: int = 5) -> DataFrame:
    """(column, level, target) rows: text and booleans as exact text, numerics as bin index.

    Rows whose value is null (or NaN) are left out.
    """
    numeric = numeric_columns(df, columns)
    others = [c for c in columns if c not in numeric]
    parts = []
    if others:
        types = {f.name: f.dataType for f in df.schema.fields}
        lv = df.select(F.col(target).alias("target"),
                       *[as_level(F.col(c), types[c]).alias(c) for c in others])
        parts.append(lv.unpivot(["target"], others, "column", "level"))
    if numeric:
        b = binned_long(df.withColumnRenamed(target, "target") if target != "target" else df,
                        ["target"], numeric, bins)
        parts.append(b.select("target", "column", F.col("bin").cast("string").alias("level")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("level").isNotNull())


def class_counts(long: DataFrame, classes: list[int] = CLASSES) -> DataFrame:
    """(column, level, n_0, n_1, ..., n) from (column, level, target) rows."""
    aggs = [F.count_if(F.col("target") == k).alias(f"n_{k}") for k in classes]
    return long.groupBy("column", "level").agg(*aggs, F.count(F.lit(1)).alias("n"))


def contingency_table(df: DataFrame, columns: list[str], target: str = "target") -> DataFrame:
    """Labelled row counts per (column, level, target), empty cells left out."""
    counts = level_target_long(df, columns, target).groupBy("column", "level", "target").agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.select("column", "level", F.col("target").cast("int").alias("target"),
                         F.col("rows").cast("long").alias("rows"))


def cramers_v_from_counts(counts: DataFrame, classes: list[int] = CLASSES,
                          v_min: float = 0.1) -> DataFrame:
    """Uncorrected Cramér's V per column from wide class counts.

    chi2 / n = sum_ij n_ij^2 / (r_i c_j) - 1 needs only observed cells;
    V = sqrt(chi2 / (n (min(r, c) - 1))), null when min(r, c) < 2.
    """
    totals = counts.groupBy("column").agg(*[F.sum(f"n_{k}").alias(f"c_{k}") for k in classes])
    joined = counts.join(F.broadcast(totals), "column")
    term = sum(F.when(F.col(f"c_{k}") > 0, F.col(f"n_{k}").cast("double") ** 2 / F.col(f"c_{k}"))
               .otherwise(0.0) for k in classes) / F.col("n")
    per = joined.groupBy("column").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("r"), F.sum(term).alias("s"),
        *[F.first(f"c_{k}").alias(f"c_{k}") for k in classes])
    c_obs = sum(F.when(F.col(f"c_{k}") > 0, 1).otherwise(0) for k in classes)
    k = F.least(F.col("r"), c_obs)
    v = F.when(k >= 2, F.sqrt(F.greatest(F.col("s") - 1.0, F.lit(0.0)) / (k - 1)))
    return per.select("column", F.col("n").cast("long").alias("n"), v.alias("v"),
                      F.coalesce(v < v_min, F.lit(False)).alias("below_min"))


def cramers_v(df: DataFrame, columns: list[str], target: str = "target",
              v_min: float = 0.1) -> DataFrame:
    """Cramér's V of every column against the class; numerics in five equal-width bins."""
    counts = class_counts(level_target_long(df, columns, target))
    return cramers_v_from_counts(counts, v_min=v_min)


def woe_from_counts(counts: DataFrame, good: str, bad: str) -> DataFrame:
    """Weight of evidence and information value per (column, level).

    Repairs in order: 0/0 gives 0; minus infinity the least finite woe of the
    column; plus infinity the greatest; 0 when the column has no finite woe.
    """
    t = counts.groupBy("column").agg(F.sum(good).alias("_g"), F.sum(bad).alias("_b"))
    j = counts.join(F.broadcast(t), "column")
    dg = F.coalesce(F.try_divide(F.col(good).cast("double"), F.col("_g")), F.lit(0.0))
    db = F.coalesce(F.try_divide(F.col(bad).cast("double"), F.col("_b")), F.lit(0.0))
    j = j.withColumns({"dist_good": dg, "dist_bad": db})
    finite = (F.col("dist_good") > 0) & (F.col("dist_bad") > 0)
    raw = F.when(finite, F.log(F.col("dist_good") / F.col("dist_bad")))
    j = j.withColumn("_raw", raw)
    ext = j.groupBy("column").agg(F.min("_raw").alias("_lo"), F.max("_raw").alias("_hi"))
    j = j.join(F.broadcast(ext), "column")
    woe = (F.when(finite, F.col("_raw"))
           .when((F.col("dist_good") == 0) & (F.col("dist_bad") == 0), F.lit(0.0))
           .when(F.col("dist_good") == 0, F.coalesce(F.col("_lo"), F.lit(0.0)))
           .otherwise(F.coalesce(F.col("_hi"), F.lit(0.0))))
    j = j.withColumn("woe", woe)
    return j.select("column", "level", F.col(good).cast("long").alias("good"),
                    F.col(bad).cast("long").alias("bad"), "dist_good", "dist_bad", "woe",
                    (F.col("woe") * (F.col("dist_good") - F.col("dist_bad"))).alias("iv"))


def text_class_counts(df: DataFrame, columns: list[str], target: str = "target") -> DataFrame:
    """Wide class counts of exact text levels (no binning)."""
    long = melt(df, [target], columns, "string", "column", "level")
    long = long.withColumnRenamed(target, "target").where(F.col("level").isNotNull())
    return class_counts(long)


def woe_table(df: DataFrame, columns: list[str], good: int = 0, bad: int = 1,
              target: str = "target") -> DataFrame:
    """WoE and IV per level of text columns, class ``good`` against class ``bad``."""
    return woe_from_counts(text_class_counts(df, columns, target), f"n_{good}", f"n_{bad}")


def information_value(df: DataFrame, columns: list[str], good: int = 0, bad: int = 1,
                      target: str = "target") -> DataFrame:
    """Sum of the levels' IV per column, with the number of levels."""
    w = woe_table(df, columns, good, bad, target)
    return w.groupBy("column").agg(F.count(F.lit(1)).cast("long").alias("levels"),
                                   F.sum("iv").alias("iv"))


def _value_target_long(df: DataFrame, columns: list[str], target: str) -> DataFrame:
    long = numeric_long(df, [target], columns).withColumnRenamed(target, "target")
    return long.where(F.col("value").isNotNull() & F.col("target").isNotNull())


def pearson_with_target(df: DataFrame, columns: list[str], target: str = "target",
                        r_min: float = 0.1) -> DataFrame:
    """Pearson r of each numeric column with the class code on pairwise-complete rows."""
    long = _value_target_long(df, columns, target)
    per = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("value", "target").alias("cov"),
        F.stddev_samp("value").alias("sx"), F.stddev_samp(F.col("target").cast("double")).alias("st"))
    r = F.when((F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("st") > 0),
               F.col("cov") / (F.col("sx") * F.col("st")))
    return per.select("column", F.col("n").cast("long").alias("n"), r.alias("r"),
                      F.coalesce(F.abs(r) < r_min, F.lit(False)).alias("below_min"))


def _value_class_freq(df: DataFrame, columns: list[str], target: str,
                      classes: list[int] = CLASSES) -> DataFrame:
    long = _value_target_long(df, columns, target)
    return write_scratch(long.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("cnt"),
        *[F.count_if(F.col("target") == k).alias(f"n_{k}") for k in classes]), "value-classes")


def spearman_with_target(df: DataFrame, columns: list[str], target: str = "target",
                         r_min: float = 0.1, classes: list[int] = CLASSES) -> DataFrame:
    """Spearman rho: Pearson correlation of mid-ranks of the column and of the class."""
    counts = _value_class_freq(df, columns, target, classes)
    freq = cumulative_below(counts, "column", "value", ["cnt"])
    totals = counts.groupBy("column").agg(F.sum("cnt").alias("tot"),
                                          *[F.sum(f"n_{k}").alias(f"tot_{k}") for k in classes])
    j = freq.join(F.broadcast(totals), "column")
    mean = (F.col("tot") + 1) / 2.0
    dx = F.col("below_cnt") + (F.col("cnt") + 1) / 2.0 - mean
    # Mid-rank of class k among the column's rows, centred.
    cum = F.lit(0.0)
    dt = {}
    for k in classes:
        dt[k] = cum + (F.col(f"tot_{k}") + 1) / 2.0 - mean
        cum = cum + F.col(f"tot_{k}")
    cross = dx * sum(F.col(f"n_{k}") * dt[k] for k in classes)
    var_t = sum(F.col(f"tot_{k}") * dt[k] * dt[k] for k in classes)
    per = j.groupBy("column").agg(
        F.first("tot").alias("n"), F.sum(cross).alias("cov"),
        F.sum(F.col("cnt") * dx * dx).alias("vx"), F.first(var_t).alias("vt"))
    rho = F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vt") > 0),
                 F.col("cov") / F.sqrt(F.col("vx") * F.col("vt")))
    return per.select("column", F.col("n").cast("long").alias("n"), rho.alias("rho"),
                      F.coalesce(F.abs(rho) < r_min, F.lit(False)).alias("below_min"))


def kendall_with_target(df: DataFrame, columns: list[str], target: str = "target",
                        r_min: float = 0.1, classes: list[int] = CLASSES) -> DataFrame:
    """Kendall tau-b from per-class counts of smaller values; no row pairs are formed."""
    freq = cumulative_below(_value_class_freq(df, columns, target, classes), "column", "value",
                            [f"n_{k}" for k in classes])
    s_terms = []
    for k in classes:
        lower = sum((F.col(f"below_n_{q}").cast("double") for q in classes if q < k), F.lit(0.0))
        higher = sum((F.col(f"below_n_{q}").cast("double") for q in classes if q > k), F.lit(0.0))
        s_terms.append(F.col(f"n_{k}").cast("double") * (lower - higher))
    per = freq.groupBy("column").agg(
        F.sum("cnt").alias("n"), F.sum(sum(s_terms)).alias("s"),
        F.sum(F.col("cnt").cast("double") * (F.col("cnt") - 1) / 2.0).alias("t1"),
        *[F.sum(f"n_{k}").alias(f"tot_{k}") for k in classes])
    n = F.col("n").cast("double")
    n0 = n * (n - 1) / 2.0
    t2 = sum(F.col(f"tot_{k}").cast("double") * (F.col(f"tot_{k}") - 1) / 2.0 for k in classes)
    den = (n0 - F.col("t1")) * (n0 - t2)
    tau = F.when(den > 0, F.col("s") / F.sqrt(den))
    return per.select("column", F.col("n").cast("long").alias("n"), tau.alias("tau"),
                      F.coalesce(F.abs(tau) < r_min, F.lit(False)).alias("below_min"))


def filter_weak_features(v: DataFrame, r: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Keep a column unless its V or |r| falls strictly below the threshold."""
    j = v.select("column", "v").join(r.select("column", "r"), "column", "left")
    fails = F.coalesce(F.col("v") < threshold, F.lit(False)) | \
        F.coalesce(F.abs(F.col("r")) < threshold, F.lit(False))
    return j.select("column", "v", "r", (~fails).alias("kept"))


def predictive_column_ranking(v: DataFrame, r: DataFrame, iv: DataFrame) -> DataFrame:
    """Columns ranked by Cramér's V (nulls last, ties by name) with r and IV beside."""
    j = (v.select("column", "v").join(r.select("column", "r"), "column", "left")
         .join(iv.select("column", "iv"), "column", "left"))
    w = Window.orderBy(F.desc_nulls_last("v"), F.asc("column"))
    return j.select("column", "v", "r", "iv", F.row_number().over(w).cast("int").alias("rank"))
