"""Categorical encoders fitted on labelled rows and replayed on any rows.

Every encoder reduces to the same fitted state: a lookup table of
(column, level, feature, value) rows plus, per output feature, the value an
unseen level or a null takes. Fitting is one or two aggregations over the
unpivoted (column, level) rows; replaying is a lookup join whose broadcast is
guarded by a row-count check, so hot levels never meet in one shuffle task.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.functions.expressions import melt
from wellspring.functions.stats import BROADCAST_ROWS, collect_if_small, join_values, lookup_join
from wellspring.operators.association import text_class_counts, woe_from_counts
from wellspring.session import write_scratch

CLASSES = [0, 1, 2]
CLASS_PAIRS = [(0, 1), (0, 2), (1, 2)]
#: With more output features than ``WIDE``, rows are dealt to tasks by the number of rows that come out of them.
WIDE = 200
ROWS_PER_TASK = 10_000_000
MOST_PARTS = 20_000


@dataclass
class EncodingModel:
    """Fitted encoder state: lookup rows and the ordered output features."""

    lookup: DataFrame
    features: list = field(default_factory=list)  # (column, feature, default)

    @property
    def columns(self) -> list[str]:
        seen = []
        for c, _, _ in self.features:
            if c not in seen:
                seen.append(c)
        return seen

    @property
    def feature_names(self) -> list[str]:
        return [f for _, f, _ in self.features]

    def union(self, other: "EncodingModel") -> "EncodingModel":
        return EncodingModel(self.lookup.unionByName(other.lookup), self.features + other.features)

    def transform_long(self, df: DataFrame, id_col: str = "id") -> DataFrame:
        """(id, feature, value) for every row and every output feature.

        Each level is looked up once, for all features of its column. The fitted
        table is written first, as the join would fit it anew to learn its size.
        """
        places, numbered = {}, []
        for c, f, d in self.features:
            places[c] = places.get(c, -1) + 1
            numbered.append((c, places[c], f, d))
        feats = df.sparkSession.createDataFrame(numbered, "column string, place int, feature string, default double")
        if len(numbered) <= BROADCAST_ROWS:
            feats = F.broadcast(feats)
        held = self.lookup.join(feats, ["column", "feature"]).groupBy("column", "level") \
                   .agg(F.map_from_entries(F.collect_list(F.struct("place", "value"))).alias("held"))
        if len(numbered) > WIDE:  # few bytes are read for very many rows, so their size would put them into few tasks
            df = write_scratch(df.select(id_col, *self.columns), "rows")
            df = df.repartition(min(MOST_PARTS, df.count() * len(numbered) // ROWS_PER_TASK + 1), id_col)
        long = melt(df, [id_col], self.columns, "string", "column", "level")
        found = lookup_join(long, write_scratch(held, "levels"), ["column", "level"], "left")
        return found.join(feats, "column").select(
            F.col(id_col).alias("id"), "feature",
            F.coalesce(F.try_element_at("held", F.col("place")), F.col("default")).cast("double").alias("value"))

    def transform_wide(self, df: DataFrame, drop_original: bool = False) -> DataFrame:
        """Append one double column per output feature.

        Each source column takes one lookup join for all its features; a small
        fitted table is collected first, so that replaying starts no jobs to prepare it.
        """
        rows = collect_if_small(self.lookup)
        if rows is not None:
            held = {}
            for r in rows:
                held.setdefault(r["column"], {}).setdefault(r["level"], {})[r["feature"]] = r["value"]
            out = df
            for c in self.columns:
                names = [f for own, f, _ in self.features if own == c]
                values = {level: tuple(v.get(f) for f in names) for level, v in held.get(c, {}).items() if level is not None}
                out = join_values(out, F.col(c).cast("string"), [f"__v_{f}" for f in names], values, pa.float64())
            out = out.select(*df.columns, *[F.coalesce(F.col(f"`__v_{f}`"), F.lit(d)).cast("double").alias(f) for _, f, d in self.features])
            return out.drop(*self.columns) if drop_original else out
        out = df
        for c in self.columns:
            feats = [(f, d) for col, f, d in self.features if col == c]
            names = [f for f, _ in feats]
            table = (self.lookup.where(F.col("column") == c)
                     .groupBy(F.col("level").alias(f"__lvl_{c}"))
                     .pivot("feature", names).agg(F.first("value")))
            renamed = table.select(f"__lvl_{c}", *[F.col(f"`{n}`").alias(f"__v_{n}") for n in names])
            out = lookup_join(out, renamed, out[c].cast("string") == renamed[f"__lvl_{c}"], "left")
            out = out.select(*[x for x in out.columns if not x.startswith("__")],
                             *[F.coalesce(F.col(f"__v_{n}"), F.lit(d)).cast("double").alias(n)
                               for n, d in feats])
        if drop_original:
            out = out.drop(*self.columns)
        return out

    def save(self, path: str) -> None:
        self.lookup.write.mode("overwrite").parquet(os.path.join(path, "lookup"))
        spark = self.lookup.sparkSession
        spark.createDataFrame([(json.dumps(self.features),)], "features string") \
            .write.mode("overwrite").json(os.path.join(path, "features"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "EncodingModel":
        lookup = spark.read.parquet(os.path.join(path, "lookup"))
        feats = json.loads(spark.read.json(os.path.join(path, "features")).first()["features"])
        return EncodingModel(lookup, [tuple(f) for f in feats])


def _counts(df: DataFrame, columns: list[str], target: str) -> DataFrame:
    return text_class_counts(df, columns, target)


def _lookup(frame: DataFrame, suffix: str) -> DataFrame:
    return frame.select("column", "level", F.concat("column", F.lit(suffix)).alias("feature"),
                        F.col("value").cast("double").alias("value"))


def fit_mean_target(df: DataFrame, columns: list[str], target: str = "target") -> EncodingModel:
    """Mean class code per level, unsmoothed; unseen or null gives null."""
    c = _counts(df, columns, target)
    mean = sum(F.col(f"n_{k}") * k for k in CLASSES) / F.col("n")
    lookup = _lookup(c.select("column", "level", mean.alias("value")), "_mean_target")
    return EncodingModel(lookup, [(col, f"{col}_mean_target", None) for col in columns])


def fit_count(df: DataFrame, columns: list[str], target: str = "target") -> EncodingModel:
    """Training frequency per level; unseen or null gives null."""
    long = melt(df, [], columns, "string", "column", "level").where(F.col("level").isNotNull())
    c = long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("value"))
    return EncodingModel(_lookup(c, "_count"), [(col, f"{col}_count", None) for col in columns])


def fit_ordinal_target(df: DataFrame, columns: list[str], target: str = "target") -> EncodingModel:
    """0-based rank of the level by ascending mean class code, ties by level text."""
    c = _counts(df, columns, target)
    mean = sum(F.col(f"n_{k}") * k for k in CLASSES) / F.col("n")
    w = Window.partitionBy("column").orderBy(mean, F.col("level"))
    ranked = c.select("column", "level", (F.row_number().over(w) - 1).alias("value"))
    return EncodingModel(_lookup(ranked, "_ordinal_target"),
                         [(col, f"{col}_ordinal_target", None) for col in columns])


def _first_seen_codes(df: DataFrame, columns: list[str], id_col: str) -> DataFrame:
    long = melt(df, [id_col], columns, "string", "column", "level").where(F.col("level").isNotNull())
    first = long.groupBy("column", "level").agg(F.min(id_col).alias("first_id"))
    w = Window.partitionBy("column").orderBy("first_id", "level")
    return first.select("column", "level", (F.row_number().over(w) - 1).alias("code"))


def fit_ordinal(df: DataFrame, columns: list[str], id_col: str = "id") -> EncodingModel:
    """0-based code in order of first appearance (smallest id holding the level)."""
    codes = _first_seen_codes(df, columns, id_col).withColumnRenamed("code", "value")
    return EncodingModel(_lookup(codes, "_ordinal"), [(col, f"{col}_ordinal", None) for col in columns])


def fit_binary(df: DataFrame, columns: list[str], id_col: str = "id") -> EncodingModel:
    """Bits of the 1-based first-appearance code, high bit first; unseen gives zeros."""
    codes = _first_seen_codes(df, columns, id_col).cache()
    sizes = {r["column"]: r["n"] for r in codes.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    feats = []
    for col in columns:
        d = max(int(sizes.get(col, 0)).bit_length(), 1)
        for j in range(d):
            feats.append((col, f"{col}_{j}_binary", 0.0))
    spark = df.sparkSession
    widths = spark.createDataFrame([(c, max(int(sizes.get(c, 0)).bit_length(), 1)) for c in columns],
                                   "column string, d int")
    exploded = codes.join(F.broadcast(widths), "column").select(
        "column", "level", "d", (F.col("code") + 1).alias("code1"),
        F.explode(F.sequence(F.lit(0), F.col("d") - 1)).alias("j"))
    bit = F.expr("shiftright(code1, d - 1 - j) & 1")
    lookup = exploded.select("column", "level",
                             F.concat("column", F.lit("_"), F.col("j").cast("string"), F.lit("_binary")).alias("feature"),
                             bit.cast("double").alias("value"))
    return EncodingModel(lookup, feats)


def fit_onehot(df: DataFrame, columns: list[str]) -> EncodingModel:
    """One feature per sorted level; a two-level column keeps only its second level."""
    long = melt(df, [], columns, "string", "column", "level").where(F.col("level").isNotNull())
    levels = long.select("column", "level").distinct()
    rows = sorted((r["column"], r["level"]) for r in levels.collect())
    per = {}
    for c, lv in rows:
        per.setdefault(c, []).append(lv)
    feats, lookup_rows = [], []
    for c in columns:
        lv = sorted(per.get(c, []))
        if len(lv) == 2:
            lv = lv[1:]
        for level in lv:
            name = f"{c}_{level}_onehot"
            feats.append((c, name, 0.0))
            lookup_rows.append((c, level, name, 1.0))
    lookup = df.sparkSession.createDataFrame(lookup_rows, "column string, level string, feature string, value double")
    return EncodingModel(lookup, feats)


def fit_woe(df: DataFrame, columns: list[str], target: str = "target") -> EncodingModel:
    """WoE per class pair (a < b; good a, bad b); unseen or null gives 0."""
    c = _counts(df, columns, target).cache()
    present = c.agg(*[F.sum(f"n_{k}").alias(f"t{k}") for k in CLASSES]).first()
    classes = [k for k in CLASSES if (present[f"t{k}"] or 0) > 0]
    pairs = [(a, b) for a, b in CLASS_PAIRS if a in classes and b in classes]
    lookups, feats = [], []
    for idx, (a, b) in enumerate(CLASS_PAIRS):
        if (a, b) not in pairs:
            continue
        suffix = "_woe" if len(classes) == 2 else f"_woe_{idx}"
        w = woe_from_counts(c, f"n_{a}", f"n_{b}")
        lookups.append(_lookup(w.select("column", "level", F.col("woe").alias("value")), suffix))
    for col in columns:
        for idx, (a, b) in enumerate(CLASS_PAIRS):
            if (a, b) in pairs:
                suffix = "_woe" if len(classes) == 2 else f"_woe_{idx}"
                feats.append((col, f"{col}{suffix}", 0.0))
    lookup = lookups[0]
    for extra in lookups[1:]:
        lookup = lookup.unionByName(extra)
    return EncodingModel(lookup, feats)


ENCODERS = {
    "woe": fit_woe,
    "mean_target": fit_mean_target,
    "ordinal_target": fit_ordinal_target,
    "count": fit_count,
}


def fit_stacked(df: DataFrame, columns: list[str], encoders: list[str], target: str = "target",
                id_col: str = "id") -> EncodingModel:
    """Several encoders over the same columns, as one model."""
    model = None
    for name in encoders:
        if name == "ordinal":
            m = fit_ordinal(df, columns, id_col)
        elif name == "binary":
            m = fit_binary(df, columns, id_col)
        elif name == "onehot":
            m = fit_onehot(df, columns)
        else:
            m = ENCODERS[name](df, columns, target)
        model = m if model is None else model.union(m)
    return model
