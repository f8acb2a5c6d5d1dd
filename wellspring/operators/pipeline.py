"""The status chain: categorical cleaning, numeric cleaning, feature building, model.

Every stage is fitted on labelled rows only and replayed unchanged on any
other rows; a row's output depends on its own values and the fitted state.
Fitted state is scalars (bounds, modes, means, choices) or small lookup
tables, so replay is projections plus size-checked lookup joins.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.functions.expressions import (days_before, numeric_placeholder_to_null, prefix_key,
                                              text_placeholder_to_null)
from wellspring.operators import association, clean, encoders, numeric
from wellspring.operators.grid_trees import pair_outputs, tree_values
from wellspring.session import write_scratch

CATEGORICAL_OUT = ["funder", "installer", "wpt_name", "basin", "subvillage", "region", "region_code",
                   "district_code", "lga", "ward", "scheme_management", "scheme_name", "extraction_type_group",
                   "management", "payment", "water_quality", "quantity", "source", "waterpoint_type"]
PREFIXED = ["funder", "installer", "wpt_name", "scheme_name"]
CASCADE_KEYS = [["basin", "region", "region_code", "district_code"],
                ["basin", "region", "extraction_type_group", "waterpoint_type"],
                ["basin", "region"], ["basin"]]
CASCADE_COLUMNS = ["funder", "installer", "scheme_management", "scheme_name"]
MIN_LEVEL_COUNT = 25
PAIR_BINS = 32


def _categorical_base(df: DataFrame, keep: tuple = ()) -> DataFrame:
    """Recode synonyms, placeholders to null, prefix keys; all output columns as text."""
    out = clean.recode_values(df)
    out = out.select("id", *keep, *[text_placeholder_to_null(c, F.col(c).cast("string")).alias(c)
                             for c in CATEGORICAL_OUT])
    return out.withColumns({c: prefix_key(F.col(c)) for c in PREFIXED})


@dataclass
class CategoricalCleaner:
    kept: DataFrame = None
    wpt_mode: str | None = None
    mode_tables: list = field(default_factory=list)
    columns: list = field(default_factory=lambda: list(CATEGORICAL_OUT))

    def fit(self, labelled: DataFrame) -> "CategoricalCleaner":
        base = _categorical_base(labelled)
        self.kept = clean.fit_rare_levels(base, CATEGORICAL_OUT, MIN_LEVEL_COUNT).cache()
        grouped = write_scratch(clean.apply_rare_levels(base, self.kept, CATEGORICAL_OUT), "grouped")
        self.wpt_mode = clean.global_mode(grouped, "wpt_name")
        filled = self._fill_simple(grouped)
        self.mode_tables = [t.cache() for t in clean.fit_mode_tables(filled, CASCADE_KEYS, CASCADE_COLUMNS)]
        levels = clean.single_level_columns(self._cascade(filled), CATEGORICAL_OUT, 1).collect()
        self.columns = [r["column"] for r in levels if not r["dropped"]]
        return self

    def _fill_simple(self, df: DataFrame) -> DataFrame:
        return df.withColumns({"wpt_name": F.coalesce(F.col("wpt_name"), F.lit(self.wpt_mode)),
                               "subvillage": F.coalesce(F.col("subvillage"), F.col("ward"))})

    def _cascade(self, df: DataFrame) -> DataFrame:
        return clean.apply_mode_cascade(df, self.mode_tables, CASCADE_KEYS, CASCADE_COLUMNS)

    def transform(self, df: DataFrame, keep: tuple = ()) -> DataFrame:
        base = _categorical_base(df, keep)
        out = self._cascade(self._fill_simple(clean.apply_rare_levels(base, self.kept, CATEGORICAL_OUT)))
        return out.select("id", *self.columns, *keep)


NUMERIC_OUT = ["amount_tsh", "gps_height", "longitude", "latitude", "num_private", "population",
               "construction_year"]
SKEWED = ["amount_tsh", "gps_height", "population"]
FLAGS = ["public_meeting", "permit"]


@dataclass
class NumericCleaner:
    """Date age with IQR clip, placeholders to null, flags, regional then global mean fill, best transform."""

    days_bounds: tuple = (None, None)
    region_means: DataFrame = None
    means: dict = field(default_factory=dict)
    shift: dict = field(default_factory=dict)
    lam: dict = field(default_factory=dict)
    choice: dict = field(default_factory=dict)

    def _base(self, df: DataFrame, keep: tuple = ()) -> DataFrame:
        return df.select("id", *keep, "region", days_before(F.col("date_recorded")).cast("double").alias("days"),
                         *[numeric_placeholder_to_null(c).cast("double").alias(c) for c in NUMERIC_OUT],
                         *[F.when(F.col(c).isNotNull(), F.col(c).cast("double")).alias(c) for c in FLAGS])

    def _impute(self, df: DataFrame) -> DataFrame:
        out = clean.apply_clip(df, {"days": self.days_bounds})
        out = clean.apply_group_means(out, self.region_means, "region", ["longitude", "latitude"])
        return out.withColumns({c: F.coalesce(F.col(c), F.lit(self.means[c])) for c in self.means})

    def fit(self, labelled: DataFrame, target: DataFrame | None = None) -> "NumericCleaner":
        base = write_scratch(self._base(labelled), "numbers")
        self.days_bounds = clean.clip_bounds(base, ["days"], "iqr")["days"]
        self.region_means = clean.fit_group_means(base, "region", ["longitude", "latitude"]).cache()
        row = base.agg(*[F.avg(c).alias(c) for c in ["days", *NUMERIC_OUT, *FLAGS]]).first()
        self.means = {c: (row[c] if row[c] is not None else 0.0) for c in ["days", *NUMERIC_OUT, *FLAGS]}
        filled = write_scratch(self._impute(base), "filled")
        self.shift = numeric.shift_minimums(filled, SKEWED)
        self.lam = numeric.fit_box_cox(filled, SKEWED, self.shift)
        if target is not None:
            from wellspring.plans.transforms import TRANSFORM_ORDER
            with_t = filled.join(target.select("id", "target"), "id")
            cands = {}
            for c in SKEWED:
                cands[c] = F.col(c)
                cands[f"{c}_log"] = numeric.shifted_log(F.col(c), self.shift[c])
                cands[f"{c}_reciprocal"] = numeric.shifted_reciprocal(F.col(c), self.shift[c])
                cands[f"{c}_power"] = numeric.box_cox(F.col(c), self.shift[c], self.lam[c])
            wide = with_t.select("target", *[e.alias(k) for k, e in cands.items()])
            v = {r["column"]: r["v"] for r in association.cramers_v(wide, list(cands)).collect()}
            for c in SKEWED:
                best, best_v = "identity", v.get(c)
                for kind in TRANSFORM_ORDER[1:]:
                    cand = v.get(f"{c}_{kind}")
                    if cand is not None and (best_v is None or cand > best_v):
                        best, best_v = kind, cand
                self.choice[c] = best
        return self

    def transform(self, df: DataFrame, keep: tuple = ()) -> DataFrame:
        out = self._impute(self._base(df, keep))
        cols = {}
        for c in SKEWED:
            kind = self.choice.get(c, "identity")
            if kind == "log":
                cols[f"{c}_log"] = numeric.shifted_log(F.col(c), self.shift[c])
            elif kind == "reciprocal":
                cols[f"{c}_reciprocal"] = numeric.shifted_reciprocal(F.col(c), self.shift[c])
            elif kind == "power":
                cols[f"{c}_power"] = numeric.box_cox(F.col(c), self.shift[c], self.lam[c])
            else:
                cols[c] = F.col(c)
        rest = [c for c in ["days", *NUMERIC_OUT, *FLAGS] if c not in SKEWED]
        return out.select("id", *[e.alias(k) for k, e in cols.items()], *rest, *keep)


@dataclass
class FeatureBuilder:
    """Association filter, WoE + mean-target encoding, filter again, outputs of pair trees that beat their parents.

    Pairs are made of the numeric columns and one encoding of each text column.
    """

    threshold: float = 0.1
    min_gain: float = 0.05
    encoders_used: tuple = ("woe", "mean_target")
    categorical: list = field(default_factory=list)
    numeric_cols: list = field(default_factory=list)
    encoding: encoders.EncodingModel = None
    single: list = field(default_factory=list)
    pairs: list = field(default_factory=list)

    @property
    def features(self) -> list[str]:
        return self.single + [p.name for p in self.pairs]

    def fit(self, clean_rows: DataFrame, categorical: list[str], numeric_cols: list[str]) -> "FeatureBuilder":
        v = association.cramers_v(clean_rows, categorical + numeric_cols)
        r = association.pearson_with_target(clean_rows, numeric_cols)
        kept = {x["column"] for x in association.filter_weak_features(v, r, self.threshold).collect() if x["kept"]}
        self.categorical = [c for c in categorical if c in kept]
        self.numeric_cols = [c for c in numeric_cols if c in kept]
        self.encoding = encoders.fit_stacked(clean_rows, self.categorical, list(self.encoders_used))
        self.encoding.lookup = write_scratch(self.encoding.lookup, "encoding")
        encoded = write_scratch(self._encode(clean_rows, ["target"]), "encoded")
        names = self.encoding.feature_names + self.numeric_cols
        v2 = association.cramers_v(encoded, names)
        r2 = association.pearson_with_target(encoded, names)
        kept2 = {x["column"] for x in association.filter_weak_features(v2, r2, self.threshold).collect() if x["kept"]}
        self.single = [n for n in names if n in kept2]
        paired = [n for n in self.single if n in self.numeric_cols or n.endswith("_mean_target")]
        if len(paired) > 1:
            self.pairs = [p for p in pair_outputs(self._filled(encoded, ["target"]), paired, self.min_gain, PAIR_BINS) if p.kept]
        return self

    def _filled(self, encoded: DataFrame, keep: list[str]) -> DataFrame:
        return encoded.select("id", *keep, *[F.coalesce(F.col(f"`{n}`"), F.lit(0.0)).alias(n) for n in self.single])

    def _encode(self, df: DataFrame, keep: list[str]) -> DataFrame:
        wide = self.encoding.transform_wide(df.select("id", *keep, *self.categorical, *self.numeric_cols))
        return wide.select("id", *keep, *[F.col(f"`{n}`").cast("double").alias(n)
                                          for n in self.encoding.feature_names + self.numeric_cols])

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        keep = keep or []
        out = self._filled(self._encode(df, keep), keep)
        if not self.pairs:
            return out
        found = out.withColumn("__pairs", tree_values([(p.tree, p.values) for p in self.pairs]))
        return found.select(*[F.col(f"`{c}`") for c in out.columns], *[F.get("__pairs", F.lit(i)).alias(p.name) for i, p in enumerate(self.pairs)])


def assemble(df: DataFrame, features: list[str], output: str = "features") -> DataFrame:
    safe = {n: f"x{i}" for i, n in enumerate(features)}
    renamed = df.select(*[c for c in df.columns if c not in safe], *[F.col(f"`{n}`").alias(safe[n]) for n in features])
    return VectorAssembler(inputCols=list(safe.values()), outputCol=output, handleInvalid="keep").transform(renamed)
