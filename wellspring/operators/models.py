"""Status classifiers: a shared feature builder and the learner catalogue.

Learners that MLlib provides run as MLlib estimators on a cached feature
vector. Naive Bayes variants are closed-form: their parameters are a few
per-class aggregates and prediction is an arithmetic expression, so they
run in one pass and score inside whole-stage codegen. Learners MLlib lacks
are re-aimed: kernel SVM as random Fourier features plus a linear SVM, and
extremely randomised trees as an un-bootstrapped random forest. The presets with
leaf limits and penalties are the boosted trees of ``boosting``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, MultilayerPerceptronClassifier,
                                       OneVsRest, RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.functions.expressions import numeric_placeholder_to_null
from wellspring.operators.boosting import BoostedTrees
from wellspring.operators.numeric import random_fourier_features

CLASSES = [0, 1, 2]
MODEL_NUMERIC = ["amount_tsh", "gps_height", "longitude", "latitude", "num_private", "population",
                 "construction_year"]
MODEL_INDICATORS = ["quantity", "waterpoint_type", "extraction_type_class", "payment", "water_quality"]


@dataclass
class FeatureModel:
    """Fitted feature builder: means for null fill, indicator levels and scaling."""

    numeric: list
    means: dict
    levels: dict
    scale: dict
    standardise: bool = True

    @property
    def names(self) -> list[str]:
        return list(self.numeric) + [f"{c}={lv}" for c in self.levels for lv in self.levels[c]]

    def raw_columns(self) -> list[Column]:
        cols = [F.coalesce(numeric_placeholder_to_null(c).cast("double"), F.lit(self.means[c])).alias(f"f{i}")
                for i, c in enumerate(self.numeric)]
        k = len(self.numeric)
        for c, lvs in self.levels.items():
            for lv in lvs:
                cols.append(F.when(F.col(c) == F.lit(lv), 1.0).otherwise(0.0).alias(f"f{k}"))
                k += 1
        return cols

    def transform(self, df: DataFrame, keep: list[str] | None = None, output: str = "features") -> DataFrame:
        keep = keep or ["id"]
        raw = df.select(*keep, *self.raw_columns())
        n = len(self.names)
        if self.standardise:
            raw = raw.select(*keep, *[((F.col(f"f{i}") - F.lit(self.scale[i][0])) / F.lit(self.scale[i][1]))
                                      .alias(f"f{i}") for i in range(n)])
        return VectorAssembler(inputCols=[f"f{i}" for i in range(n)], outputCol=output).transform(raw) \
            .select(*keep, output, *[f"f{i}" for i in range(n)])


def fit_features(labelled: DataFrame, numeric: list[str] = MODEL_NUMERIC,
                 indicators: list[str] = MODEL_INDICATORS, standardise: bool = True) -> FeatureModel:
    """Means after placeholder removal, labelled levels per indicator column, then scaling."""
    row = labelled.agg(*[F.avg(numeric_placeholder_to_null(c).cast("double")).alias(c) for c in numeric]).first()
    means = {c: (row[c] if row[c] is not None else 0.0) for c in numeric}
    lv_rows = labelled.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"))
                                                  for c in indicators])).alias("x")) \
        .where(F.col("x.v").isNotNull()).select("x.c", "x.v").distinct().collect()
    levels = {c: sorted(r["v"] for r in lv_rows if r["c"] == c) for c in indicators}
    model = FeatureModel(list(numeric), means, levels, {}, False)
    raw = labelled.select(*model.raw_columns())
    n = len(model.names)
    st = raw.agg(*[F.avg(f"f{i}").alias(f"m{i}") for i in range(n)],
                 *[F.stddev_pop(f"f{i}").alias(f"s{i}") for i in range(n)]).first()
    model.scale = {i: (st[f"m{i}"] or 0.0, st[f"s{i}"] if st[f"s{i}"] else 1.0) for i in range(n)}
    model.standardise = standardise
    return model


# --- closed-form naive Bayes -------------------------------------------------------------

@dataclass
class LinearScorer:
    """Per-class score = intercept + sum_j coef_j * g(x_j); prediction is the arg-max, ties low."""

    intercepts: dict
    coefs: dict
    transform_col: callable = None
    quadratic: dict | None = None  # Gaussian: class -> (means, variances)

    def scores(self, n_features: int) -> dict:
        out = {}
        for c in self.intercepts:
            if self.quadratic is not None:
                mu, var = self.quadratic[c]
                s = F.lit(self.intercepts[c])
                for j in range(n_features):
                    s = s - (F.col(f"f{j}") - F.lit(mu[j])) ** 2 / F.lit(2.0 * var[j])
            else:
                s = F.lit(self.intercepts[c])
                for j in range(n_features):
                    x = self.transform_col(F.col(f"f{j}"), j) if self.transform_col else F.col(f"f{j}")
                    s = s + x * F.lit(self.coefs[c][j])
            out[c] = s
        return out

    def predict(self, df: DataFrame, n_features: int) -> Column:
        sc = self.scores(n_features)
        classes = sorted(sc)
        best, best_s = F.lit(classes[0]), sc[classes[0]]
        for c in classes[1:]:
            better = sc[c] > best_s
            best = F.when(better, F.lit(c)).otherwise(best)
            best_s = F.when(better, sc[c]).otherwise(best_s)
        return best


def fit_gaussian_nb(data: DataFrame, n: int, label: str = "target") -> LinearScorer:
    """Priors, per-class means and population variances plus 1e-9 times the largest variance."""
    tot = data.agg(F.count(F.lit(1)).alias("n"), *[F.var_pop(f"f{j}").alias(f"v{j}") for j in range(n)]).first()
    eps = 1e-9 * max((tot[f"v{j}"] or 0.0) for j in range(n))
    rows = data.groupBy(label).agg(F.count(F.lit(1)).alias("n"), *[F.avg(f"f{j}").alias(f"m{j}") for j in range(n)],
                                   *[F.var_pop(f"f{j}").alias(f"v{j}") for j in range(n)]).collect()
    intercepts, quad = {}, {}
    for r in rows:
        var = [(r[f"v{j}"] or 0.0) + eps for j in range(n)]
        mu = [r[f"m{j}"] for j in range(n)]
        intercepts[r[label]] = math.log(r["n"] / tot["n"]) - 0.5 * sum(math.log(2 * math.pi * v) for v in var)
        quad[r[label]] = (mu, var)
    return LinearScorer(intercepts, {}, None, quad)


def fit_bernoulli_nb(data: DataFrame, n: int, label: str = "target") -> LinearScorer:
    """Laplace-smoothed P(x_j > 0 | class); score = ln prior + sum of ln p or ln(1 - p)."""
    total = data.count()
    rows = data.groupBy(label).agg(F.count(F.lit(1)).alias("n"),
                                   *[F.count_if(F.col(f"f{j}") > 0).alias(f"c{j}") for j in range(n)]).collect()
    intercepts, coefs = {}, {}
    for r in rows:
        p = [(r[f"c{j}"] + 1.0) / (r["n"] + 2.0) for j in range(n)]
        intercepts[r[label]] = math.log(r["n"] / total) + sum(math.log(1 - pj) for pj in p)
        coefs[r[label]] = [math.log(pj) - math.log(1 - pj) for pj in p]
    return LinearScorer(intercepts, coefs, lambda c, j: F.when(c > 0, 1.0).otherwise(0.0))


def fit_multinomial_nb(data: DataFrame, n: int, label: str = "target") -> LinearScorer:
    """t_cf = (sum f over class + 1) / (sum of all features over class + F); score ln prior + x . ln t."""
    total = data.count()
    rows = data.groupBy(label).agg(F.count(F.lit(1)).alias("n"),
                                   *[F.sum(f"f{j}").alias(f"s{j}") for j in range(n)]).collect()
    intercepts, coefs = {}, {}
    for r in rows:
        s = [r[f"s{j}"] or 0.0 for j in range(n)]
        denom = sum(s) + n
        intercepts[r[label]] = math.log(r["n"] / total)
        coefs[r[label]] = [math.log((s[j] + 1.0) / denom) for j in range(n)]
    return LinearScorer(intercepts, coefs)


def minmax_features(train: DataFrame, n: int) -> dict:
    row = train.agg(*[F.min(f"f{j}").alias(f"lo{j}") for j in range(n)],
                    *[F.max(f"f{j}").alias(f"hi{j}") for j in range(n)]).first()
    return {j: (row[f"lo{j}"], row[f"hi{j}"]) for j in range(n)}


def apply_minmax(df: DataFrame, params: dict, keep: list[str]) -> DataFrame:
    cols = []
    for j, (lo, hi) in params.items():
        x = F.col(f"f{j}")
        v = F.lit(0.0) if hi == lo else (x - F.lit(lo)) / F.lit(hi - lo)
        cols.append(F.least(F.greatest(v, F.lit(0.0)), F.lit(1.0)).alias(f"f{j}"))
    return df.select(*keep, *cols)


# --- MLlib learners ----------------------------------------------------------------------

def depth_for_leaves(leaves: int) -> int:
    """Depth of a balanced tree with at most ``leaves`` leaves."""
    return int(math.log2(max(leaves, 2)))


def mllib_estimator(name: str, n_rows: int, n_features: int, seed: int = 23, params: dict | None = None):
    """The estimator for a catalogue name (features in 'features', label in 'label')."""
    p = dict(params or {})
    common = {"featuresCol": "features", "labelCol": "label"}
    if name == "logreg":
        c = p.get("C", 1.0)
        l1 = p.get("penalty", "l1") == "l1"
        return LogisticRegression(family="multinomial", regParam=1.0 / (c * n_rows),
                                  elasticNetParam=1.0 if l1 else 0.0, standardization=False,
                                  maxIter=p.get("max_iter", 200), **common)
    if name == "linearsvc":
        c = p.get("C", 0.1)
        return OneVsRest(classifier=LinearSVC(regParam=1.0 / (c * n_rows), standardization=False,
                                              maxIter=p.get("max_iter", 100)), parallelism=3, **common)
    if name == "tree":
        return DecisionTreeClassifier(maxDepth=p.get("max_depth", 30), minInstancesPerNode=1, maxBins=64,
                                      seed=seed, **common)
    if name == "extra":
        return RandomForestClassifier(numTrees=p.get("n_estimators", 300), bootstrap=False,
                                      featureSubsetStrategy="sqrt",
                                      maxDepth=min(p.get("max_depth", 20), depth_for_leaves(p.get("max_leaf_nodes") or 100)),
                                      minInstancesPerNode=p.get("min_samples_leaf", 25), seed=seed, **common)
    if name == "forest":
        mf = p.get("max_features", 70)
        strategy = "all" if mf >= n_features else str(int(mf))
        return RandomForestClassifier(numTrees=p.get("n_estimators", 300), bootstrap=True,
                                      featureSubsetStrategy=strategy, maxDepth=min(p.get("max_depth", 15), 30),
                                      seed=seed, **common)
    if name == "gradient":
        gbt = GBTClassifier(maxIter=p.get("n_estimators", 100), maxDepth=min(p.get("max_depth", 8), 30),
                            stepSize=p.get("learning_rate", 0.2), seed=seed)
        return OneVsRest(classifier=gbt, parallelism=3, **common)
    if name == "xgb":
        return BoostedTrees(rounds=p.get("n_estimators", 80), rate=p.get("learning_rate", 0.075), l2=1.0,
                            depth=depth_for_leaves(p.get("max_leaves", 30)))
    if name == "light":
        return BoostedTrees(rounds=p.get("n_estimators", 300), rate=p.get("learning_rate", 0.1),
                            l1=p.get("reg_alpha", 0.05), l2=p.get("reg_lambda", 0.05),
                            depth=min(p.get("max_depth", 20), depth_for_leaves(p.get("num_leaves", 130))))
    if name == "svm":
        c = p.get("C", 50.0)
        return OneVsRest(classifier=LinearSVC(regParam=1.0 / (c * n_rows), standardization=False, maxIter=100),
                         parallelism=3, **common)
    if name == "mlp":
        layers = p.get("hidden_layer_sizes", (256,))
        layers = [layers] if isinstance(layers, int) else list(layers)
        return MultilayerPerceptronClassifier(layers=[n_features, *layers, 3], maxIter=p.get("max_iter", 200),
                                              seed=seed, **common)
    raise ValueError(f"unknown model {name}")


RBF_FEATURES = 300
STANDARDISED = {"logreg", "linearsvc", "svm", "mlp", "knn"}
CLOSED_FORM = {"gaussian": fit_gaussian_nb, "bernoulli": fit_bernoulli_nb, "multinomial": fit_multinomial_nb}


@dataclass
class StatusClassifier:
    """A fitted catalogue model over a fitted feature builder."""

    name: str
    features: FeatureModel
    model: object
    extra: dict

    def predict(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        keep = keep or ["id"]
        x = self.features.transform(df, keep)
        n = len(self.features.names)
        if self.name in CLOSED_FORM:
            if self.name == "multinomial":
                x = apply_minmax(x, self.extra["minmax"], keep)
            return x.select(*keep, self.model.predict(x, n).cast("int").alias("prediction"))
        if self.name == "svm":
            x = random_fourier_features(x, "features", "features", n, RBF_FEATURES, self.extra["gamma"],
                                       self.extra["seed"])
        out = self.model.transform(x)
        return out.select(*keep, F.col("prediction").cast("int").alias("prediction"))


def fit_classifier(name: str, labelled: DataFrame, seed: int = 23, params: dict | None = None,
                   label: str = "target") -> StatusClassifier:
    """Fit a catalogue model on labelled rows (the feature builder is fitted on the same rows)."""
    fm = fit_features(labelled, standardise=name in STANDARDISED)
    n = len(fm.names)
    x = fm.transform(labelled, ["id", label]).withColumn("label", F.col(label).cast("double")).cache()
    n_rows = x.count()
    extra = {}
    if name in CLOSED_FORM:
        data = x
        if name == "multinomial":
            extra["minmax"] = minmax_features(x, n)
            data = apply_minmax(x, extra["minmax"], ["id", label])
        model = CLOSED_FORM[name](data, n, label)
    else:
        if name == "svm":
            extra |= {"gamma": (params or {}).get("gamma", 0.005), "seed": seed}
            x = random_fourier_features(x, "features", "features", n, RBF_FEATURES, extra["gamma"], seed).cache()
        model = mllib_estimator(name, n_rows, n, seed, params).fit(x)
    return StatusClassifier(name, fm, model, extra)


def feature_importances(clf: StatusClassifier) -> list[tuple[str, float]]:
    """Normalised importances (averaged over one-vs-rest parts); empty if the model has none."""
    m = clf.model
    names = clf.features.names
    vecs = []
    if hasattr(m, "featureImportances"):
        vecs = [m.featureImportances.toArray()]
    elif hasattr(m, "models"):
        vecs = [sub.featureImportances.toArray() for sub in m.models if hasattr(sub, "featureImportances")]
    if not vecs:
        return []
    avg = sum(vecs) / len(vecs)
    total = float(avg.sum())
    if total <= 0:
        return []
    return [(names[i], float(avg[i]) / total) for i in range(len(names))]


__all__ = ["fit_classifier", "fit_features", "feature_importances", "StatusClassifier", "Model",
           "vector_to_array"]
