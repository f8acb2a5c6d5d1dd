"""The end-to-end status job and the evaluations built on it.

``run_status_job`` is the staged batch job: read the raw tables with
declared schemas, fit cleaning on labelled rows and write the clean tables
with their column roles (stage 1), fit the feature chain and write the
feature matrices (stage 2), cross-validate the model configuration and write
the tuning results, refit on all labelled rows and write the submission
(stage 3). Each stage can restart from the previous stage's written tables.
"""

from __future__ import annotations

import json
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import OneVsRestModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.operators import models, pipeline
from wellspring.operators.boosting import BoostedModel
from wellspring.operators.sampling import repeated_kfold, stratified_split
from wellspring.operators.saved_chain import load_parts, save_parts
from wellspring.session import scratch_path, write_scratch
from wellspring.sources.survey import labelled_rows, status_text, survey_rows

SEED = 23
DEFAULT_MODEL = "light"


@dataclass
class CleanModel:
    categorical: pipeline.CategoricalCleaner
    numeric: pipeline.NumericCleaner

    @staticmethod
    def fit(labelled: DataFrame) -> "CleanModel":
        cat = pipeline.CategoricalCleaner().fit(labelled)
        num = pipeline.NumericCleaner().fit(labelled, labelled.select("id", "target"))
        return CleanModel(cat, num)

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Clean texts, clean numbers and the columns ``keep`` of each row, without joining rows to themselves."""
        texts, keep = self.categorical.columns, keep or []
        given = df.select("*", F.struct(*[F.col(c) for c in df.columns if c != "id"]).alias("__given"))
        cleaned = self.categorical.transform(given, ("__given",)).select("id", F.struct(*texts).alias("__texts"), "__given.*")
        out = self.numeric.transform(cleaned, ("__texts", *keep))
        return out.select("id", "__texts.*", *[c for c in out.columns if c not in ("id", "__texts", *keep)], *keep)


def numeric_roles(clean_df: DataFrame, categorical: list[str], extra: list[str]) -> list[str]:
    return [c for c in clean_df.columns if c not in categorical and c not in extra and c != "id"]


@dataclass
class StatusChain:
    clean: CleanModel
    features: pipeline.FeatureBuilder
    model: object
    model_name: str

    @staticmethod
    def fit(labelled: DataFrame, model_name: str = DEFAULT_MODEL, params: dict | None = None) -> "StatusChain":
        cm = CleanModel.fit(labelled)
        clean_rows = write_scratch(cm.transform(labelled, ["target"]), "clean")
        cat = cm.categorical.columns
        num = numeric_roles(clean_rows, cat, ["target"])
        fb = pipeline.FeatureBuilder().fit(clean_rows, cat, num)
        matrix = pipeline.assemble(fb.transform(clean_rows, ["target"]), fb.features) \
            .withColumn("label", F.col("target").cast("double"))
        matrix = write_scratch(matrix, "matrix")
        n = matrix.count()
        est = models.mllib_estimator(model_name, n, len(fb.features), SEED, params)
        return StatusChain(cm, fb, est.fit(matrix), model_name)

    def matrix(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        clean_rows = self.clean.transform(df, keep)
        return self.features.transform(clean_rows, keep)

    def predict(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        keep = keep or []
        x = pipeline.assemble(self.matrix(df, keep), self.features.features)
        out = self.model.transform(x)
        return out.select("id", *keep, F.col("prediction").cast("int").alias("prediction"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the whole fitted chain to a new folder."""
        save_parts(spark, path, self.clean.categorical, self.clean.numeric, self.features, self.model, self.model_name)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "StatusChain":
        """A saved chain, ready to predict; reads nothing but the folder it was saved to."""
        categorical, numeric, features, model, name = load_parts(spark, path)
        return StatusChain(CleanModel(categorical, numeric), features, model, name)

    def importances(self) -> list[tuple[str, float]]:
        m = self.model
        vecs = []
        if hasattr(m, "featureImportances"):
            vecs = [m.featureImportances.toArray()]
        elif isinstance(m, OneVsRestModel):
            vecs = [s.featureImportances.toArray() for s in m.models if hasattr(s, "featureImportances")]
        if not vecs:
            return []
        avg = sum(vecs) / len(vecs)
        total = float(avg.sum())
        return [(self.features.features[i], float(avg[i]) / total) for i in range(len(avg))] if total > 0 else []


def _labelled(spark: SparkSession, table_dir: str) -> DataFrame:
    """Labelled rows, written once: a fit reads them in dozens of jobs, each of which would collapse copies and join anew."""
    return write_scratch(labelled_rows(spark, table_dir), "labelled")


def _split(spark: SparkSession, table_dir: str) -> DataFrame:
    df = _labelled(spark, table_dir)
    return stratified_split(df, "target", 0.2, SEED).cache()


def status_submission(spark: SparkSession, table_dir: str) -> DataFrame:
    """A status for every distinct scoring point, from the staged job in a fresh run folder."""
    out_dir = scratch_path(spark, f"status-run-{uuid.uuid4().hex}")
    return run_status_job(spark, table_dir, out_dir)


def saved_chain_replay(spark: SparkSession, table_dir: str, chain_dir: str | None = None) -> DataFrame:
    """Every scoring point's status by the chain as fitted, and by a copy of it saved to a new folder and loaded again."""
    chain_dir = chain_dir or scratch_path(spark, f"status-chain-{uuid.uuid4().hex}")
    chain, points = StatusChain.fit(_labelled(spark, table_dir)), survey_rows(spark, table_dir, "waterpoints_scoring")
    chain.save(spark, chain_dir)
    fitted = write_scratch(chain.predict(points).select("id", status_text(F.col("prediction")).alias("fitted_status")), "fitted")
    del chain
    loaded = StatusChain.load(spark, chain_dir).predict(points)
    return fitted.join(loaded.select("id", status_text(F.col("prediction")).alias("loaded_status")), "id")


def out_of_fold_status(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every labelled point's status as predicted by a whole chain that was fitted without the point's fold.

    Writes the accuracy of each fold, with their mean and spread, as Parquet to ``out_dir`` or a new scratch folder.
    """
    labelled, folds = _labelled(spark, table_dir), 5
    rows = write_scratch(labelled.join(repeated_kfold(labelled.select("id"), folds, 1, SEED).select("id", "fold"), "id"), "folds")
    # The fits are independent chains of small jobs; side by side they keep the cluster busy.
    with ThreadPoolExecutor(max_workers=folds) as pool:
        found = reduce(DataFrame.unionByName, pool.map(lambda fold: predict_fold(rows, fold), range(folds)))
    by_fold = found.groupBy("fold").agg(F.count("*").alias("rows"), F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("accuracy"))
    over_all = Window.partitionBy()
    by_fold.select("*", F.avg("accuracy").over(over_all).alias("mean"), F.stddev_pop("accuracy").over(over_all).alias("spread")) \
        .write.parquet(os.path.join(out_dir or scratch_path(spark, f"out-of-fold-{uuid.uuid4().hex}"), "accuracy"))
    return found


def predict_fold(rows: DataFrame, fold: int, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """(id, fold, target, prediction) for one fold of labelled ``rows``, by a chain fitted on the others."""
    chain = StatusChain.fit(rows.where(F.col("fold") != fold), model_name)
    found = chain.predict(rows.where(F.col("fold") == fold), ["fold", "target"])
    return write_scratch(found.select("id", F.col("fold").cast("int"), F.col("target").cast("int"), "prediction"), "predicted")


def accuracy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Train and test accuracy of the chain fitted on the stratified training split."""
    split = _split(spark, table_dir)
    chain = StatusChain.fit(split.where(F.col("split") == "train"))
    pred = chain.predict(split, ["target", "split"])
    return pred.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_if(F.col("prediction") == F.col("target")).alias("correct")) \
        .select("split", "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy"))


def confusion_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Test rows by true and predicted class, all nine cells."""
    split = _split(spark, table_dir)
    chain = StatusChain.fit(split.where(F.col("split") == "train"))
    test = chain.predict(split.where(F.col("split") == "test"), ["target"])
    counts = test.groupBy(F.col("target").cast("int").alias("actual"), F.col("prediction").alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame([(a, p) for a in range(3) for p in range(3)], "actual int, predicted int")
    return grid.join(counts, ["actual", "predicted"], "left") \
        .select("actual", "predicted", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def top_importances(spark: SparkSession, table_dir: str, k: int = 100) -> DataFrame:
    """The k most important features of the chain fitted on all labelled rows."""
    chain = StatusChain.fit(_labelled(spark, table_dir))
    imp = sorted(chain.importances(), key=lambda t: (-t[1], t[0]))[:k]
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(imp)],
                                 "rank int, feature string, importance double")


# --- staged job ---------------------------------------------------------------------------

def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def grid_candidates(model_name: str, sweep: bool = False) -> list[dict]:
    """The configured candidate (or, with ``sweep``, the swept grid) for a model."""
    from wellspring.operators.grids import model_grid
    return model_grid(model_name, sweep)


def params_text(params: dict) -> str:
    return ";".join(f"{k}={params[k]}" for k in sorted(params))


def cross_validate(matrix: DataFrame, features: list[str], model_name: str, candidates: list[dict],
                   folds: int = 5, repeats: int = 1, seed: int = SEED) -> DataFrame:
    """Mean and population std of fold accuracy per candidate, with ranks."""
    spark = matrix.sparkSession
    fold_tab = repeated_kfold(matrix.select("id"), folds, repeats, seed)
    data = pipeline.assemble(matrix, features).withColumn("label", F.col("target").cast("double"))

    def fold_score(assigned: DataFrame, params: dict, f: int) -> float:
        train = assigned.where(F.col("fold") != f)
        test = assigned.where(F.col("fold") == f)
        n = train.count()
        model = models.mllib_estimator(model_name, n, len(features), seed, params).fit(train)
        return float(model.transform(test).agg(F.avg((F.col("prediction") == F.col("label")).cast("double")))
                     .first()[0])

    rows = []
    for params in candidates:
        scores = []
        for rep in range(repeats):
            assigned = data.join(fold_tab.where(F.col("repeat") == rep).select("id", "fold"), "id") \
                .checkpoint(eager=True)
            # Fold fits are independent Spark jobs; submitting them together keeps the cluster busy.
            with ThreadPoolExecutor(max_workers=folds) as pool:
                scores += list(pool.map(lambda f: fold_score(assigned, params, f), range(folds)))
        mean = sum(scores) / len(scores)
        std = (sum((s - mean) ** 2 for s in scores) / len(scores)) ** 0.5
        rows.append((model_name, params_text(params), mean, std))
    ranked = sorted(rows, key=lambda r: -r[2])
    out = []
    for r in rows:
        rank = 1 + sum(1 for o in ranked if o[2] > r[2])
        out.append((*r, rank))
    return spark.createDataFrame(out, "model string, params string, mean_test_score double, "
                                      "std_test_score double, rank_test_score int")


def run_status_job(spark: SparkSession, table_dir: str, out_dir: str, start_stage: int = 1,
                   model_name: str = DEFAULT_MODEL, tune: bool = True) -> DataFrame:
    """Staged batch job; returns the written submission (id, status_group).

    start_stage 1 runs everything; 2 restarts from the written clean tables;
    3 restarts from the written feature matrices.
    """
    clean_dir = os.path.join(out_dir, "clean")
    matrix_dir = os.path.join(out_dir, "features")
    if start_stage <= 1:
        labelled = _labelled(spark, table_dir)
        cm = CleanModel.fit(labelled)
        _write(cm.transform(labelled, ["target"]), os.path.join(clean_dir, "labelled"))
        _write(cm.transform(survey_rows(spark, table_dir, "waterpoints_scoring")), os.path.join(clean_dir, "scoring"))
        roles = {"categorical": cm.categorical.columns}
        spark.createDataFrame([(json.dumps(roles),)], "roles string").write.mode("overwrite") \
            .json(os.path.join(clean_dir, "roles"))
    clean_l = spark.read.parquet(os.path.join(clean_dir, "labelled"))
    clean_s = spark.read.parquet(os.path.join(clean_dir, "scoring"))
    roles = json.loads(spark.read.json(os.path.join(clean_dir, "roles")).first()["roles"])
    cat = roles["categorical"]
    num = numeric_roles(clean_l, cat, ["target"])
    if start_stage <= 2:
        fb = pipeline.FeatureBuilder().fit(clean_l, cat, num)
        _write(fb.transform(clean_l, ["target"]), os.path.join(matrix_dir, "labelled"))
        _write(fb.transform(clean_s), os.path.join(matrix_dir, "scoring"))
    mat_l = spark.read.parquet(os.path.join(matrix_dir, "labelled")).cache()
    mat_s = spark.read.parquet(os.path.join(matrix_dir, "scoring"))
    features = [c for c in mat_l.columns if c not in ("id", "target")]
    candidates = grid_candidates(model_name)
    if tune:
        _write(cross_validate(mat_l, features, model_name, candidates), os.path.join(out_dir, "tuning"))
    best = candidates[0]
    if tune:
        top = spark.read.parquet(os.path.join(out_dir, "tuning")).orderBy("rank_test_score").first()
        best = next(c for c in candidates if params_text(c) == top["params"])
    train = pipeline.assemble(mat_l, features).withColumn("label", F.col("target").cast("double"))
    model = models.mllib_estimator(model_name, train.count(), len(features), SEED, best).fit(train)
    if isinstance(model, BoostedModel):
        model.save(spark, os.path.join(out_dir, "model"))
    else:
        model.write().overwrite().save(os.path.join(out_dir, "model"))
    pred = model.transform(pipeline.assemble(mat_s, features))
    sub = pred.select("id", status_text(F.col("prediction").cast("int")).alias("status_group"))
    return _write(sub, os.path.join(out_dir, "submission"))


def grid_search(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cross-validated accuracy of the default model's configured candidate on the feature matrix."""
    labelled = _labelled(spark, table_dir)
    cm = CleanModel.fit(labelled)
    clean_l = write_scratch(cm.transform(labelled, ["target"]), "clean")
    cat = cm.categorical.columns
    fb = pipeline.FeatureBuilder().fit(clean_l, cat, numeric_roles(clean_l, cat, ["target"]))
    mat = write_scratch(fb.transform(clean_l, ["target"]), "matrix")
    return cross_validate(mat, fb.features, DEFAULT_MODEL, grid_candidates(DEFAULT_MODEL))


def clean_tables(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clean labelled and scoring tables (dataset column tells which), as written by stage 1."""
    labelled = _labelled(spark, table_dir)
    cm = CleanModel.fit(labelled)
    a = cm.transform(labelled, ["target"]).withColumn("dataset", F.lit("train"))
    b = cm.transform(survey_rows(spark, table_dir, "waterpoints_scoring")) \
        .withColumn("target", F.lit(None).cast("int")).withColumn("dataset", F.lit("scoring"))
    return a.unionByName(b)


def clean_categorical(spark: SparkSession, table_dir: str) -> DataFrame:
    """Categorical cleaning fitted on labelled rows, applied to them and to scoring rows."""
    labelled = _labelled(spark, table_dir)
    cc = pipeline.CategoricalCleaner().fit(labelled)
    scoring = survey_rows(spark, table_dir, "waterpoints_scoring")
    rows = labelled.select(*scoring.columns).withColumn("dataset", F.lit("train")) \
        .unionByName(scoring.withColumn("dataset", F.lit("scoring")))
    return cc.transform(rows, ("dataset",)).select("id", "dataset", *cc.columns)


def clean_numeric(spark: SparkSession, table_dir: str) -> DataFrame:
    """Numeric cleaning fitted on labelled rows, applied to them and to scoring rows."""
    labelled = _labelled(spark, table_dir)
    nc = pipeline.NumericCleaner().fit(labelled, labelled.select("id", "target"))
    a = nc.transform(labelled).withColumn("dataset", F.lit("train"))
    b = nc.transform(survey_rows(spark, table_dir, "waterpoints_scoring")).withColumn("dataset", F.lit("scoring"))
    return a.unionByName(b)


def build_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Feature chain fitted on clean labelled rows, replayed on clean scoring rows (long form)."""
    labelled = _labelled(spark, table_dir)
    cm = CleanModel.fit(labelled)
    clean_l = write_scratch(cm.transform(labelled, ["target"]), "clean")
    cat = cm.categorical.columns
    fb = pipeline.FeatureBuilder().fit(clean_l, cat, numeric_roles(clean_l, cat, ["target"]))
    parts = []
    for name, rows in (("train", clean_l), ("scoring", cm.transform(survey_rows(spark, table_dir,
                                                                                 "waterpoints_scoring")))):
        m = fb.transform(rows)
        parts.append(m.unpivot(["id"], fb.features, "feature", "value").withColumn("dataset", F.lit(name)))
    return parts[0].unionByName(parts[1]).select("dataset", "id", "feature", "value")


def feature_matrices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Labelled and scoring feature matrices from the clean tables (long form)."""
    return build_features(spark, table_dir)



def score_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stream the scoring table through the chain fitted on labelled rows; one row per id."""
    from wellspring.streaming.scoring import read_sink, start_scoring
    chain = StatusChain.fit(_labelled(spark, table_dir))
    run = scratch_path(spark, f"score-stream-{uuid.uuid4().hex}")
    query = start_scoring(spark, f"{table_dir}/waterpoints_scoring.parquet", chain, os.path.join(run, "sink"),
                          os.path.join(run, "checkpoint"))
    query.awaitTermination()
    return read_sink(spark, os.path.join(run, "sink"))
