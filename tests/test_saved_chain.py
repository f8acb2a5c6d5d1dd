"""The saved status chain scores alike in a process that has nothing else, and a fold's labels do not reach its own fit."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from wellspring.operators import models, pipeline
from wellspring.plans.status import StatusChain, predict_fold
from wellspring.sources.survey import labelled_rows, survey_rows

SCORE = """
import sys
from wellspring.plans.status import StatusChain
from wellspring.session import build_session
spark = build_session("local[2]", shuffle_partitions=4)
StatusChain.load(spark, sys.argv[1]).predict(spark.read.parquet(sys.argv[2])).write.parquet(sys.argv[3])
"""


def statuses(df):
    return {r.id: r.prediction for r in df.select("id", F.col("prediction").cast("int").alias("prediction")).collect()}


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    return labelled_rows(spark, small_dir).withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(4)).cast("int")).cache()


@pytest.fixture(scope="module")
def chain(labelled):
    """A chain that was fitted without fold 0."""
    return StatusChain.fit(labelled.where("fold <> 0"), "xgb")


def test_loaded_chain_predicts_alike(spark, small_dir, labelled, chain, tmp_path):
    chain.save(spark, str(tmp_path / "chain"))
    points = survey_rows(spark, small_dir, "waterpoints_scoring")
    # Made-up points: one without any value, and one whose texts no fit has seen.
    texts = {f.name: F.lit("never seen before") for f in points.schema if f.dataType.typeName() == "string" and f.name != "date_recorded"}
    empty = points.limit(1).select(F.lit(-1).cast("long").alias("id"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in points.schema if f.name != "id"])
    points.unionByName(empty).unionByName(points.limit(1).withColumns(texts | {"id": F.lit(-2).cast("long")})).write.parquet(str(tmp_path / "points"))
    points = spark.read.parquet(str(tmp_path / "points"))
    expected = statuses(chain.predict(points))
    assert {-1, -2} < set(expected) and set(expected.values()) <= {0, 1, 2}

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", SCORE, *[str(tmp_path / n) for n in ("chain", "points", "scored")]], check=True, timeout=300,
                   env={**os.environ, "PYTHONPATH": root, "TEST_DATA_DIR": ""})
    assert statuses(spark.read.parquet(str(tmp_path / "scored"))) == expected
    alone = StatusChain.load(spark, str(tmp_path / "chain")).predict(points.where("id = -2"))
    assert statuses(alone) == {-2: expected[-2]}

    matrix = pipeline.assemble(chain.matrix(labelled, ["target"]), chain.features.features).withColumn("label", F.col("target").cast("double"))
    linear = StatusChain(chain.clean, chain.features, models.mllib_estimator("logreg", matrix.count(), len(chain.features.features)).fit(matrix), "logreg")
    linear.save(spark, str(tmp_path / "linear"))
    assert statuses(StatusChain.load(spark, str(tmp_path / "linear")).predict(points)) == statuses(linear.predict(points))


def test_labels_of_a_fold_do_not_change_its_predictions(labelled, chain):
    turned = labelled.withColumn("target", F.when(F.col("fold") == 0, 2 - F.col("target")).otherwise(F.col("target")))
    assert statuses(predict_fold(turned, 0, "xgb")) == statuses(chain.predict(labelled.where("fold = 0")))
