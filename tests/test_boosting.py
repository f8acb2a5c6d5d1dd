"""Boosted trees: a planted interaction is learnt, limits hold, and a saved model predicts alike."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from wellspring.operators.boosting import BoostedModel, BoostedTrees


def test_learns_an_interaction_and_survives_saving(spark, tmp_path):
    """Made-up points: the class depends on the signs of two features together, a third one is noise."""
    x = np.random.default_rng(5).normal(size=(1500, 3))
    x[:20, 2] = np.nan
    label = np.where(x[:, 0] * x[:, 1] > 0, 2.0, np.where(x[:, 0] > 0, 1.0, 0.0))
    rows = spark.createDataFrame([(i, row.tolist(), float(y)) for i, (row, y) in enumerate(zip(x, label))],
                                 "id long, x array<double>, label double").withColumn("features", array_to_vector("x"))
    model = BoostedTrees(rounds=20, depth=3, l1=0.05, l2=0.05).fit(rows.where("id < 1000"))
    assert max(map(len, model.trees["leaf"])) == 8 and len(model.trees) == 3 * 21
    held_out = model.transform(rows.where("id >= 1000"))
    assert held_out.where("prediction = label").count() > 450
    assert model.featureImportances.toArray().argmin() == 2
    model.save(spark, str(tmp_path / "model"))
    again = BoostedModel.load(spark, str(tmp_path / "model")).transform(rows)
    both = again.join(model.transform(rows).select("id", F.col("prediction").alias("first")), "id")
    assert both.where("prediction = first").count() == 1500


def test_few_more_rows_are_sorted_than_fitted(spark):
    rows, trees = spark.range(60_000), BoostedTrees(max_rows=5000)
    few, first = trees._few(rows), F.xxhash64("id")
    assert 5000 <= few.count() < 6000
    assert few.orderBy(first).limit(5000).exceptAll(rows.orderBy(first).limit(5000)).count() == 0
    assert trees._few(rows.limit(3000)).count() == 3000
