"""Laws the jobs promise: exact quotas, replay independence, streaming equals batch."""

import math
import os
import tempfile

from pyspark.sql import functions as F

from wellspring.operators import numeric, oversample
from wellspring.operators.sampling import repeated_kfold, stratified_kfold, stratified_split
from wellspring.plans import cleaning
from wellspring.sources.survey import labelled_rows, survey_rows


def test_split_and_folds_hit_exact_quotas(spark, small_dir):
    df = labelled_rows(spark, small_dir).select("id", "target")
    counts = {r["target"]: r["count"] for r in df.groupBy("target").count().collect()}
    split = stratified_split(df, "target", 0.2, 23)
    for r in split.where("split = 'test'").groupBy("target").count().collect():
        assert abs(r["count"] - 0.2 * counts[r["target"]]) < 1
    folds = stratified_kfold(df, "target", 5, 23).groupBy("target", "fold").count().collect()
    per = {}
    for r in folds:
        per.setdefault(r["target"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in per.values())
    rk = repeated_kfold(df.select("id"), 5, 1, 23).groupBy("fold").count().collect()
    sizes = [r["count"] for r in rk]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == df.count()


def test_split_ignores_row_order_and_copies(spark, small_dir):
    df = labelled_rows(spark, small_dir).select("id", "target")
    a = stratified_split(df, "target", 0.2, 23).select("id", "split")
    shuffled = df.unionByName(df.limit(50)).dropDuplicates(["id"]).repartition(7)
    b = stratified_split(shuffled, "target", 0.2, 23).select("id", F.col("split").alias("s2"))
    assert a.join(b, "id").where("split != s2").count() == 0


def test_rare_levels_replay_is_row_local(spark, small_dir):
    out = cleaning.group_rare_levels(spark, small_dir)
    assert out.where("dataset = 'waterpoints_scoring'").count() == \
        survey_rows(spark, small_dir, "waterpoints_scoring").count()
    assert out.where("funder = 'Rare'").count() > 0


def test_smote_reaches_target_count(spark, small_dir):
    from wellspring.plans import sampling
    out = sampling.smote(spark, small_dir)
    counts = {(r["target"], r["synthetic"]): r["count"] for r in out.groupBy("target", "synthetic").count().collect()}
    assert counts[(1, False)] + counts.get((1, True), 0) == counts[(0, False)]
    assert out.where("synthetic AND id IS NOT NULL").count() == 0


def test_box_cox_search_leaves_its_first_grid(spark):
    """A mostly constant column has its greatest likelihood at a power far below the first grid."""
    df = spark.createDataFrame([(1.0,)] * 500 + [(float(x),) for x in range(2, 40)], "v double")
    power = numeric.fit_box_cox(df, ["v"], {"v": 1.0})["v"]
    assert power < -3

    def likelihood(p):
        logs = [math.log(r.v) for r in df.collect()]
        y = [(math.exp(p * x) - 1) / p for x in logs]
        mean = sum(y) / len(y)
        return (p - 1) * sum(logs) - len(y) / 2 * math.log(sum((v - mean) ** 2 for v in y) / len(y))

    assert likelihood(power) >= max(likelihood(power - 0.01), likelihood(power + 0.01)) - 1e-6


def test_smote_where_rows_differ_in_the_last_features_only(spark):
    rows = [(i, 1 if i < 60 else 0, 5.0, 5.0, float(i * i % 61)) for i in range(150)]
    out = oversample.smote(spark.createDataFrame(rows, "id long, target int, a double, b double, c double"), ["a", "b", "c"], "target", 1, 90)
    known = sorted(r[4] for r in rows if r[1] == 1)
    new = [r["c"] for r in out.where("synthetic").collect()]
    assert len(new) == 30
    for c in new:
        assert any(min(x, y) <= c <= max(x, y) for i, x in enumerate(known)
                   for y in sorted(known[:i] + known[i + 1:], key=lambda v: abs(v - x))[:5])
