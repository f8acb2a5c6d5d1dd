"""Replay of fitted encoders on other rows."""

import pytest

from wellspring.operators import encoders


def test_rows_with_many_features_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(encoders, "ROWS_PER_TASK", 10_000, raising=False)
    rows = spark.createDataFrame([(i, f"level {i}") for i in range(300)], "id long, name string").dropDuplicates(["id"])
    found = encoders.fit_onehot(rows, ["name"]).transform_long(rows).selectExpr("value", "spark_partition_id() AS part")
    assert found.where("value = 1").count() == 300 and found.select("part").distinct().count() > 1


def test_levels_are_joined_not_searched_in_a_map(spark):
    labelled = spark.createDataFrame([(i, f"level {i % 40}", int(i % 40 > 19) * 2) for i in range(400)], "id long, name string, target int")
    rows = spark.createDataFrame([(1, "level 3"), (2, "level 30"), (3, "unseen"), (4, None)], "id long, name string")
    found = encoders.fit_stacked(labelled, ["name"], ["woe", "mean_target"]).transform_wide(rows)
    assert "keys: [" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.id, r.name_mean_target, r.name_woe) for r in found.orderBy("id").collect()] == [(1, 0.0, 0.0), (2, 2.0, 0.0), (3, None, 0.0), (4, None, 0.0)]
