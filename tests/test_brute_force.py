"""Distributed algorithms compared with direct NumPy / pandas computations on small inputs."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from wellspring.functions.stats import cumulative_below, exact_quantiles, select_ranks
from wellspring.operators import association, neighbours
from wellspring.sources.survey import NUMERIC, labelled_rows


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    # Made-up values for the test: heavy ties, a long tail and negatives.
    vals = np.concatenate([np.zeros(300), rng.integers(-50, 50, 400), rng.pareto(1.5, 300) * 1000])
    df = spark.createDataFrame([("a", float(v)) for v in vals], "column string, value double")
    q = exact_quantiles(df, [0.01, 0.25, 0.5, 0.75, 0.99])
    for p in [0.01, 0.25, 0.5, 0.75, 0.99]:
        assert abs(q["a"][p] - np.quantile(vals, p)) < 1e-9


def test_select_ranks_reports_rows_below(spark):
    df = spark.createDataFrame([("g", float(v)) for v in [5, 1, 1, 3, 3, 3, 9]], "column string, value double")
    out = select_ranks(df, {"g": [0, 3, 5, 6]}, with_below=True)
    assert out[("g", 0)] == (1.0, 0)
    assert out[("g", 3)] == (3.0, 2)
    assert out[("g", 5)] == (5.0, 5)
    assert out[("g", 6)] == (9.0, 6)


def _labelled_pandas(spark, d):
    return labelled_rows(spark, d).select("target", *NUMERIC).toPandas()


def _kendall_tau_b(x, y):
    n = len(x)
    s = t1 = t2 = 0
    for i in range(n):
        dx = np.sign(x[i + 1:] - x[i])
        dy = np.sign(y[i + 1:] - y[i])
        s += int(np.sum(dx * dy))
        t1 += int(np.sum(dx == 0))
        t2 += int(np.sum(dy == 0))
    n0 = n * (n - 1) / 2
    den = np.sqrt((n0 - t1) * (n0 - t2))
    return s / den if den > 0 else None


def test_rank_correlations_read_their_rows_once(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(600).select((F.col("id") % 3).cast("int").alias("target"), F.sqrt("id").alias("x")).write.parquet(path)
    given = spark.read.parquet(path)
    for found in (association.spearman_with_target(given, ["x"]), association.kendall_with_target(given, ["x"])):
        assert not any(path in file for file in found.inputFiles())


def test_cumulative_below_counts_smaller_values(spark):
    counts = spark.range(900).select((F.col("id") % 2).alias("g"), (F.col("id") / 7).alias("v"), (F.col("id") % 5 + 1).alias("n"))
    rows = [tuple(r) for r in counts.collect()]
    for buckets in (2, 7, 256):
        got = cumulative_below(counts, "g", "v", ["n"], buckets).collect()
        assert len(got) == len(rows)
        assert all(r["below_n"] == sum(n for g, v, n in rows if g == r["g"] and v < r["v"]) for r in got)


def test_cramers_v_worked_example(spark):
    # Made-up counts [[3, 1], [1, 3]] and a constant column.
    rows = [("a", 0)] * 3 + [("a", 1)] + [("b", 0)] + [("b", 1)] * 3
    df = spark.createDataFrame([(lv, t, "k") for lv, t in rows], "x string, target int, c string")
    v = {r["column"]: r["v"] for r in association.cramers_v(df, ["x", "c"]).collect()}
    assert abs(v["x"] - 0.5) < 1e-12
    assert v["c"] is None


def test_woe_worked_example(spark):
    # Made-up (good, bad) counts per level; level e only occurs in a third class.
    counts = {"a": (3, 1), "b": (1, 3), "c": (2, 0), "d": (0, 2), "e": (0, 0)}
    rows = []
    for lv, (g, b) in counts.items():
        rows += [(lv, 0)] * g + [(lv, 1)] * b
    rows.append(("e", 2))
    df = spark.createDataFrame(rows, "x string, target int")
    w = {r["level"]: r for r in association.woe_table(df, ["x"]).collect()}
    ln3 = np.log(3)
    for lv, exp in {"a": ln3, "b": -ln3, "c": ln3, "d": -ln3, "e": 0.0}.items():
        assert abs(w[lv]["woe"] - exp) < 1e-12
    assert abs(sum(r["iv"] for r in w.values()) - 1.464816) < 1e-6


def test_equal_width_bins_worked_example(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 2, 4, 5, 6, 8, 10]], "x double")
    b = association.binned_long(df, [], ["x"]).orderBy("value").select("bin").collect()
    assert [r["bin"] for r in b] == [0, 0, 1, 2, 2, 3, 4]


def test_knn_join_handles_repeated_points(spark):
    # Made-up points: many donors share one position; ties go to the smaller id.
    donors = [(i, 1.0, 1.0) for i in range(100, 0, -1)] + [(1000, 5.0, 5.0)]
    d = neighbours.point_table(spark.createDataFrame(donors, "id long, x double, y double"), "x", "y")
    q = neighbours.point_table(spark.createDataFrame([(7, 1.1, 1.0)], "id long, x double, y double"), "x", "y")
    out = neighbours.knn_join(q, d, 5).orderBy("rank").select("neighbour_id").collect()
    assert [r[0] for r in out] == [1, 2, 3, 4, 5]
