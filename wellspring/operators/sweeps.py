"""Queries over logged tuning runs: long form, swept axes, score grids, top candidates.

A tuning-runs table can hold any number of searches; every step here is a
group-by on (search_id, model, ...) so searches are processed in parallel
and no search is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def strip_prefix(key: Column) -> Column:
    """Everything up to and including the first '__' is removed."""
    return F.when(F.instr(key, "__") > 0, F.expr("substring(key, instr(key, '__') + 2)")).otherwise(key)


def sweep_long(runs: DataFrame) -> DataFrame:
    """One row per (run, stripped parameter name); the last-sorting raw key wins a clash."""
    ex = runs.select("run_id", "search_id", "model",
                     F.when(~F.isnan("mean_test_score"), F.col("mean_test_score")).alias("score"),
                     F.explode("params").alias("key", "value"))
    ex = ex.withColumn("param", strip_prefix(F.col("key")))
    agg = ex.groupBy("run_id", "param").agg(
        F.max_by(F.struct("value"), F.col("key")).alias("v"),
        F.first("search_id").alias("search_id"), F.first("model").alias("model"),
        F.first("score").alias("score"))
    return agg.select("run_id", "param", "search_id", "model", F.col("v.value").alias("value"), "score")


def sweep_axes(runs: DataFrame) -> DataFrame:
    """Per (search, model, param): each distinct value with its first-seen position."""
    long = sweep_long(runs)
    per_value = long.groupBy("search_id", "model", "param", "value").agg(F.min("run_id").alias("first_run"))
    w = Window.partitionBy("search_id", "model", "param")
    n = F.count(F.lit(1)).over(w)
    pos = F.row_number().over(w.orderBy("first_run")) - 1
    out = per_value.select("search_id", "model", "param", "value", n.alias("n_values"), pos.alias("position"))
    swept = F.col("n_values") > 1
    return out.where(swept | (F.col("position") == 0)).select(
        "search_id", "model", "param", F.col("position").cast("int"), "value", swept.alias("swept"),
        F.col("n_values").cast("int"))


def sweep_matrix(runs: DataFrame) -> DataFrame:
    """Score grid per search over its swept parameters: x, y and facets; later duplicates win."""
    long = sweep_long(runs).cache()
    axes = sweep_axes(runs).where("swept")
    spark = runs.sparkSession
    # Axis roles per search are decided from the small per-parameter summary.
    summary = axes.groupBy("search_id", "model", "param").agg(F.first("n_values").alias("n")).collect()
    first_keys = {(r["search_id"], r["model"]): r["first"]["keys"] for r in
                  runs.groupBy("search_id", "model")
                  .agg(F.min_by(F.struct(F.map_keys("params").alias("keys")), "run_id").alias("first"))
                  .collect()}
    per_search = {}
    for r in summary:
        per_search.setdefault((r["search_id"], r["model"]), []).append((r["param"], r["n"]))
    roles = []
    all_searches = [(r["search_id"], r["model"]) for r in runs.select("search_id", "model").distinct().collect()]
    for key in all_searches:
        params = per_search.get(key, [])
        x = y = None
        facets = []
        if len(params) == 1:
            x = params[0][0]
        elif len(params) == 2:
            keys = [k for k in (first_keys.get(key) or [])]
            order = {}
            for i, k in enumerate(keys):
                order.setdefault(k.split("__", 1)[1] if "__" in k else k, i)
            a, b = sorted([p for p, _ in params], key=lambda p: (order.get(p, 1 << 30), p))
            x, y = a, b
        elif len(params) >= 3:
            ranked = sorted(params, key=lambda t: (-t[1], t[0]))
            x, y = ranked[0][0], ranked[1][0]
            facets = sorted(p for p, _ in ranked[2:])
        roles.append((key[0], key[1], x, y, facets))
    role_df = spark.createDataFrame(roles, "search_id long, model string, x_param string, y_param string, "
                                           "facets array<string>")
    pos = sweep_axes(runs).select("search_id", "model", "param", "value", "position")
    # Per run: its x, y values and facet text.
    lr = long.join(F.broadcast(role_df), ["search_id", "model"])
    per_run = lr.groupBy("search_id", "model", "run_id").agg(
        F.max(F.when(F.col("param") == F.col("x_param"), F.struct("value"))).alias("xv"),
        F.max(F.when(F.col("param") == F.col("y_param"), F.struct("value"))).alias("yv"),
        F.sort_array(F.collect_list(F.when(F.array_contains("facets", F.col("param")),
                                           F.struct("param", "value")))).alias("fv"),
        F.first("score").alias("score"))
    per_run = per_run.select(
        "search_id", "model", "run_id", "score", F.col("xv.value").alias("x_value"),
        F.col("yv.value").alias("y_value"),
        F.array_join(F.transform("fv", lambda s: F.concat(s["param"], F.lit("="),
                                                          F.coalesce(s["value"], F.lit("null")))), ";").alias("facet"))
    cells = per_run.groupBy("search_id", "model", "facet", "x_value", "y_value").agg(
        F.max_by("score", "run_id").alias("score"))
    # Full grid: every x position x every y position x every observed facet.
    xs = pos.join(F.broadcast(role_df), ["search_id", "model"]).where(F.col("param") == F.col("x_param")) \
        .select("search_id", "model", "x_param", F.col("value").alias("x_value"), F.col("position").alias("x_index"))
    ys = pos.join(F.broadcast(role_df), ["search_id", "model"]).where(F.col("param") == F.col("y_param")) \
        .select("search_id", "model", "y_param", F.col("value").alias("y_value"), F.col("position").alias("y_index"))
    facets = per_run.select("search_id", "model", "facet").distinct()
    base = role_df.select("search_id", "model").join(facets, ["search_id", "model"])
    grid = base.join(xs, ["search_id", "model"], "left").join(ys, ["search_id", "model"], "left")
    joined = grid.join(cells, [grid.search_id == cells.search_id, grid.model == cells.model,
                               grid.facet == cells.facet,
                               grid.x_value.eqNullSafe(cells.x_value), grid.y_value.eqNullSafe(cells.y_value)], "left")
    return joined.select(grid.search_id, grid.model, grid.facet, grid.x_param, grid.x_value,
                         grid.x_index.cast("int").alias("x_index"), grid.y_param, grid.y_value,
                         grid.y_index.cast("int").alias("y_index"), cells.score)


def params_text(params: Column) -> Column:
    """'key=value' pairs sorted by key joined by ';', null values as 'null'."""
    entries = F.array_sort(F.map_entries(params))
    return F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit("="),
                                                               F.coalesce(e["value"], F.lit("null")))), ";")


def top_candidates_per_search(runs: DataFrame, k: int = 3) -> DataFrame:
    """The k best distinct candidates per search; a candidate's latest run counts."""
    r = runs.withColumn("params_text", params_text(F.col("params")))
    latest = r.groupBy("search_id", "params_text").agg(F.max_by(F.struct(*r.columns), "run_id").alias("x")) \
        .select("x.*")
    ok = latest.where(~F.isnan("mean_test_score"))
    w = Window.partitionBy("search_id").orderBy(F.desc("mean_test_score"), F.asc("run_id"))
    ranked = ok.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("search_id", F.col("rank").cast("int"), "run_id", "model",
                         F.col("params_text").alias("params"), "mean_test_score", "std_test_score")
