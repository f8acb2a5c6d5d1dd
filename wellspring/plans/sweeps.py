"""Jobs over the logged tuning runs table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspring.operators import sweeps
from wellspring.sources.survey import read_table


def _runs(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "tuning_runs")


def sweep_long(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per run and stripped parameter name, with the run's score."""
    return sweeps.sweep_long(_runs(spark, table_dir))


def sweep_axes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fixed and swept parameters per search, swept values in first-seen order."""
    return sweeps.sweep_axes(_runs(spark, table_dir))


def sweep_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score grid per search over its swept parameters, missing cells null."""
    return sweeps.sweep_matrix(_runs(spark, table_dir))


def top_candidates_per_search(spark: SparkSession, table_dir: str) -> DataFrame:
    """The three best distinct candidates of each search."""
    return sweeps.top_candidates_per_search(_runs(spark, table_dir), 3)


SWEEP_LONG_SQL = """
WITH e AS (SELECT run_id, search_id, model, CASE WHEN NOT isfinite(mean_test_score) THEN NULL ELSE mean_test_score END AS score,
                  unnest(map_keys(params)) AS key, unnest(map_values(params)) AS value FROM tuning_runs),
p AS (SELECT *, CASE WHEN strpos(key, '__') > 0 THEN substr(key, strpos(key, '__') + 2) ELSE key END AS param FROM e),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, param ORDER BY key DESC) AS rn FROM p)
SELECT run_id, param, search_id, model, value, score FROM r WHERE rn = 1
"""

TOP_CANDIDATES_PER_SEARCH_SQL = """
WITH t AS (SELECT *, array_to_string(list_transform(list_sort(map_entries(params)),
                  lambda e: e.key || '=' || coalesce(e.value, 'null')), ';') AS ptext FROM tuning_runs),
l AS (SELECT *, row_number() OVER (PARTITION BY search_id, ptext ORDER BY run_id DESC) AS rn FROM t),
c AS (SELECT * FROM l WHERE rn = 1 AND isfinite(mean_test_score)),
r AS (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY mean_test_score DESC, run_id) AS rk FROM c)
SELECT search_id, CAST(rk AS INTEGER) AS rank, run_id, model, ptext AS params, mean_test_score, std_test_score
FROM r WHERE rk <= 3
"""
