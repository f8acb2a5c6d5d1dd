"""Numeric transform jobs: shifted log / reciprocal / Box-Cox, choice by association, scalers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.operators import association, numeric
from wellspring.sources.survey import NUMERIC, labelled_rows, survey_rows

SKEWED = ["amount_tsh", "gps_height", "population"]
PRODUCT_COLUMNS = ["amount_tsh", "gps_height", "population", "construction_year"]
TRANSFORM_ORDER = ["identity", "log", "reciprocal", "power"]


def shifted_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """ln of each column shifted so its minimum is at least 1."""
    df = survey_rows(spark, table_dir)
    m = numeric.shift_minimums(df, SKEWED)
    return df.select("id", *[numeric.shifted_log(F.col(c), m[c]).alias(f"{c}_log") for c in SKEWED])


def shifted_reciprocal(spark: SparkSession, table_dir: str) -> DataFrame:
    """1 / z of each column shifted so its minimum is at least 1."""
    df = survey_rows(spark, table_dir)
    m = numeric.shift_minimums(df, SKEWED)
    return df.select("id", *[numeric.shifted_reciprocal(F.col(c), m[c]).alias(f"{c}_reciprocal")
                             for c in SKEWED])


def box_cox(spark: SparkSession, table_dir: str) -> DataFrame:
    """Box-Cox of each shifted column with a maximum-likelihood exponent."""
    df = survey_rows(spark, table_dir)
    m = numeric.shift_minimums(df, SKEWED)
    lam = numeric.fit_box_cox(df, SKEWED, m)
    return df.select("id", *[numeric.box_cox(F.col(c), m[c], lam[c]).alias(f"{c}_power") for c in SKEWED])


def fit_best_transform(df: DataFrame, columns: list[str], target: str = "target") -> DataFrame:
    """Per column: the candidate with the highest Cramér's V (ties in candidate order)."""
    m = numeric.shift_minimums(df, columns)
    lam = numeric.fit_box_cox(df, columns, m)
    cands = {}
    for c in columns:
        cands[f"{c}"] = F.col(c).cast("double")
        cands[f"{c}_log"] = numeric.shifted_log(F.col(c), m[c])
        cands[f"{c}_reciprocal"] = numeric.shifted_reciprocal(F.col(c), m[c])
        cands[f"{c}_power"] = numeric.box_cox(F.col(c), m[c], lam[c])
    wide = df.select(F.col(target).alias("target"), *[e.alias(k) for k, e in cands.items()])
    v = {r["column"]: r["v"] for r in association.cramers_v(wide, list(cands)).collect()}
    rows = []
    for c in columns:
        best = ("identity", c, v.get(c))
        for kind, name in zip(TRANSFORM_ORDER[1:], [f"{c}_log", f"{c}_reciprocal", f"{c}_power"]):
            cand = v.get(name)
            if cand is not None and (best[2] is None or cand > best[2]):
                best = (kind, name, cand)
        rows.append((c, best[0], best[1], best[2], m[c], lam[c]))
    return df.sparkSession.createDataFrame(
        rows, "column string, chosen string, output_name string, v double, shift_min double, lambda double")


def best_transform(spark: SparkSession, table_dir: str) -> DataFrame:
    """Identity, log, reciprocal or power transform per column, by Cramér's V with the status."""
    choice = fit_best_transform(labelled_rows(spark, table_dir), SKEWED)
    return choice.select("column", "chosen", "output_name", "v")


def standard_scale(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scoring rows centred and scaled by labelled-table mean and population std."""
    params = numeric.fit_standard(survey_rows(spark, table_dir), NUMERIC)
    scoring = survey_rows(spark, table_dir, "waterpoints_scoring").select("id", *NUMERIC)
    return numeric.standard_scale(scoring, params)


def minmax_scale(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scoring rows rescaled by labelled-table minimum and maximum."""
    params = numeric.fit_minmax(survey_rows(spark, table_dir), NUMERIC)
    scoring = survey_rows(spark, table_dir, "waterpoints_scoring").select("id", *NUMERIC)
    return numeric.minmax_scale(scoring, params)


def pairwise_products(spark: SparkSession, table_dir: str) -> DataFrame:
    """Four numeric columns and the product of each pair."""
    df = survey_rows(spark, table_dir).select("id", *PRODUCT_COLUMNS)
    return numeric.pairwise_products(df, PRODUCT_COLUMNS)


_D = "d AS (SELECT DISTINCT * FROM waterpoints)"

SHIFTED_LOG_SQL = f"""
WITH {_D}, m AS (SELECT least(min(amount_tsh), 1) AS a, least(min(gps_height), 1) AS g,
                        least(min(population), 1) AS p FROM d)
SELECT id, ln(amount_tsh - a + 1) AS amount_tsh_log, ln(gps_height - g + 1) AS gps_height_log,
       ln(population - p + 1) AS population_log FROM d, m
"""

STANDARD_SCALE_SQL = f"""
WITH {_D}, s AS (SELECT DISTINCT * FROM waterpoints_scoring),
p AS (SELECT avg(amount_tsh) ma, coalesce(nullif(stddev_pop(amount_tsh), 0), 1) sa,
             avg(gps_height) mg, coalesce(nullif(stddev_pop(gps_height), 0), 1) sg,
             avg(longitude) mlo, coalesce(nullif(stddev_pop(longitude), 0), 1) slo,
             avg(latitude) mla, coalesce(nullif(stddev_pop(latitude), 0), 1) sla,
             avg(num_private) mn, coalesce(nullif(stddev_pop(num_private), 0), 1) sn,
             avg(population) mp, coalesce(nullif(stddev_pop(population), 0), 1) sp,
             avg(construction_year) mc, coalesce(nullif(stddev_pop(construction_year), 0), 1) sc FROM d)
SELECT id, (amount_tsh - ma) / sa AS amount_tsh, (gps_height - mg) / sg AS gps_height,
       (longitude - mlo) / slo AS longitude, (latitude - mla) / sla AS latitude,
       (num_private - mn) / sn AS num_private, (population - mp) / sp AS population,
       (construction_year - mc) / sc AS construction_year
FROM s, p
"""

PAIRWISE_PRODUCTS_SQL = f"""
WITH {_D}
SELECT id, amount_tsh::DOUBLE AS amount_tsh, gps_height::DOUBLE AS gps_height, population::DOUBLE AS population,
       construction_year::DOUBLE AS construction_year,
       amount_tsh * gps_height AS amount_tsh_x_gps_height, amount_tsh * population AS amount_tsh_x_population,
       amount_tsh * construction_year AS amount_tsh_x_construction_year,
       gps_height::DOUBLE * population AS gps_height_x_population,
       gps_height::DOUBLE * construction_year AS gps_height_x_construction_year,
       population::DOUBLE * construction_year AS population_x_construction_year
FROM d
"""
