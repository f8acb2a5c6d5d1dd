"""Profiling jobs over the survey tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wellspring.functions.expressions import numeric_placeholder_to_null
from wellspring.operators import association, grouping, profile
from wellspring.sources.survey import (NUMERIC, NUMERIC_TYPED, STRING_COLUMNS, SURVEY_SCHEMA,
                                       labelled_rows, read_table, survey_rows)

TEXT_AND_BOOL = [f.name for f in SURVEY_SCHEMA.fields
                 if isinstance(f.dataType, (T.StringType, T.BooleanType))]


def profile_nulls(spark: SparkSession, table_dir: str) -> DataFrame:
    """Type, rows, non-null and null count of every column of the raw survey table."""
    return profile.profile_nulls(read_table(spark, table_dir, "waterpoints"))


def profile_distinct(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact distinct non-null values of every column."""
    return profile.profile_distinct(read_table(spark, table_dir, "waterpoints"))


def profile_distinct_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate distinct values (relative error 0.05; exact below 200)."""
    return profile.profile_distinct_approx(read_table(spark, table_dir, "waterpoints"))


def profile_numeric(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of numeric columns."""
    return profile.profile_numeric(read_table(spark, table_dir, "waterpoints"), NUMERIC_TYPED)


def profile_numeric_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """As ``profile_numeric`` with quartiles of rank error 1e-4."""
    return profile.profile_numeric(read_table(spark, table_dir, "waterpoints"), NUMERIC_TYPED,
                                   approx_accuracy=10000)


def profile_categorical(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, distinct, top level and its frequency of text and boolean columns."""
    return profile.profile_categorical(read_table(spark, table_dir, "waterpoints"), TEXT_AND_BOOL)


def class_distribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows and share of labelled points per status class."""
    return profile.class_distribution(labelled_rows(spark, table_dir))


def value_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ranked frequencies of every level of every text column but the date."""
    cols = [c for c in STRING_COLUMNS if c != "date_recorded"]
    return profile.value_counts(read_table(spark, table_dir, "waterpoints"), cols)


def sentinel_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Zero placeholders in location and size columns."""
    return profile.sentinel_audit(read_table(spark, table_dir, "waterpoints"))


def data_quality_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Nulls, placeholders, missing share, distinct values and copies per column."""
    return profile.data_quality_report(read_table(spark, table_dir, "waterpoints"))


def group_moments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean and sample std of longitude and latitude per region, placeholders missing."""
    df = survey_rows(spark, table_dir).select(
        "region", *[numeric_placeholder_to_null(c).alias(c) for c in ("longitude", "latitude")])
    return grouping.group_moments(df, ["region"], ["longitude", "latitude"])


def group_mode(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mode of organisation and management columns per (basin, region)."""
    df = survey_rows(spark, table_dir)
    return grouping.group_mode(df, ["basin", "region"],
                               ["funder", "installer", "scheme_management", "scheme_name"])


def equal_width_bins(spark: SparkSession, table_dir: str) -> DataFrame:
    """Five right-closed equal-width bins per numeric column with edges and counts."""
    return association.equal_width_bins(read_table(spark, table_dir, "waterpoints"), NUMERIC)


def contingency_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Labelled counts per column level (numerics binned) and status class."""
    df = labelled_rows(spark, table_dir)
    cols = [c for c in df.columns if c not in ("id", "received_at", "status_group", "target")]
    return association.contingency_table(df, cols)


SENTINEL_AUDIT_SQL = """
WITH t AS (SELECT * FROM waterpoints), n AS (SELECT count(*) AS total FROM t)
SELECT c AS "check", rows, rows / total AS share FROM (
  SELECT 'longitude' AS c, count(*) FILTER (WHERE longitude = 0) AS rows FROM t UNION ALL
  SELECT 'latitude', count(*) FILTER (WHERE latitude = 0 OR latitude = -2e-08) FROM t UNION ALL
  SELECT 'gps_height', count(*) FILTER (WHERE gps_height = 0) FROM t UNION ALL
  SELECT 'population', count(*) FILTER (WHERE population = 0) FROM t UNION ALL
  SELECT 'construction_year', count(*) FILTER (WHERE construction_year = 0) FROM t UNION ALL
  SELECT 'geo_all_zero', count(*) FILTER (WHERE longitude = 0 AND (latitude = 0 OR latitude = -2e-08)
                                          AND gps_height = 0) FROM t
) x, n
"""

CLASS_DISTRIBUTION_SQL = """
WITH w AS (SELECT DISTINCT id FROM waterpoints),
     s AS (SELECT DISTINCT id, status_group FROM waterpoint_status),
     l AS (SELECT s.status_group, CASE s.status_group WHEN 'non functional' THEN 0
                  WHEN 'functional needs repair' THEN 1 WHEN 'functional' THEN 2 END AS target
           FROM w JOIN s USING (id))
SELECT CAST(target AS INTEGER) AS target, status_group, count(*) AS rows,
       count(*) / sum(count(*)) OVER () AS share
FROM l GROUP BY target, status_group
"""

GROUP_MOMENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM waterpoints),
     m AS (SELECT region, CASE WHEN longitude = 0 THEN NULL ELSE longitude END AS longitude,
                  CASE WHEN latitude = 0 OR latitude = -2e-08 THEN NULL ELSE latitude END AS latitude FROM d)
SELECT region, 'longitude' AS "column", count(longitude) AS n, avg(longitude) AS mean,
       stddev_samp(longitude) AS std FROM m GROUP BY region
UNION ALL
SELECT region, 'latitude', count(latitude), avg(latitude), stddev_samp(latitude) FROM m GROUP BY region
"""

GROUP_MODE_SQL = """
WITH d AS (SELECT DISTINCT * FROM waterpoints),
     l AS (UNPIVOT (SELECT basin, region, funder, installer, scheme_management, scheme_name FROM d)
           ON funder, installer, scheme_management, scheme_name INTO NAME "column" VALUE v),
     g AS (SELECT DISTINCT basin, region, c AS "column" FROM d,
           (VALUES ('funder'), ('installer'), ('scheme_management'), ('scheme_name')) t(c)),
     c AS (SELECT basin, region, "column", v, count(*) AS cnt FROM l GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY basin, region, "column" ORDER BY cnt DESC, v) AS rn FROM c)
SELECT g.basin, g.region, g."column", r.v AS mode, coalesce(r.cnt, 0) AS mode_rows
FROM g LEFT JOIN r ON g.basin = r.basin AND g.region = r.region AND g."column" = r."column" AND r.rn = 1
"""

EQUAL_WIDTH_BINS_SQL = """
WITH l AS (UNPIVOT (SELECT CAST(amount_tsh AS DOUBLE) AS amount_tsh, CAST(gps_height AS DOUBLE) AS gps_height,
                           CAST(longitude AS DOUBLE) AS longitude, CAST(latitude AS DOUBLE) AS latitude,
                           CAST(num_private AS DOUBLE) AS num_private, CAST(population AS DOUBLE) AS population,
                           CAST(construction_year AS DOUBLE) AS construction_year FROM waterpoints)
           ON COLUMNS(*) INTO NAME "column" VALUE v),
     v AS (SELECT * FROM l WHERE v IS NOT NULL AND v <> 'NaN'::DOUBLE),
     b AS (SELECT "column", min(v) AS lo, max(v) AS hi FROM v GROUP BY 1),
     x AS (SELECT v."column", lo, hi,
                  CASE WHEN hi = lo THEN 2 ELSE
                    (v.v > lo + 1 * ((hi - lo) / 5))::INT + (v.v > lo + 2 * ((hi - lo) / 5))::INT +
                    (v.v > lo + 3 * ((hi - lo) / 5))::INT + (v.v > lo + 4 * ((hi - lo) / 5))::INT END AS bin
           FROM v JOIN b USING ("column"))
SELECT "column", CAST(bin AS INTEGER) AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + bin * ((hi - lo) / 5) END AS lower,
       CASE WHEN hi = lo THEN hi ELSE lo + (bin + 1) * ((hi - lo) / 5) END AS upper,
       count(*) AS rows
FROM x GROUP BY "column", bin, lo, hi
"""

VALUE_COUNTS_SQL = """
WITH l AS (UNPIVOT (SELECT * EXCLUDE (id, date_recorded, amount_tsh, gps_height, longitude, latitude,
                    num_private, region_code, district_code, population, public_meeting, permit,
                    construction_year, received_at) FROM waterpoints)
           ON COLUMNS(*) INTO NAME "column" VALUE value),
     c AS (SELECT "column", value, count(*) AS count FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT "column", value, count,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value) AS INTEGER) AS rank
FROM c
"""
