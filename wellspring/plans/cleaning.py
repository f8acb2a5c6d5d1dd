"""Cleaning jobs over the survey tables: placeholders, recodes, clips, rare levels, imputers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.expressions import (EXPORT_MISSING_TOKENS, days_before as days_expr,
                                              null_if_in, numeric_placeholder_to_null,
                                              parse_date, prefix_key as prefix_expr,
                                              text_placeholder_to_null)
from wellspring.operators import clean
from wellspring.sources.survey import (STRING_COLUMNS, SURVEY_SCHEMA, read_table, status_code,
                                       status_rows, status_text, survey_rows)

CLIP_COLUMNS = ["days", "amount_tsh", "gps_height", "population"]
RARE_COLUMNS = ["funder", "installer", "wpt_name", "subvillage", "ward", "lga", "scheme_name",
                "scheme_management"]
MIN_LEVEL_COUNT = 25
CASCADE_KEYS = [["basin", "region", "region_code", "district_code"],
                ["basin", "region", "extraction_type_group", "waterpoint_type"],
                ["basin", "region"], ["basin"]]
CASCADE_COLUMNS = ["funder", "installer", "scheme_management", "scheme_name"]
TEXT_NO_DATE = [c for c in STRING_COLUMNS if c != "date_recorded"]


def _with_days(df: DataFrame) -> DataFrame:
    return df.select("id", days_expr(F.col("date_recorded")).cast("double").alias("days"),
                     *[F.col(c).cast("double").alias(c) for c in CLIP_COLUMNS[1:]])


def _clip(spark: SparkSession, table_dir: str, method: str) -> DataFrame:
    df = _with_days(survey_rows(spark, table_dir))
    return clean.apply_clip(df, clean.clip_bounds(df, CLIP_COLUMNS, method))


def clip_sigma(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clip to mean +- 3 sample standard deviations."""
    return _clip(spark, table_dir, "sigma")


def clip_iqr(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clip to the interquartile fences Q1 - 1.5 IQR .. Q3 + 1.5 IQR."""
    return _clip(spark, table_dir, "iqr")


def clip_upper(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cap at the 0.99 quantile."""
    return _clip(spark, table_dir, "upper")


def clip_lower(spark: SparkSession, table_dir: str) -> DataFrame:
    """Floor at the 0.01 quantile."""
    return _clip(spark, table_dir, "lower")


def clip_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clip between the 0.01 and 0.99 quantiles."""
    return _clip(spark, table_dir, "quantiles")


def group_rare_levels(spark: SparkSession, table_dir: str) -> DataFrame:
    """Levels held by fewer than 25 labelled-table rows become 'Rare', on both tables."""
    fit = survey_rows(spark, table_dir)
    kept = clean.fit_rare_levels(fit, RARE_COLUMNS, MIN_LEVEL_COUNT).cache()
    parts = []
    for name in ("waterpoints", "waterpoints_scoring"):
        rows = survey_rows(spark, table_dir, name).select(F.lit(name).alias("dataset"), "id", *RARE_COLUMNS)
        parts.append(clean.apply_rare_levels(rows, kept, RARE_COLUMNS))
    return parts[0].unionByName(parts[1])


def drop_single_level(spark: SparkSession, table_dir: str) -> DataFrame:
    """Text columns left with one level after rare grouping."""
    return clean.single_level_columns(survey_rows(spark, table_dir), TEXT_NO_DATE, MIN_LEVEL_COUNT)


def impute_group_mean(spark: SparkSession, table_dir: str) -> DataFrame:
    """Missing longitude / latitude filled with the region mean."""
    cols = ["longitude", "latitude"]
    df = survey_rows(spark, table_dir).select(
        "id", "region", *[numeric_placeholder_to_null(c).alias(c) for c in cols])
    means = clean.fit_group_means(df, "region", cols)
    return clean.apply_group_means(df, means, "region", cols).select("id", *cols)


def impute_mode(spark: SparkSession, table_dir: str) -> DataFrame:
    """Missing water-point names filled with the most frequent name."""
    df = survey_rows(spark, table_dir).select("id", text_placeholder_to_null("wpt_name").alias("wpt_name"))
    mode = clean.global_mode(df, "wpt_name")
    return df.select("id", F.coalesce(F.col("wpt_name"), F.lit(mode)).alias("wpt_name"))


def impute_from_column(spark: SparkSession, table_dir: str) -> DataFrame:
    """Missing subvillage filled from the row's ward."""
    df = survey_rows(spark, table_dir)
    sub = text_placeholder_to_null("subvillage", extra={})
    ward = text_placeholder_to_null("ward", extra={})
    return df.select("id", F.coalesce(sub, ward).alias("subvillage"))


def cascade_input(df: DataFrame) -> DataFrame:
    """Placeholders to null and key recodes, as the mode cascade reads them."""
    out = df.withColumns({c: text_placeholder_to_null(c) for c in STRING_COLUMNS if c in df.columns})
    return clean.recode_values(out, {"region_code": {40: 60}, "waterpoint_type": {"dam": "other"}})


def impute_mode_cascade(spark: SparkSession, table_dir: str) -> DataFrame:
    """Organisation and scheme fields filled from group modes under four key sets in turn."""
    df = cascade_input(survey_rows(spark, table_dir))
    tables = clean.fit_mode_tables(df, CASCADE_KEYS, CASCADE_COLUMNS)
    return clean.apply_mode_cascade(df, tables, CASCADE_KEYS, CASCADE_COLUMNS).select("id", *CASCADE_COLUMNS)


def recode_values(spark: SparkSession, table_dir: str) -> DataFrame:
    """Synonym levels merged in payment, water quality, waterpoint type and region code."""
    df = clean.recode_values(survey_rows(spark, table_dir))
    return df.select("id", "payment", "water_quality", "waterpoint_type", "region_code")


def numeric_sentinel_to_null(spark: SparkSession, table_dir: str) -> DataFrame:
    """Zero placeholders of location, altitude, population and year to null."""
    cols = ["longitude", "latitude", "gps_height", "population", "construction_year"]
    df = survey_rows(spark, table_dir)
    return df.select("id", *[numeric_placeholder_to_null(c).alias(c) for c in cols])


def text_sentinel_to_null(spark: SparkSession, table_dir: str) -> DataFrame:
    """Unknown tokens and per-column placeholder codes to null in text columns."""
    df = survey_rows(spark, table_dir)
    return df.select("id", *[text_placeholder_to_null(c).alias(c) for c in TEXT_NO_DATE])


def days_before(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whole days from the survey date to 2022-12-31."""
    return survey_rows(spark, table_dir).select("id", days_expr(F.col("date_recorded")).alias("days"))


def binary_to_flag(spark: SparkSession, table_dir: str) -> DataFrame:
    """Two-valued columns as 0/1 flags, the lower value 0."""
    df = survey_rows(spark, table_dir)
    cols = [c for c in df.columns if c != "id"]
    pairs = clean.two_valued_columns(df, cols)
    if not pairs:
        return spark.createDataFrame([], "id long, column string, flag double")
    wide = df.select("id", *[clean.flag_expr(c, hi).alias(c) for c, (_, hi) in pairs.items()])
    return wide.unpivot(["id"], list(pairs), "column", "flag")


def prefix_key(spark: SparkSession, table_dir: str) -> DataFrame:
    """Short lower-case prefix keys of organisation, point and scheme names."""
    cols = ["funder", "installer", "wpt_name", "scheme_name"]
    return survey_rows(spark, table_dir).select("id", *[prefix_expr(F.col(c)).alias(c) for c in cols])


def label_codec(spark: SparkSession, table_dir: str) -> DataFrame:
    """Status text to class code and back."""
    st = status_rows(spark, table_dir)
    return st.select("id", "status_group", "target", status_text(F.col("target")).alias("decoded"))


# --- ingestion -----------------------------------------------------------------------------

def validate_survey(df: DataFrame) -> DataFrame:
    """Export tokens to null in text columns, then a ``reason`` for rows that fail validation."""
    text = {c: null_if_in(F.col(c), EXPORT_MISSING_TOKENS) for c in STRING_COLUMNS}
    out = df.withColumns(text)
    bad_date = F.col("date_recorded").isNotNull() & parse_date(F.col("date_recorded")).isNull()
    bad_lon = (F.col("longitude") < -180) | (F.col("longitude") > 180)
    bad_lat = (F.col("latitude") < -90) | (F.col("latitude") > 90)
    reason = (F.when(bad_date, F.lit("invalid date_recorded"))
              .when(F.coalesce(bad_lon, F.lit(False)), F.lit("longitude out of range"))
              .when(F.coalesce(bad_lat, F.lit(False)), F.lit("latitude out of range")))
    return out.withColumn("reason", reason)


def ingest(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame, dict]:
    """Validated labelled table, its quarantine and load counts.

    With ``out_dir`` both tables are written as Parquet there.
    """
    raw = read_table(spark, table_dir, "waterpoints")
    survey = raw.dropDuplicates(["id"])
    labels = read_table(spark, table_dir, "waterpoint_status").dropDuplicates(["id"])
    checked = validate_survey(survey)
    joined = checked.join(labels.select("id", "status_group"), "id", "left") \
        .withColumn("target", status_code(F.col("status_group")))
    cols = SURVEY_SCHEMA.fieldNames() + ["status_group", "target"]
    valid = joined.where(F.col("reason").isNull()).select(*cols)
    quarantine = joined.where(F.col("reason").isNotNull()).select(*cols, "reason")
    counts = None
    if out_dir:
        valid.write.mode("overwrite").parquet(os.path.join(out_dir, "labelled"))
        quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
        raw_n, survey_n = raw.count(), survey.count()
        label_ids = labels.select("id")
        counts = {
            "collapsed_copies": raw_n - survey_n,
            "unlabelled_ids": survey.join(label_ids, "id", "left_anti").count(),
            "orphan_labels": label_ids.join(survey.select("id"), "id", "left_anti").count(),
        }
    return valid, quarantine, counts


def ingest_survey(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validated, de-duplicated labelled survey rows with status code (quarantine excluded)."""
    valid, _, _ = ingest(spark, table_dir)
    return valid


_DISTINCT = "d AS (SELECT DISTINCT * FROM waterpoints)"

DAYS_BEFORE_SQL = f"""
WITH {_DISTINCT}
SELECT id, CAST(date_diff('day', try_strptime(date_recorded, '%Y-%m-%d')::DATE, DATE '2022-12-31') AS INTEGER) AS days
FROM d
"""

RECODE_VALUES_SQL = f"""
WITH {_DISTINCT}
SELECT id,
  CASE payment WHEN 'pay annually' THEN 'annually' WHEN 'pay per bucket' THEN 'per bucket'
               WHEN 'pay when scheme fails' THEN 'on failure' WHEN 'pay monthly' THEN 'monthly'
               ELSE payment END AS payment,
  CASE water_quality WHEN 'soft' THEN 'good' WHEN 'fluoride abandoned' THEN 'fluoride' ELSE water_quality END
    AS water_quality,
  CASE waterpoint_type WHEN 'dam' THEN 'other' ELSE waterpoint_type END AS waterpoint_type,
  CASE region_code WHEN 40 THEN 60 ELSE region_code END AS region_code
FROM d
"""

PREFIX_KEY_SQL = f"""
WITH {_DISTINCT}
SELECT id,
  '_' || lower(substr(replace(replace(replace(funder, '_', ''), ' ', ''), '/', ''), 1, 3)) || '_' AS funder,
  '_' || lower(substr(replace(replace(replace(installer, '_', ''), ' ', ''), '/', ''), 1, 3)) || '_' AS installer,
  '_' || lower(substr(replace(replace(replace(wpt_name, '_', ''), ' ', ''), '/', ''), 1, 3)) || '_' AS wpt_name,
  '_' || lower(substr(replace(replace(replace(scheme_name, '_', ''), ' ', ''), '/', ''), 1, 3)) || '_' AS scheme_name
FROM d
"""

IMPUTE_GROUP_MEAN_SQL = f"""
WITH {_DISTINCT},
m AS (SELECT id, region, CASE WHEN longitude = 0 THEN NULL ELSE longitude END AS longitude,
             CASE WHEN latitude = 0 OR latitude = -2e-08 THEN NULL ELSE latitude END AS latitude FROM d),
g AS (SELECT region, avg(longitude) AS mlon, avg(latitude) AS mlat FROM m GROUP BY region)
SELECT id, coalesce(longitude, mlon) AS longitude, coalesce(latitude, mlat) AS latitude
FROM m JOIN g USING (region)
"""

IMPUTE_MODE_SQL = f"""
WITH {_DISTINCT},
m AS (SELECT id, CASE WHEN wpt_name IN ('Unknown', 'unknown', '24', '21') THEN NULL ELSE wpt_name END AS w FROM d),
c AS (SELECT w, count(*) AS n FROM m WHERE w IS NOT NULL GROUP BY w ORDER BY n DESC, w LIMIT 1)
SELECT id, coalesce(m.w, (SELECT w FROM c)) AS wpt_name FROM m
"""
