"""Declared schemas and readers for the water-point survey tables.

Every table is read with an explicit ``StructType`` (no inference), so a
column that changes type upstream fails at read time instead of silently
changing the meaning of a job. Exact re-sent copies are collapsed by id:
the tables promise that rows sharing an id are copies, so deduplicating on
the id alone is exact and shuffles one long column instead of all 41.
Labelled rows are the survey rows joined to their status on the same key,
which lets Spark reuse the id partitioning for the join.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SURVEY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("amount_tsh", T.DoubleType()),
    T.StructField("date_recorded", T.StringType()),
    T.StructField("funder", T.StringType()),
    T.StructField("gps_height", T.IntegerType()),
    T.StructField("installer", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("wpt_name", T.StringType()),
    T.StructField("num_private", T.IntegerType()),
    T.StructField("basin", T.StringType()),
    T.StructField("subvillage", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("region_code", T.IntegerType()),
    T.StructField("district_code", T.IntegerType()),
    T.StructField("lga", T.StringType()),
    T.StructField("ward", T.StringType()),
    T.StructField("population", T.IntegerType()),
    T.StructField("public_meeting", T.BooleanType()),
    T.StructField("recorded_by", T.StringType()),
    T.StructField("scheme_management", T.StringType()),
    T.StructField("scheme_name", T.StringType()),
    T.StructField("permit", T.BooleanType()),
    T.StructField("construction_year", T.IntegerType()),
    T.StructField("extraction_type", T.StringType()),
    T.StructField("extraction_type_group", T.StringType()),
    T.StructField("extraction_type_class", T.StringType()),
    T.StructField("management", T.StringType()),
    T.StructField("management_group", T.StringType()),
    T.StructField("payment", T.StringType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("water_quality", T.StringType()),
    T.StructField("quality_group", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("quantity_group", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("source_type", T.StringType()),
    T.StructField("source_class", T.StringType()),
    T.StructField("waterpoint_type", T.StringType()),
    T.StructField("waterpoint_type_group", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

STATUS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("status_group", T.StringType()),
])

TUNING_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("search_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("mean_test_score", T.DoubleType()),
    T.StructField("std_test_score", T.DoubleType()),
    T.StructField("fit_seconds", T.DoubleType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

MERGES_SCHEMA = T.StructType([
    T.StructField("node", T.LongType()),
    T.StructField("left_child", T.LongType()),
    T.StructField("right_child", T.LongType()),
    T.StructField("distance", T.DoubleType()),
])

SCHEMAS = {
    "waterpoints": SURVEY_SCHEMA,
    "waterpoints_scoring": SURVEY_SCHEMA,
    "waterpoint_status": STATUS_SCHEMA,
    "tuning_runs": TUNING_SCHEMA,
    "cluster_merges": MERGES_SCHEMA,
}

# Status texts and their class codes, in code order.
STATUS_CODES = {"non functional": 0, "functional needs repair": 1, "functional": 2}
CLASSES = [0, 1, 2]

# Numeric measurement columns (zeros in some of them are placeholders).
NUMERIC = ["amount_tsh", "gps_height", "longitude", "latitude", "num_private",
           "population", "construction_year"]

# Text columns the association statistics and target encoders work on.
TEXT_FEATURES = ["basin", "region", "lga", "funder", "installer", "scheme_management",
                 "quantity", "payment", "water_quality", "waterpoint_type",
                 "extraction_type_group", "management", "source"]

# Text columns with placeholder codes in addition to the global unknown tokens.
STRING_COLUMNS = [f.name for f in SURVEY_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
NUMERIC_TYPED = [f.name for f in SURVEY_SCHEMA.fields
                 if isinstance(f.dataType, (T.LongType, T.IntegerType, T.DoubleType))]
FEATURE_COLUMNS = [c for c in SURVEY_SCHEMA.fieldNames() if c not in ("id", "received_at")]


def table_path(table_dir: str, name: str) -> str:
    return os.path.join(table_dir, f"{name}.parquet")


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(table_dir, name))


def distinct_by_id(df: DataFrame) -> DataFrame:
    """Collapse re-sent copies (rows that share an id are copies)."""
    return df.dropDuplicates(["id"])


def survey_rows(spark: SparkSession, table_dir: str, name: str = "waterpoints") -> DataFrame:
    """Distinct rows of a survey table."""
    return distinct_by_id(read_table(spark, table_dir, name))


def status_code(col: Column) -> Column:
    """Status text to class code; any other text gives null."""
    expr = F.lit(None).cast("int")
    for text, code in STATUS_CODES.items():
        expr = F.when(col == F.lit(text), F.lit(code)).otherwise(expr)
    return expr


def status_text(col: Column) -> Column:
    """Class code back to status text."""
    expr = F.lit(None).cast("string")
    for text, code in STATUS_CODES.items():
        expr = F.when(col == F.lit(code), F.lit(text)).otherwise(expr)
    return expr


def status_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct label rows with their class code."""
    st = distinct_by_id(read_table(spark, table_dir, "waterpoint_status"))
    return st.withColumn("target", status_code(F.col("status_group")))


def attach_labels(survey: DataFrame, status: DataFrame) -> DataFrame:
    """Inner equi-join of distinct survey rows with distinct labels on ``id``."""
    return survey.join(status.select("id", "status_group", "target"), "id", "inner")


def labelled_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct survey rows that have a status, with ``status_group`` and ``target``."""
    return attach_labels(survey_rows(spark, table_dir), status_rows(spark, table_dir))
