"""Split and fold assignment jobs over labelled survey rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.operators import oversample, sampling
from wellspring.session import write_scratch
from wellspring.sources.survey import NUMERIC, labelled_rows

SEED = 23


def stratified_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """20% test within each class, from seed 23."""
    df = labelled_rows(spark, table_dir).select("id", "target")
    return sampling.stratified_split(df, "target", 0.2, SEED).select("id", "target", "split")


def stratified_kfold(spark: SparkSession, table_dir: str) -> DataFrame:
    """Five folds keeping class shares, from seed 23."""
    df = labelled_rows(spark, table_dir).select("id", "target")
    return sampling.stratified_kfold(df, "target", 5, SEED).select("id", "target", "fold")


def repeated_kfold(spark: SparkSession, table_dir: str) -> DataFrame:
    """Five shuffled unstratified folds, one repeat, from seed 23."""
    df = labelled_rows(spark, table_dir).select("id")
    return sampling.repeated_kfold(df, 5, 1, SEED).select("id", F.col("repeat"), "fold")


def smote(spark: SparkSession, table_dir: str) -> DataFrame:
    """Repair class grown to the size of the non-functional class with SMOTE rows."""
    df = write_scratch(labelled_rows(spark, table_dir).select("id", "target", *NUMERIC).dropna(subset=NUMERIC), "measured")
    n0 = df.where(F.col("target") == 0).count()
    out = oversample.smote(df, NUMERIC, "target", 1, n0, 5, SEED)
    return out.select("id", "synthetic", F.col("target").cast("int"), *NUMERIC)
