"""Rare levels where the kept ones are too many for literals."""

from pyspark.sql import functions as F

from wellspring.functions.stats import SMALL_LOOKUP_ROWS
from wellspring.operators.clean import apply_rare_levels


def test_only_columns_with_many_levels_are_joined(spark):
    many = spark.range(SMALL_LOOKUP_ROWS + 1).select(F.lit("many").alias("column"), F.col("id").cast("string").alias("level"))
    kept = many.unionByName(spark.createDataFrame([("few", "x"), ("other", "y")], "column string, level string"))
    rows = spark.createDataFrame([("x", "7", "z", "u"), ("q", "-1", "y", "v"), (None, None, None, None)],
                                 "few string, many string, other string, none string")
    found = apply_rare_levels(rows, kept, ["few", "many", "other", "none"])
    assert found.columns == rows.columns
    assert {tuple(r) for r in found.collect()} == {("x", "7", "Rare", "Rare"), ("Rare", "Rare", "y", "Rare"), (None,) * 4}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
