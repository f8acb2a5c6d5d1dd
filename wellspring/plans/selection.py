"""Which few columns say most about a point's status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspring.operators.selection import LevelScores, LinearScores, floating_search
from wellspring.plans.trees import encoded_features
from wellspring.sources.survey import NUMERIC, TEXT_FEATURES, labelled_rows


def floating_forward_select(spark: SparkSession, table_dir: str, size: int = 10) -> DataFrame:
    """The ``size`` features that a linear classifier does best with, and the best smaller sets on the way there.

    One row for each feature of each set; ``score`` is the set's, and ``chosen`` marks the set of the full size.
    Text columns are encoded over all labelled rows before they are scored, which favours those with many levels.
    """
    rows, names = encoded_features(spark, table_dir)
    best = floating_search(names, LinearScores.fit(rows, names), size)
    return spark.createDataFrame([(n, feature, score, n == max(best)) for n, (own, score) in sorted(best.items()) for feature in sorted(own)],
                                 "size int, feature string, score double, chosen boolean")


def shortest_questionnaire(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every number of survey columns the best set found, and how often it predicts the status of a point.

    Tells how short a questionnaire may get before its answers stop telling working
    points from broken ones.
    """
    columns = sorted(TEXT_FEATURES + NUMERIC)
    best = floating_search(columns, LevelScores.fit(labelled_rows(spark, table_dir), columns), len(columns))
    return spark.createDataFrame([(n, ",".join(sorted(own)), accuracy) for n, (own, accuracy) in sorted(best.items())],
                                 "size int, columns string, accuracy double")
