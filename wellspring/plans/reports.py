"""Reports for the people who keep water points running: where to look first, and whose points fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.expressions import melt
from wellspring.functions.ranks import rank_within
from wellspring.functions.stats import lookup_join, top_level
from wellspring.operators import association
from wellspring.sources.survey import TEXT_FEATURES, labelled_rows, survey_rows

#: Organisation names that stand for a missing one.
NO_ORGANISATION = ["", "na", "null", "none", "unknown", "0"]


def inspection_priority(spark: SparkSession, table_dir: str) -> DataFrame:
    """Points without a status, ranked within their region and lga by evidence of failure.

    The evidence of a level is its weight among failed against working points; a
    point's score is the sum over its columns, and its reason the column that says most.
    """
    counts = association.text_class_counts(labelled_rows(spark, table_dir), TEXT_FEATURES)
    evidence = association.woe_from_counts(counts, "n_0", "n_2").select("column", "level", "woe")
    points = survey_rows(spark, table_dir, "waterpoints_scoring").select("id", *TEXT_FEATURES)
    each = lookup_join(melt(points, ["id"], TEXT_FEATURES, "string", "column", "level").where("level is not null"), evidence, ["column", "level"])
    speaks = F.min(F.when(F.col("woe") > 0, F.struct(-F.col("woe"), "column", "level")))
    scores = each.groupBy("id").agg(F.round(F.sum(F.coalesce("woe", F.lit(0.0))), 9).alias("score"), speaks.alias("why"))
    scored = points.select("id", "region", "lga").join(scores, "id", "left") \
                   .select("id", "region", "lga", F.coalesce("score", F.lit(0.0)).alias("score"),
                           F.col("why.column").alias("reason"), F.col("why.level").alias("reason_level"))
    return rank_within(scored, ["region", "lga"], [F.desc("score"), F.col("id")], "priority") \
        .select("id", "region", "lga", "score", "priority", "reason", "reason_level")


def organisation_scorecard(spark: SparkSession, table_dir: str) -> DataFrame:
    """How often the points of each funder and installer fail, with spelling variants of a name taken together.

    Case and white space make no difference between names; accents and punctuation do.
    """
    names = melt(labelled_rows(spark, table_dir), ["target"], ["funder", "installer"], "string", "role", "spelling").where("spelling is not null")
    organisation = F.lower(F.regexp_replace(F.regexp_replace("spelling", r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))
    named = names.withColumn("organisation", organisation) \
                 .where(~F.col("organisation").isin(NO_ORGANISATION) & ~((F.col("role") == "installer") & (F.col("organisation") == "-")))
    kinds = {"functional": 2, "needs_repair": 1, "non_functional": 0}
    spelt = named.groupBy("role", "organisation", "spelling") \
                 .agg(F.count("*").alias("points"), *[F.count_if(F.col("target") == code).alias(kind) for kind, code in kinds.items()])
    card = spelt.groupBy("role", "organisation").agg(top_level(F.col("spelling"), F.col("points"))["value"].alias("name"), F.count("*").alias("spellings"),
                                                     *[F.sum(c).alias(c) for c in ("points", *kinds)])
    return card.withColumn("failing_share", F.col("non_functional") / F.col("points"))
