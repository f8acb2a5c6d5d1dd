"""Features made by small classification trees: pairs and triples of columns, and single columns cut into bins."""

from __future__ import annotations

import os
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.operators import encoders
from wellspring.operators.grid_trees import GridTree, PairOutput, fit_trees, pair_outputs, tree_values, triple_outputs
from wellspring.session import scratch_path, write_scratch
from wellspring.sources.survey import NUMERIC, TEXT_FEATURES, labelled_rows

DISCRETISED = ["amount_tsh", "gps_height", "population", "construction_year"]
BIN_CANDIDATES = [(depth, least) for depth in (1, 2, 3) for least in (10, 20, 50)]


def encoded_features(spark: SparkSession, table_dir: str) -> tuple[DataFrame, list[str]]:
    """Labelled rows with the numeric columns and the mean-target encodings, gaps filled with the feature's mean."""
    labelled = labelled_rows(spark, table_dir)
    model = encoders.fit_mean_target(labelled, TEXT_FEATURES)
    names = NUMERIC + [f"{c}_mean_target" for c in TEXT_FEATURES]
    wide = write_scratch(model.transform_wide(labelled.select("id", "target", *NUMERIC, *TEXT_FEATURES))
                         .select("id", "target", *[F.col(n).cast("double").alias(n) for n in names]), "encoded")
    means = wide.agg(*[F.avg(n).alias(n) for n in names]).first()
    return wide.fillna({n: means[n] for n in names if means[n] is not None}), sorted(names)


def kept_values(rows: DataFrame, found: list[PairOutput]) -> DataFrame:
    """(id, feature, value) of those outputs that say more about the class than what they are made of."""
    kept = [f for f in found if f.kept]
    values = tree_values([(f.tree, f.values) for f in kept]) if kept else F.array().cast("array<double>")
    labels = F.lit([f.name for f in kept]) if kept else F.array().cast("array<string>")
    return rows.select("id", F.map_from_arrays(labels, values).alias("features")).select("id", F.explode("features").alias("feature", "value"))


def tree_pair_features_fixed(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """How strongly the outputs of each feature pair's tree relate to status, against the pair's own features.

    Writes the kept outputs' values for every labelled id as Parquet, to ``out_dir`` or a new scratch folder.
    """
    rows, names = encoded_features(spark, table_dir)
    found = pair_outputs(rows, names)
    kept_values(rows, found).write.parquet(os.path.join(out_dir or scratch_path(spark, f"pair-features-{uuid.uuid4().hex}"), "kept"))
    return spark.createDataFrame([(f.name, *f.tree.features, f.output, f.tree.depth, f.v, f.parent_v, f.kept) for f in found],
                                 "feature string, parent_a string, parent_b string, output string, depth int, v double, "
                                 "parent_v double, kept boolean")


def tree_pair_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The kept outputs of pair trees for every labelled id, as (id, feature, value)."""
    folder = scratch_path(spark, f"pair-features-{uuid.uuid4().hex}")
    tree_pair_features_fixed(spark, table_dir, folder)
    return spark.read.schema("id long, feature string, value double").parquet(os.path.join(folder, "kept"))


def tree_triple_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The kept outputs of trees on three columns for every labelled id, as (id, feature, value).

    An output is kept if it says more about the status than each of its columns and each tree on two of them.
    """
    rows, names = encoded_features(spark, table_dir)
    return kept_values(rows, triple_outputs(rows, names, pair_outputs(rows, names)))


def leaf_shares(tree: GridTree, target: int = 1) -> np.ndarray:
    """Each leaf's share of a class, where leaves from the first to the last with one share count as a single leaf."""
    order, counts = np.argsort(tree.boxes[:, 0]), tree.counts
    groups = [[i] for i in order]
    while True:
        total = [counts[g].sum(axis=0) for g in groups]
        shares = [t[target] / t.sum() for t in total]
        again = next(((i, j) for i in range(len(groups)) for j in range(len(groups) - 1, i, -1) if shares[i] == shares[j]), None)
        if again is None:
            break
        groups[again[0]:again[1] + 1] = [sum(groups[again[0]:again[1] + 1], [])]
    values = np.empty(len(counts))
    for group, share in zip(groups, shares):
        values[group] = share
    return values


def tree_discretise(spark: SparkSession, table_dir: str) -> DataFrame:
    """Numeric columns replaced by the share of points in need of repair in the leaf of a small tuned tree.

    Each share stands for one interval of values. Columns with at most two distinct values are not binned and stay null.
    """
    rows = write_scratch(labelled_rows(spark, table_dir).select("id", "target", *DISCRETISED), "labelled")
    distinct = rows.agg(*[F.approx_count_distinct(c).alias(c) for c in DISCRETISED]).first()
    trees = fit_trees(rows, [(c,) for c in DISCRETISED if distinct[c] > 2], BIN_CANDIDATES, bins=1000)
    found = rows.withColumn("found", tree_values([(t, leaf_shares(t)) for t in trees])) if trees else rows
    at = {t.features[0]: i for i, t in enumerate(trees)}
    return found.select("id", *[(F.get("found", F.lit(at[c])) if c in at else F.lit(None).cast("double")).alias(f"{c}_binned")
                                for c in DISCRETISED])
