"""Boosted trees with a leaf limit and leaf penalties, one class against the rest.

A chain of hundreds of small trees is bound by job starts when every tree level
is a distributed job. Here each class is fitted in one task instead, on at most
``max_rows`` labelled rows chosen by the hash of their id; classes and the fits of
a tuning run go side by side. Scoring covers every row and is spread as usual.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 64
_TREES = "class int, round int, feature array<int>, threshold array<double>, gain array<double>, leaf array<double>"


def _shrink(gradient: np.ndarray, l1: float) -> np.ndarray:
    return np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0.0)


def _descend(x: np.ndarray, feature: np.ndarray, threshold: np.ndarray, depth: int) -> np.ndarray:
    """The leaf of every row in a complete tree whose inner nodes are stored level by level."""
    node, rows = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
    for _ in range(depth):
        node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
    return node - (2 ** depth - 1)


@dataclass(frozen=True)
class BoostedTrees:
    """Settings of a fit; ``depth`` bounds the leaves of a tree by 2 to its power."""

    rounds: int = 300
    depth: int = 7
    rate: float = 0.1
    l1: float = 0.0
    l2: float = 0.0
    min_rows: int = 20
    max_rows: int = 100_000

    def _grow(self, codes, edges, gradient, hessian):
        """One tree over binned features: the best split of every node, a level at a time."""
        n, width = codes.shape
        feature = np.zeros(2 ** self.depth - 1, dtype=np.int32)
        threshold, gain = np.full(len(feature), np.inf), np.zeros(len(feature))
        node, rows = np.zeros(n, dtype=np.int64), np.arange(n)
        offsets = np.arange(width) * BINS
        for level in range(self.depth):
            nodes = 2 ** level
            cell = (node[:, None] * (width * BINS) + offsets + codes).ravel()
            left = [np.bincount(cell, w, nodes * width * BINS).reshape(nodes, width, BINS).cumsum(axis=2)
                    for w in (np.repeat(gradient, width), np.repeat(hessian, width), None)]
            whole = [part[:, :, -1:] for part in left]

            def worth(g, h):
                return _shrink(g, self.l1) ** 2 / (h + self.l2 + 1e-9)

            right = [w - part for w, part in zip(whole, left)]
            better = worth(*left[:2]) + worth(*right[:2]) - worth(*whole[:2])
            better[(left[2] < self.min_rows) | (right[2] < self.min_rows)] = 0.0
            best = better.reshape(nodes, -1).argmax(axis=1)
            most = better.reshape(nodes, -1)[np.arange(nodes), best]
            split = most > 1e-9
            at = nodes - 1 + np.arange(nodes)
            feature[at], cut = np.where(split, best // BINS, 0), np.where(split, best % BINS, BINS)
            threshold[at] = np.where(split, edges[feature[at], np.minimum(cut, BINS - 1)], np.inf)
            gain[at] = np.where(split, most, 0.0)
            node = 2 * node + (codes[rows, feature[at][node]] > cut[node])
        leaves = 2 ** self.depth
        total, weight = np.bincount(node, gradient, leaves), np.bincount(node, hessian, leaves)
        leaf = -self.rate * _shrink(total, self.l1) / (weight + self.l2 + 1e-9)
        return feature, threshold, gain, leaf, node

    def _fit_class(self, rows: pd.DataFrame) -> pd.DataFrame:
        x = np.nan_to_num(np.stack(rows["x"].to_numpy()), nan=-np.inf, posinf=np.inf, neginf=-np.inf)
        positive = (rows["label"] == rows["class"]).to_numpy(dtype=float)
        edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:], axis=0, method="lower").T
        codes = np.stack([np.searchsorted(e[:-1], column) for e, column in zip(edges, x.T)], axis=1)
        share = np.clip(positive.mean(), 1e-6, 1 - 1e-6)
        score = np.full(len(x), np.log(share / (1 - share)))
        start = np.full(2 ** self.depth, score[0])
        idle = np.zeros(2 ** self.depth - 1)
        trees = [(idle.astype(int), idle + np.inf, idle, start)]
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            *tree, node = self._grow(codes, edges, p - positive, p * (1 - p))
            score += tree[3][node]
            trees.append(tuple(tree))
        kind = int(rows["class"].iloc[0])
        return pd.DataFrame([(kind, i, *map(list, tree)) for i, tree in enumerate(trees)],
                            columns=["class", "round", "feature", "threshold", "gain", "leaf"])

    def _few(self, data: DataFrame) -> DataFrame:
        """Rows with the least hashes: ``max_rows`` of them and few more, so that the task that sorts them reads no more of a larger table."""
        share = 1.1 * self.max_rows / max(data.count(), 1)
        if share >= 1:
            return data
        few = data.where(F.xxhash64("id") < F.lit(int(share * 2 ** 64) - 2 ** 63))
        return few if few.count() >= self.max_rows else data

    def fit(self, data: DataFrame) -> "BoostedModel":
        """Fit on ``data(id, features, label)``; only classes among the chosen rows can be predicted."""
        chosen = self._few(data).select("id", "label", vector_to_array("features").alias("x")) \
                     .orderBy(F.xxhash64("id"), "id").limit(self.max_rows)
        each = chosen.withColumn("class", F.explode(F.lit([0, 1, 2]))).repartition(16, "class")
        trees = each.groupBy("class").applyInPandas(lambda rows: self._fit_class(rows), _TREES).toPandas()
        return BoostedModel(trees.sort_values(["class", "round"], ignore_index=True), len(data.first()["features"]))


@dataclass
class BoostedModel:
    """Fitted trees, one row each; their number depends on the settings alone."""

    trees: pd.DataFrame
    width: int

    @property
    def featureImportances(self) -> DenseVector:
        """Sum of what each feature's splits gained."""
        gains = np.zeros(self.width)
        np.add.at(gains, np.concatenate(self.trees["feature"].to_list()).astype(int),
                  np.concatenate(self.trees["gain"].to_list()))
        return DenseVector(gains)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, the class with the highest score; ties go to the lower class."""
        kinds = self.trees["class"].to_numpy()
        feature, threshold, leaf = (np.stack(self.trees[c].to_numpy()) for c in ("feature", "threshold", "leaf"))
        depth = int(np.log2(leaf.shape[1]))

        @F.pandas_udf("double")
        def predict(features: pd.Series) -> pd.Series:
            x = np.nan_to_num(np.stack(features.to_numpy()), nan=-np.inf, posinf=np.inf, neginf=-np.inf)
            scores = np.full((len(x), 3), -np.inf)
            scores[:, np.unique(kinds)] = 0.0
            for kind, f, t, values in zip(kinds, feature, threshold, leaf):
                scores[:, kind] += values[_descend(x, f, t, depth)]
            return pd.Series(scores.argmax(axis=1).astype(float))

        return df.withColumn("prediction", predict(vector_to_array("features")))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees as a Parquet table, replacing an earlier copy."""
        spark.createDataFrame(self.trees.assign(width=self.width), _TREES + ", width int") \
             .coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "BoostedModel":
        trees = spark.read.parquet(path).toPandas().sort_values(["class", "round"], ignore_index=True)
        return BoostedModel(trees.drop(columns="width"), int(trees["width"].iloc[0]))
