"""Floating forward selection of columns, and two scores for it that one pass prepares.

The search asks for the scores of many sets at once. ``LinearScores`` answers from
sums of products per fold, without rereading rows; ``LevelScores`` needs one pass
over prepared rows for each request, whatever the number of sets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.functions.expressions import melt
from wellspring.functions.ranks import rank_within
from wellspring.functions.stats import lookup_join
from wellspring.operators.association import binned_long, numeric_columns
from wellspring.operators.sampling import stratified_kfold
from wellspring.session import write_scratch

CLASSES = 3
Sets = list[frozenset[str]]


def floating_search(columns: list[str], score: Callable[[Sets], list[float]], most: int) -> dict[int, tuple[frozenset[str], float]]:
    """The best set found of each size up to ``most``, with its score.

    Adds the column that scores best. Then, while leaving out an earlier one beats the
    best set of that smaller size, leaves out the best such. Among equals the
    alphabetically first column is taken.
    """
    best: dict[int, tuple[frozenset[str], float]] = {}
    current: frozenset[str] = frozenset()

    def first_best(sets: Sets) -> tuple[frozenset[str], float]:
        scores = score(sets)
        at = max(range(len(sets)), key=lambda i: scores[i])
        return sets[at], scores[at]

    def keep(found: tuple[frozenset[str], float]) -> frozenset[str]:
        size = len(found[0])
        if size not in best or found[1] > best[size][1]:
            best[size] = found
        return found[0]

    while len(current) < min(most, len(columns)):
        before = current
        current = keep(first_best([current | {c} for c in sorted(set(columns) - current)]))
        added = current - before
        while len(current) > 2:
            smaller = first_best([current - {c} for c in sorted(current - added)])
            if smaller[1] <= best[len(current) - 1][1]:
                break
            current = keep(smaller)
    return best


@dataclass(frozen=True)
class LinearScores:
    """Scores of a linear classifier, fitted by least squares to the class indicators of standardised columns.

    ``products[fold]`` holds the sums of products of the intercept, the columns and the
    indicators. A score is the share of the held-out indicators' variation that the
    other folds' classifier explains, as a mean over folds.
    """

    columns: list[str]
    products: np.ndarray
    penalty: float = 1e-6

    @staticmethod
    def fit(rows: DataFrame, columns: list[str], folds: int = 5, seed: int = 23) -> "LinearScores":
        """Sum up ``rows(id, target, columns...)`` once; missing values take the column's mean."""
        values = [F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")) for c in columns]
        moments = rows.agg(*[F.avg(v) for v in values], *[F.stddev_pop(v) for v in values]).first()
        scaled = [F.coalesce((v - F.lit(mean)) / F.lit(spread), F.lit(0.0)) if spread else F.lit(0.0)
                  for v, mean, spread in zip(values, moments[:len(columns)], moments[len(columns):])]
        width = 1 + len(columns) + CLASSES

        def add_up(batches):
            total = np.zeros((folds, width, width))
            for batch in batches:
                if len(batch):
                    x = np.column_stack([np.ones(len(batch)), np.stack(batch["x"].to_numpy()), np.eye(CLASSES)[batch["target"]]])
                    for fold in range(folds):
                        own = x[batch["fold"].to_numpy() == fold]
                        total[fold] += own.T @ own
            yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

        dealt = stratified_kfold(rows.select("id", F.col("target").cast("int").alias("target"), F.array(*scaled).alias("x")), "target", folds, seed)
        sums = dealt.select("target", "fold", "x").mapInPandas(add_up, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
        products = np.zeros(folds * width * width)
        for r in sums.collect():
            products[r["cell"]] = r["value"]
        return LinearScores(columns, products.reshape(folds, width, width))

    def __call__(self, sets: Sets) -> list[float]:
        whole, y = self.products.sum(axis=0), np.arange(1 + len(self.columns), self.products.shape[1])
        scores = []
        for own in sets:
            x, explained = np.array([0, *[i + 1 for i, c in enumerate(self.columns) if c in own]]), []
            for fold in self.products:
                rest = whole - fold
                if not fold[0, 0] or not rest[0, 0]:
                    continue
                weights = np.linalg.solve(rest[np.ix_(x, x)] + self.penalty * rest[0, 0] * np.eye(len(x)), rest[np.ix_(x, y)])
                error = fold[y, y].sum() - 2 * (weights * fold[np.ix_(x, y)]).sum() + (weights * (fold[np.ix_(x, x)] @ weights)).sum()
                spread = fold[y, y].sum() - (fold[0, y] ** 2).sum() / fold[0, 0]
                explained.append(1 - error / spread if spread > 0 else 0.0)
            scores.append(round(float(np.mean(explained)), 12) if explained else 0.0)
        return scores


@dataclass(frozen=True)
class LevelScores:
    """Accuracy of a naive Bayes classifier on levels, each row predicted from the folds that it is not in.

    ``evidence(target, fold, x)`` holds each row's logarithms of how likely its level of
    each column is in each class, and ``priors[fold]`` those of the class shares.
    """

    columns: list[str]
    evidence: DataFrame
    priors: np.ndarray
    rows: int

    @staticmethod
    def fit(rows: DataFrame, columns: list[str], folds: int = 5) -> "LevelScores":
        """Count the levels of ``rows(id, target, columns...)`` by class and fold.

        Numbers count as five bins of equal width. A row's fold is its place by id within
        its class, modulo ``folds``. Counts start at one; missing values say nothing.
        """
        dealt = rank_within(rows.select("id", "target", *columns), ["target"], ["id"], "place") \
            .withColumn("fold", F.col("place") % folds)
        ids, numbers = ["id", "target", "fold"], numeric_columns(rows, columns)
        texts = [c for c in columns if c not in numbers]
        parts = ([melt(dealt, ids, texts, "string", "column", "level")] if texts else []) + \
            ([binned_long(dealt, ids, numbers).select(*ids, "column", F.col("bin").cast("string").alias("level"))] if numbers else [])
        long = write_scratch(parts[0].unionByName(parts[-1]) if len(parts) > 1 else parts[0], "levels")

        classes = range(CLASSES)
        held = long.where(F.col("level").isNotNull()).groupBy("column", "level", "fold") \
                   .agg(*[F.count_if(F.col("target") == c).alias(f"n{c}") for c in classes])
        level, column = Window.partitionBy("column", "level"), Window.partitionBy("column")
        others = held.select("column", "level", "fold", *[(F.sum(f"n{c}").over(level) - F.col(f"n{c}")).alias(f"n{c}") for c in classes])
        known = held.groupBy("column", "fold").agg(*[F.sum(f"n{c}").alias(f"n{c}") for c in classes])
        known = known.select("column", "fold", *[(F.sum(f"n{c}").over(column) - F.col(f"n{c}")).alias(f"all{c}") for c in classes])
        levels = held.groupBy("column").agg(F.count_distinct("level").alias("levels"))
        likely = others.join(F.broadcast(known), ["column", "fold"]).join(F.broadcast(levels), "column") \
            .select("column", "level", "fold", F.array(*[F.log((F.col(f"n{c}") + 1) / (F.col(f"all{c}") + F.col("levels"))) for c in classes]).alias("e"))
        found = lookup_join(long, write_scratch(likely, "likely"), ["column", "level", "fold"], "left") \
            .groupBy(*ids).agg(F.map_from_entries(F.collect_list(F.struct("column", "e"))).alias("e"))
        nothing = F.array(*[F.lit(0.0)] * CLASSES)
        evidence = write_scratch(found.select("target", "fold", F.flatten(F.array(*[F.coalesce(F.try_element_at("e", F.lit(c)), nothing)
                                                                                    for c in columns])).alias("x")), "evidence")
        counts = np.zeros((folds, CLASSES))
        for r in evidence.groupBy("fold", "target").count().collect():
            counts[r["fold"], r["target"]] = r["count"]
        rest = counts.sum(axis=0) - counts
        with np.errstate(divide="ignore"):
            priors = np.log(rest / np.maximum(rest.sum(axis=1, keepdims=True), 1))
        return LevelScores(columns, evidence, priors, int(counts.sum()))

    def __call__(self, sets: Sets) -> list[float]:
        chosen, priors = np.array([[c in own for own in sets] for c in self.columns], dtype=float), self.priors

        def count(batches):
            right = np.zeros(len(sets), dtype=np.int64)
            for batch in batches:
                if len(batch):
                    x = np.stack(batch["x"].to_numpy()).reshape(len(batch), len(chosen), CLASSES)
                    total = np.einsum("nkc,ks->ncs", x, chosen, optimize=True) + priors[batch["fold"]][:, :, None]
                    # Sums in another order differ in their last digits, so classes that close count as equal.
                    guess = (total >= total.max(axis=1, keepdims=True) - 1e-9).argmax(axis=1)
                    right += (guess == batch["target"].to_numpy()[:, None]).sum(axis=0)
            yield pd.DataFrame({"at": np.arange(len(sets)), "right": right})

        found = self.evidence.mapInPandas(count, "at int, right long").groupBy("at").agg(F.sum("right").alias("right")).collect()
        right = {r["at"]: r["right"] for r in found}
        return [right.get(i, 0) / max(self.rows, 1) for i in range(len(sets))]
