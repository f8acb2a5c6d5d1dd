"""Small classification trees on one to three features, many at once from joint histograms.

Features are cut into bins of about equal counts. One pass counts the rows of every
cell (fold, a bin of each feature, class) for all feature sets together. From then on
a tree needs no rows: its nodes are boxes of the grid, and fits with a fold
left out are sums of cells. So tuning hundreds of trees costs one aggregate, and the
last step handles tables whose size depends on the number of bins alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.operators.association import cramers_v
from wellspring.operators.sampling import stratified_kfold

CLASSES = 3
#: Depths that the trees of feature pairs are tuned over, with the least rows of a leaf.
PAIR_DEPTHS = [(depth, 1) for depth in range(3, 8)]
_FITTED = "tree int, depth int, boxes array<int>, counts array<long>"


def bin_edges(df: DataFrame, features: list[str], bins: int) -> list[np.ndarray]:
    """Greatest value of each bin, by approximate quantiles of each feature; as few as it has distinct values."""
    probs = [i / bins for i in range(1, bins + 1)]
    row = df.agg(*[F.percentile_approx(F.nanvl(F.col(f"`{f}`").cast("double"), F.lit(None).cast("double")), probs, 100 * bins).alias(f"q{i}")
                   for i, f in enumerate(features)]).first()
    return [np.unique(np.array(q if q else [0.0], dtype=float)) for q in row]


def _codes(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The bin of each value; the last one also takes greater values, and -1 stands for a missing value."""
    return np.where(np.isnan(values), -1, np.minimum(np.searchsorted(edges, values), len(edges) - 1))


def _cut(region: np.ndarray, least: int) -> tuple[int, int] | None:
    """Axis and place of the split of a box's class counts that leaves the purest parts."""
    best, chosen, axes = -1.0, None, range(region.ndim - 1)
    for axis in axes:
        left = region.sum(axis=tuple(other for other in axes if other != axis)).cumsum(axis=0)
        left, right = left[:-1], left[-1] - left[:-1]
        n, m = left.sum(axis=1), right.sum(axis=1)
        fits = (n >= least) & (m >= least)
        if fits.any():
            purity = np.where(fits, (left ** 2).sum(axis=1) / np.maximum(n, 1) + (right ** 2).sum(axis=1) / np.maximum(m, 1), -1)
            if purity.max() > best:
                best, chosen = purity.max(), (axis, int(purity.argmax()) + 1)
    return chosen


def _inside(box: tuple) -> tuple[slice, ...]:
    """The cells of a box that is given by its first cell and its end on each axis."""
    return tuple(slice(int(first), int(end)) for first, end in zip(box[::2], box[1::2]))


def _grow(train: np.ndarray, test: np.ndarray, box: tuple, depth: int, most: int, least: int, right: np.ndarray, leaves: list) -> None:
    """Grow a tree down to ``most`` levels, adding the tested rows that it gets right to ``right``, for each depth that it
    might be cut at, and the boxes and class counts of its leaves to ``leaves``."""
    inside = _inside(box)
    region = train[inside].astype(float)
    counts = region.sum(axis=tuple(range(region.ndim - 1)))
    hits = test[(*inside, counts.argmax())].sum()
    cut = _cut(region, least) if depth < most and (counts > 0).sum() > 1 else None
    if cut is None:
        right[depth:] += hits
        leaves.append((box, counts))
        return
    right[depth] += hits
    start, middle = 2 * cut[0], box[2 * cut[0]] + cut[1]
    for half in ((*box[:start + 1], middle, *box[start + 2:]), (*box[:start], middle, *box[start + 1:])):
        _grow(train, test, half, depth + 1, most, least, right, leaves)


def _tune(cells: np.ndarray, candidates: list[tuple[int, int]]) -> tuple[int, list]:
    """The depth with the best mean accuracy over folds, the first among equals, and the leaves of its tree on all rows."""
    whole, most = cells.sum(axis=0), max(depth for depth, _ in candidates)
    box, scores = tuple(end for size in whole.shape[:-1] for end in (0, size)), {}
    for least in dict.fromkeys(least for _, least in candidates):
        accuracy = np.zeros(most + 1)
        for fold in cells:
            if fold.sum():
                right = np.zeros(most + 1)
                _grow(whole - fold, fold, box, 0, most, least, right, [])
                accuracy += right / fold.sum()
        scores |= {(depth, own): accuracy[depth].round(12) for depth, own in candidates if own == least}
    depth, least = max(candidates, key=lambda c: scores[c])
    leaves: list = []
    _grow(whole, whole, box, 0, depth, least, np.zeros(most + 1), leaves)
    return depth, leaves


def _strength(table: np.ndarray) -> float:
    """Chi-squared over the number of rows, of a table of class counts; merging rows of the table never raises it."""
    expected = table.sum(axis=1, keepdims=True) * table.sum(axis=0)
    return max(0.0, (table ** 2 / expected).sum() - 1)


@dataclass(frozen=True)
class GridTree:
    """A fitted tree: its features (one to three), their bin edges, and the box and class counts of each leaf."""

    features: tuple[str, ...]
    edges: tuple[np.ndarray, ...]
    depth: int
    boxes: np.ndarray
    counts: np.ndarray

    def outputs(self) -> dict[str, np.ndarray]:
        """For each output its value in every leaf: the predicted class, and the share of each class that occurs."""
        shares = self.counts / self.counts.sum(axis=1, keepdims=True)
        return {"class": self.counts.argmax(axis=1).astype(float)} | \
            {f"p{c}": shares[:, c] for c in range(CLASSES) if self.counts[:, c].any()}

    def on_grid(self, values: np.ndarray) -> np.ndarray:
        """The leaves' ``values`` for every cell of the grid."""
        grid = np.empty([len(e) for e in self.edges] + [1] * (2 - len(self.edges)))
        for box, value in zip(self.boxes, values):
            grid[_inside(box)] = value
        return grid

    def association(self, values: np.ndarray, bins: int = 5) -> float | None:
        """Cramér's V with the class of an output, cut into equal-width bins, from the leaves' counts."""
        low, high = values.min(), values.max()
        level = sum((values > low + i * (high - low) / bins).astype(int) for i in range(1, bins))
        table = np.stack([self.counts[level == x].sum(axis=0) for x in np.unique(level)]).astype(float)
        table = table[:, table.sum(axis=0) > 0]
        if min(table.shape) < 2:
            return None
        return float(np.sqrt(_strength(table) / (min(table.shape) - 1)))


def fit_trees(df: DataFrame, sets: list[tuple[str, ...]], candidates: list[tuple[int, int]], bins: int = 64, folds: int = 5,
              seed: int = 23, least_v: list[float] | None = None) -> list[GridTree]:
    """A tree for each set of one to three features of ``df(id, target, features...)``.

    ``candidates`` are pairs of depth and least rows of a leaf; the best by stratified
    cross-validation is fitted on all rows. Rows without a value of a set's features do
    not count for it; a set without any rows gets no tree. Nor does one whose entry in
    ``least_v`` no output of any tree could exceed, which its counted cells tell.
    """
    features = list(dict.fromkeys(f for own in sets for f in own))
    rows = stratified_kfold(df.select("id", "target", *[F.col(f"`{f}`") for f in features]), "target", folds, seed)
    edges = bin_edges(rows, features, bins)
    at = [tuple(features.index(f) for f in own) for own in sets]
    shapes = [(folds, *[len(edges[i]) for i in own], *[1] * (2 - len(own)), CLASSES) for own in at]

    def count(batches):
        cells = [np.zeros(np.prod(shape), dtype=np.int64) for shape in shapes]
        for batch in batches:
            x = np.stack(batch["x"].to_numpy()).astype(float) if len(batch) else np.zeros((0, len(features)))
            codes = [_codes(x[:, i], e) for i, e in enumerate(edges)]
            fold, target = batch["fold"].to_numpy(), batch["target"].to_numpy()
            for own, shape, total in zip(at, shapes, cells):
                bins_of = [codes[i] for i in own] + [np.zeros(len(x), dtype=int)] * (2 - len(own))
                known = np.min(bins_of, axis=0) >= 0
                place = np.ravel_multi_index((fold[known], *[b[known] for b in bins_of], target[known]), shape)
                total += np.bincount(place, minlength=len(total))
        for i, total in enumerate(cells):
            held = np.flatnonzero(total)
            yield pd.DataFrame({"tree": i, "cell": held, "n": total[held]})

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        i = int(cells["tree"].iloc[0])
        table = np.zeros(np.prod(shapes[i]), dtype=np.int64)
        table[cells["cell"].to_numpy()] = cells["n"].to_numpy()
        if least_v:
            held = table.reshape(folds, -1, CLASSES).sum(axis=0).astype(float)
            held = held[held.any(axis=1)][:, held.any(axis=0)]
            if np.sqrt(_strength(held)) <= least_v[i]:
                return pd.DataFrame(columns=["tree", "depth", "boxes", "counts"])
        depth, leaves = _tune(table.reshape(shapes[i]), candidates)
        return pd.DataFrame([(i, depth, [x for box, _ in leaves for x in box], [int(n) for _, counts in leaves for n in counts])],
                            columns=["tree", "depth", "boxes", "counts"])

    x = F.array(*[F.coalesce(F.col(f"`{f}`").cast("double"), F.lit(float("nan"))) for f in features])
    counted = rows.select("fold", F.col("target").cast("int").alias("target"), x.alias("x")) \
                  .mapInPandas(count, "tree int, cell long, n long").groupBy("tree", "cell").agg(F.sum("n").alias("n"))
    # Named, as a fit takes far longer than the size of its counts suggests.
    tasks = min(len(sets), 4 * df.sparkSession.sparkContext.defaultParallelism)
    fitted = counted.repartition(max(1, tasks), "tree").groupBy("tree").applyInPandas(fit, _FITTED).orderBy("tree").collect()
    return [GridTree(sets[r["tree"]], tuple(edges[i] for i in at[r["tree"]]), r["depth"], np.array(r["boxes"]).reshape(len(r["counts"]) // CLASSES, -1),
                     np.array(r["counts"]).reshape(-1, CLASSES)) for r in fitted]


def tree_values(chosen: list[tuple[GridTree, np.ndarray]]) -> Column:
    """An array with one number for each chosen tree and its leaves' values; null where a feature is missing."""
    features = list(dict.fromkeys(f for tree, _ in chosen for f in tree.features))
    grids = [(tuple(features.index(f) for f in tree.features), tree.edges, tree.on_grid(values)) for tree, values in chosen]

    @F.pandas_udf("array<double>")
    def look_up(rows: pd.Series) -> pd.Series:
        x, found = np.stack(rows.to_numpy()).astype(float) if len(rows) else np.zeros((0, len(features))), []
        for at, edges, grid in grids:
            codes = [_codes(x[:, i], e) for i, e in zip(at, edges)] + [np.zeros(len(x), dtype=int)] * (2 - len(at))
            found.append(np.where(np.min(codes, axis=0) < 0, np.nan, grid[tuple(codes)]))
        return pd.Series(list(np.stack(found, axis=1)) if found else [[]] * len(x))

    found = look_up(F.array(*[F.coalesce(F.col(f"`{f}`").cast("double"), F.lit(float("nan"))) for f in features]))
    return F.transform(found, lambda v: F.nanvl(v, F.lit(None).cast("double")))


@dataclass(frozen=True)
class PairOutput:
    """One output of a tree on several features, its values by leaf, its association with the class, and the most that
    its features, or trees on fewer of them, have alone."""

    tree: GridTree
    output: str
    values: np.ndarray
    v: float | None
    parent_v: float
    min_gain: float

    @property
    def name(self) -> str:
        return "*".join(self.tree.features) + f":{self.output}"

    @property
    def kept(self) -> bool:
        return self.v is not None and self.v > self.parent_v + self.min_gain


def pair_outputs(rows: DataFrame, features: list[str], min_gain: float = 0.05, bins: int = 64) -> list[PairOutput]:
    """All outputs of the tuned tree of every pair of ``features`` of ``rows(id, target, features...)``."""
    own = {r["column"]: r["v"] or 0.0 for r in cramers_v(rows, features).collect()}
    return [PairOutput(tree, output, values, tree.association(values), max(own.get(f, 0.0) for f in tree.features), min_gain)
            for tree in fit_trees(rows, list(combinations(sorted(features), 2)), PAIR_DEPTHS, bins)
            for output, values in tree.outputs().items()]


def triple_outputs(rows: DataFrame, features: list[str], pairs: list[PairOutput], min_gain: float = 0.05, bins: int = 10) -> list[PairOutput]:
    """Outputs of the tuned trees of triples of ``features``, given the outputs of all their pairs.

    A triple competes with its features and with the classes that its three pair trees
    predict. Triples that cannot win are left out once their cells are counted.
    """
    bar = {p.tree.features: max(p.parent_v, p.v or 0.0) for p in pairs if p.output == "class"}
    triples = list(combinations(sorted(features), 3))
    bars = {own: max(bar.get(pair, 0.0) for pair in combinations(own, 2)) for own in triples}
    return [PairOutput(tree, output, values, tree.association(values), bars[tree.features], min_gain)
            for tree in fit_trees(rows, triples, PAIR_DEPTHS, bins, least_v=[bars[own] + min_gain for own in triples])
            for output, values in tree.outputs().items()]
