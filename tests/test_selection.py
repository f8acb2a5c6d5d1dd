"""Column selection: both scores against plain fits over rows, and the search against a naive one."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from wellspring.operators.sampling import stratified_kfold
from wellspring.operators.selection import LevelScores, LinearScores, floating_search


def naive_search(columns, score, most):
    """The same search, one set at a time."""
    records, current = {}, []
    while len(current) < most:
        added = max(sorted(set(columns) - set(current)), key=lambda c: score({*current, c}))
        current.append(added)
        records[len(current)] = max(records.get(len(current), (-1,)), (score(set(current)), sorted(current)), key=lambda r: r[0])
        while len(current) >= 3:
            dropped = max(sorted(set(current) - {added}), key=lambda c: score(set(current) - {c}))
            value = score(set(current) - {dropped})
            if value <= records[len(current) - 1][0]:
                break
            current.remove(dropped)
            records[len(current)] = (value, sorted(current))
    return records


@pytest.fixture(scope="module")
def points(spark):
    """Made-up rows: two columns matter together, one repeats another with errors, one has gaps, one is constant."""
    rng, rows = random.Random(4), []
    for i in range(400):
        a, b = rng.choice("xyz"), rng.gauss(0, 1)
        target = (a == "x") + (b > 0.3) if rng.random() < 0.85 else rng.randint(0, 2)
        rows.append((i, target, a, a if rng.random() < 0.8 else "w", None if i % 7 == 0 else b, b + rng.gauss(0, 1), 1.0))
    return rows, spark.createDataFrame(rows, "id long, target int, a string, copy string, b double, noisy double, same double")


def test_level_scores_and_search_match_counting_by_hand(spark, points):
    rows, df = points
    names = ["a", "copy", "b", "noisy", "same"]
    levels = []
    for i, name in enumerate(names):
        values = [r[i + 2] for r in rows]
        if i > 1:
            known = [v for v in values if v is not None]
            low, high = min(known), max(known)
            values = [None if v is None else 2 if low == high else sum(v > low + k * ((high - low) / 5) for k in range(1, 5)) for v in values]
        levels.append(values)
    seen, folds = Counter(), []
    for r in rows:
        folds.append(seen[r[1]] % 5)
        seen[r[1]] += 1

    def accuracy(chosen):
        right = 0
        for i, row in enumerate(rows):
            rest = [j for j in range(len(rows)) if folds[j] != folds[i]]
            scores = []
            for c in range(3):
                total = math.log(shares[folds[i]][c] / len(rest))
                for k, name in enumerate(names):
                    if name in chosen and levels[k][i] is not None:
                        total += math.log((held[folds[i]][k][c, levels[k][i]] + 1) / (known_rows[folds[i]][k][c] + len(set(levels[k]) - {None})))
                scores.append(total)
            right += next(c for c in range(3) if scores[c] >= max(scores) - 1e-9) == row[1]
        return right / len(rows)

    outside = [[j for j in range(len(rows)) if folds[j] != f] for f in range(5)]
    shares = [Counter(rows[j][1] for j in o) for o in outside]
    held = [[Counter((rows[j][1], v[j]) for j in o) for v in levels] for o in outside]
    known_rows = [[Counter(rows[j][1] for j in o if v[j] is not None) for v in levels] for o in outside]
    found = floating_search(names, LevelScores.fit(df, names), 5)
    expected = naive_search(names, accuracy, 5)
    assert {n: (score, sorted(own)) for n, (own, score) in found.items()} == expected


def test_linear_scores_match_fits_on_rows(spark, points):
    rows, df = points
    names = ["b", "noisy", "same"]
    fold = {r.id: r.fold for r in stratified_kfold(df, "target").select("id", "fold").collect()}
    x = np.array([[np.nan if v is None else v for v in r[4:]] for r in rows], dtype=float)
    spread = np.nanstd(x, axis=0)
    x = np.nan_to_num((x - np.nanmean(x, axis=0)) / np.where(spread > 0, spread, 1))
    y, at = np.eye(3)[[r[1] for r in rows]], np.array([fold[r[0]] for r in rows])

    def score(chosen):
        own = np.column_stack([np.ones(len(x)), x[:, [names.index(c) for c in sorted(chosen)]]])
        parts = []
        for f in range(5):
            weights = np.linalg.lstsq(own[at != f], y[at != f], rcond=None)[0]
            parts.append(1 - ((y - own @ weights)[at == f] ** 2).sum() / ((y[at == f] - y[at == f].mean(axis=0)) ** 2).sum())
        return np.mean(parts)

    scores = LinearScores.fit(df, names)
    for chosen in ({"b"}, {"noisy"}, {"b", "noisy"}, {"same"}):
        assert scores([frozenset(chosen)])[0] == pytest.approx(score(chosen), abs=1e-5)
    assert {n: sorted(own) for n, (own, _) in floating_search(names, scores, 2).items()} == \
        {n: own for n, (_, own) in naive_search(names, score, 2).items()}


def test_search_leaves_out_a_column_that_later_ones_replace():
    """Made-up scores: the best single column is in no best pair."""
    values = {"a": 5, "b": 3, "c": 2, "ab": 6, "ac": 5.5, "bc": 8, "abc": 8.5}
    found = floating_search(["a", "b", "c"], lambda sets: [values["".join(sorted(s))] for s in sets], 3)
    assert found == {1: ({"a"}, 5), 2: ({"b", "c"}, 8), 3: ({"a", "b", "c"}, 8.5)}
