"""Trees from joint histograms: against naive growth over rows, and the laws of the jobs built on them."""

import random
from itertools import combinations

import numpy as np
import pytest

from wellspring.operators.association import cramers_v
from wellspring.operators.grid_trees import fit_trees, pair_outputs, tree_values, triple_outputs
from wellspring.plans import trees


def naive_tree(rows, depth, least):
    """Class counts of the leaves of a tree grown by trying every cut of every feature over the rows themselves."""
    classes = [sum(r[-1] == c for r in rows) for c in range(3)]
    best, parts = -1.0, None
    if depth and sum(c > 0 for c in classes) > 1:
        for axis in range(len(rows[0]) - 1):
            for cut in sorted({r[axis] for r in rows})[:-1]:
                halves = [r for r in rows if r[axis] <= cut], [r for r in rows if r[axis] > cut]
                if min(map(len, halves)) >= least:
                    purity = sum(sum(sum(r[-1] == c for r in h) ** 2 for c in range(3)) / len(h) for h in halves)
                    if purity > best + 1e-9:
                        best, parts = purity, halves
    return [tuple(classes)] if parts is None else [leaf for half in parts for leaf in naive_tree(half, depth - 1, least)]


def test_trees_match_growth_over_rows(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        a, b = rng.randint(0, 9), rng.randint(0, 7)
        rows.append((i, (a > 4) + (b > 2) * (rng.random() < 0.8), float(a), float(b)))
    df = spark.createDataFrame(rows, "id long, target int, a double, b double")
    [tree] = fit_trees(df, [("a", "b")], [(3, 5)])
    assert sorted(map(tuple, tree.counts.tolist())) == sorted(naive_tree([(a, b, t) for _, t, a, b in rows], 3, 5))
    shares = tree.outputs()["p1"]
    scored = df.withColumn("p1", tree_values([(tree, shares)])[0])
    assert sum(r.p1 for r in scored.collect()) == pytest.approx(sum(t == 1 for _, t, *_ in rows))
    assert cramers_v(scored, ["p1"]).first()["v"] == pytest.approx(tree.association(shares))


def test_a_triple_has_to_beat_its_pairs(spark):
    """Made-up points: the class is the parity of three columns, which no two of them tell; a fourth one is noise."""
    rng = random.Random(8)
    rows = [(i, *[float(rng.randint(0, 3)) for _ in range(4)]) for i in range(12000)]
    rows = [(i, 2 * (((a > 1) + (b > 1) + (c > 1)) % 2), a, b, c, d) for i, a, b, c, d in rows]
    df = spark.createDataFrame(rows, "id long, target int, a double, b double, c double, d double")
    [tree] = fit_trees(df, [("a", "b", "c")], [(3, 5)])
    assert sorted(map(tuple, tree.counts.tolist())) == sorted(naive_tree([(*r[2:5], r[1]) for r in rows], 3, 5))
    pairs = pair_outputs(df, ["a", "b", "c", "d"])
    found = triple_outputs(df, ["a", "b", "c", "d"], pairs)
    assert {f.tree.features for f in found if f.kept} == {("a", "b", "c")}
    best = next(f for f in found if f.kept and f.output == "class")
    strongest = {p.tree.features: max(p.v or 0.0, p.parent_v) for p in pairs if p.output == "class"}
    assert best.parent_v == max(strongest[pair] for pair in combinations("abc", 2)) < 0.2 and best.v > 0.9
    wrong = df.withColumn("class", tree_values([(best.tree, best.values)])[0]).where("class <> target").count()
    assert wrong < 120
    assert triple_outputs(df, ["a", "b", "c", "d"], pairs, min_gain=1.0) == []


def test_every_pair_appears(spark, small_dir):
    found = trees.tree_pair_features_fixed(spark, small_dir).collect()
    names = trees.encoded_features(spark, small_dir)[1]
    assert {(r.parent_a, r.parent_b) for r in found} == set(combinations(names, 2)) and len({r.feature for r in found}) == len(found)
    assert all(r.kept == (r.v is not None and r.v > r.parent_v + 0.05) and 3 <= r.depth <= 7 for r in found)
    written = trees.tree_pair_features(spark, small_dir)
    kept = {r.feature for r in found if r.kept}
    assert {r.feature for r in written.select("feature").distinct().collect()} == kept and kept


def test_discretised_values_follow_their_laws(spark, small_dir):
    from wellspring.sources.survey import labelled_rows
    rows = labelled_rows(spark, small_dir).select("id", "target", *trees.DISCRETISED).join(trees.tree_discretise(spark, small_dir), "id").collect()
    for column in trees.DISCRETISED:
        known = [(r[column], r[f"{column}_binned"], r.target) for r in rows]
        assert all((x is None) == (y is None) for x, y, _ in known)
        known = sorted(k for k in known if k[0] is not None)
        outputs = [y for _, y, _ in known]
        assert sum(a != b for a, b in zip(outputs, outputs[1:])) + 1 == len(set(outputs)) <= 8
        for value in set(outputs):
            own = [t == 1 for _, y, t in known if y == value]
            assert len(own) >= 10 and np.mean(own) == value
