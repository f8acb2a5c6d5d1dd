"""The neighbour join against a direct computation, where positions repeat and queries lie far away."""

import random

import pytest

from wellspring.operators import neighbours
from wellspring.operators.neighbours import knn_join
from wellspring.session import write_scratch


def test_wide_vectors_shared_positions_and_far_queries(spark):
    rng = random.Random(4)
    points = [(i, *rng.choice([(0.0, 0.0), (rng.random(), rng.random()), (3.0, 3.0)]), rng.random()) for i in range(150)]
    asked = [(1000 + i, *rng.choice([(0.0, 0.0), (rng.random(), rng.random()), (90000.0, -5.0)]), rng.random()) for i in range(40)]
    schema = "id long, gx double, gy double, vec array<double>"
    frame = lambda rows: spark.createDataFrame([(i, x, y, [x, y, z]) for i, x, y, z in rows], schema)
    got = {(r.id, r.rank): r.neighbour_id for r in knn_join(frame(asked), frame(points)).collect()}
    expected = {}
    for i, *q in asked:
        near = sorted((sum((a - b) ** 2 for a, b in zip(q, p)) ** 0.5, j) for j, *p in points)[:5]
        expected |= {(i, n): j for n, (_, j) in enumerate(near, 1)}
    assert got == expected
    assert knn_join(frame(asked), frame(points[:3])).count() == 3 * len(asked)
    assert knn_join(frame(asked).limit(0), frame(points)).count() == 0


@pytest.mark.parametrize("exact", [True, False])
def test_the_driver_collects_no_side_of_the_join(spark, monkeypatch, exact):
    written = []
    monkeypatch.setattr(neighbours, "write_scratch", lambda df, name: written.append(df) or write_scratch(df, name))
    points = spark.range(200).selectExpr("id", "rand(1) as gx", "rand(2) as gy").selectExpr("*", "array(gx, gy) as vec")
    assert neighbours.knn_join(points, points, exact=exact).count() == 1000
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in written]
    assert plans and not any("Broadcast" in plan for plan in plans)
