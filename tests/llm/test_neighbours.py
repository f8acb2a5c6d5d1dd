"""Nearest neighbours against brute force, with copies, ties and unusable vectors."""

import numpy as np
import pytest

from wellspring.llm import neighbours
from wellspring.llm.neighbours import hilbert_keys, nearest_neighbours


def test_curve_visits_every_cell_in_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    path = cells[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("block_rows", [16384, 20])
def test_matches_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.standard_normal((150, 16)), 5 + rng.standard_normal((60, 16)), np.ones((40, 16))])
    rows = [(i, v.astype(np.float32).tolist(), i) for i, v in enumerate(vectors)]
    odd = [(1000, None, 0), (1005, [0.0] * 16, 0), (1010, [float("nan")] * 16, 0), (1015, [None] + [1.0] * 15, 0), (1020, [1.0], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    got = nearest_neighbours(df, df.where("vec_id % 5 = 0")).orderBy("query_id", "rank").collect()
    x = np.array([r[1] for r in rows], dtype=np.float64)
    x /= np.sqrt((x * x).sum(axis=1))[:, None]
    scores = np.round(x @ x.T, 12)
    expected = [(q, n, int(i)) for q in range(0, len(rows), 5)
                for n, i in enumerate([i for i in np.lexsort((np.arange(len(rows)), -scores[q])) if i != q][:5], 1)]
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == expected
    assert nearest_neighbours(df.limit(0), df.limit(0)).count() == 0
    assert nearest_neighbours(df.limit(3), df.limit(1)).count() == 2


@pytest.mark.parametrize("block_rows", [16384, 40])
def test_repeated_ids_count_once(spark, monkeypatch, block_rows):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    vectors = np.concatenate([np.random.default_rng(5).standard_normal((80, 8)), np.ones((10, 8))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] * 8 + [(i, (-v).tolist()) for i, v in enumerate(vectors[:40])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, df.where("vec_id >= 40 and vec_id % 5 = 0")).orderBy("query_id", "rank").collect()
    x = vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]
    scores = np.round(x @ x.T, 12)
    scores[:, :40] = np.abs(scores[:, :40])
    expected = [(q, n, int(i)) for q in range(40, 90, 5)
                for n, i in enumerate([i for i in np.lexsort((np.arange(90), -scores[q])) if i != q][:5], 1)]
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == expected
