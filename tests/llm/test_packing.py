"""Packing keeps every piece once, fills sequences well and never overfills them."""

import random

from wellspring.llm.packing import LENGTHS, best_fit, pack_texts


def test_every_piece_once_and_well_filled():
    rng = random.Random(2)
    for n in (0, 1, 5, 3000):
        pieces = [min(16384, int(rng.lognormvariate(7, 1)) + 1) for _ in range(n)]
        packed = best_fit(pieces)
        assert sorted(i for _, inside in packed for i in inside) == list(range(n))
        for length, inside in packed:
            used = sum(pieces[i] for i in inside)
            assert used <= length and length == min(x for x in LENGTHS if x >= used)
    assert sum(pieces) / sum(length for length, _ in packed) > 0.97


def test_best_fit_takes_the_tightest_room():
    packed = best_fit([7, 6, 3, 4], lengths=(10,), cost=float)
    assert sorted(sorted(inside) for _, inside in packed) == [[0, 2], [1, 3]]
    assert best_fit([3], lengths=(4, 10)) == [(4, [0])]


def test_rows_are_covered(spark):
    rows = [(1, "a" * 40000, "x"), (2, None, "x"), (3, "", "x"), (4, "é", "x"), (4, "é", "x"), (None, "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string")
    covered = {}
    for r in pack_texts(docs).collect():
        assert r.used == sum(r.sizes) <= r.length
        for doc, size in zip(r.doc_ids, r.sizes):
            covered[doc] = covered.get(doc, 0) + size
    assert covered == {1: 40001, 2: 1, 3: 1, 4: 6, None: 2}
    assert pack_texts(docs.limit(0)).count() == 0
