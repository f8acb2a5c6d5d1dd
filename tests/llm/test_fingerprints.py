"""Fingerprints survive insertions; the job matches a direct computation row by row."""

import hashlib
import random

import pytest

from wellspring.llm import fingerprints, ordered
from wellspring.llm.fingerprints import MOST, as_text, compare_with_next, cuts, fingerprint, likeness


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_chunks_resist_shifts():
    text = words(random.Random(1), 2000)
    ends = cuts(text.encode())
    assert ends[-1] == len(text) and max(b - a for a, b in zip([0, *ends], ends)) <= MOST
    assert likeness(fingerprint(text), fingerprint("inserted " + text[:5000] + "x" + text[5000:])) > 0.95
    assert likeness(fingerprint(text), fingerprint(words(random.Random(2), 2000))) < 0.01
    assert cuts(b"") == [] and cuts(b"a") == [1]


@pytest.mark.parametrize("per_part", [1000, 2])
def test_job_matches_direct_computation(spark, monkeypatch, per_part):
    rng = random.Random(4)
    monkeypatch.setattr(fingerprints, "deal_in_order", lambda df, key, ties, around: ordered.deal_in_order(
        df, key, ties, per_part, around))
    rows = [(i * 7 - 20, rng.choice([None, "", "é" * 9, words(rng, rng.randint(1, 300))])) for i in range(40)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rng.sample(rows, 40)], "doc_id long, text string, part int")
    got = {r.doc_id: r for r in compare_with_next(docs).collect()}
    assert len(got) == 40
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        edited = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        assert got[i].n_chars == len(text) and got[i].fingerprint == as_text(fingerprint(text))
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].near_next == likeness(fingerprint(text), fingerprint(following))
    assert compare_with_next(docs.limit(0)).count() == 0
    one = compare_with_next(docs.limit(1)).first()
    assert one.near_next == 1
