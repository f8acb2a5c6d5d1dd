"""Reports against plain Python over the same rows, and ranks in groups of any size."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wellspring.functions.ranks import rank_within
from wellspring.operators import association
from wellspring.plans import reports
from wellspring.sources.survey import TEXT_FEATURES, labelled_rows, survey_rows


def test_ranks_in_one_large_group(spark):
    rows = [(i, None if i % 50 == 0 else "hot" if i % 9 else "b", i * 7919 % 1000) for i in range(3000)]
    got = rank_within(spark.createDataFrame(rows, "id long, area string, score int"), ["area"], [F.desc("score"), F.col("id")], "place").collect()
    expected = {}
    for area in {r[1] for r in rows}:
        own = sorted((r for r in rows if r[1] == area), key=lambda r: (-r[2], r[0]))
        expected |= {r[0]: n for n, r in enumerate(own, 1)}
    assert {r.id: r.place for r in got} == expected and len(got) == len(rows)


def test_inspection_priority(spark, small_dir):
    counts = association.text_class_counts(labelled_rows(spark, small_dir), TEXT_FEATURES)
    woe = {(r["column"], r.level): r.woe for r in association.woe_from_counts(counts, "n_0", "n_2").collect()}
    got, areas = {r.id: r for r in reports.inspection_priority(spark, small_dir).collect()}, defaultdict(list)
    points = survey_rows(spark, small_dir, "waterpoints_scoring").collect()
    assert set(got) == {r.id for r in points}
    for r in points:
        own = {c: woe.get((c, r[c]), 0.0) for c in TEXT_FEATURES}
        best = min(own, key=lambda c: (-own[c], c))
        assert got[r.id].score == pytest.approx(sum(own.values()), abs=2e-9)
        assert (got[r.id].reason, got[r.id].reason_level) == ((best, r[best]) if own[best] > 0 else (None, None))
        areas[r.region, r.lga].append(got[r.id])
    for own in areas.values():
        assert [r.priority for r in sorted(own, key=lambda r: (-r.score, r.id))] == list(range(1, len(own) + 1))


def test_organisation_scorecard(spark, small_dir):
    spellings, states = defaultdict(Counter), defaultdict(Counter)
    for r in labelled_rows(spark, small_dir).collect():
        for role in ("funder", "installer"):
            key = role, " ".join((r[role] or "").split()).lower()
            if key[1] not in reports.NO_ORGANISATION and key != ("installer", "-"):
                spellings[key][r[role]] += 1
                states[key][r.target] += 1
    got = {(r.role, r.organisation): r for r in reports.organisation_scorecard(spark, small_dir).collect()}
    assert set(got) == set(spellings) and any(len(s) > 1 for s in spellings.values())
    for key, r in got.items():
        own, n = spellings[key], sum(spellings[key].values())
        assert (r.name, r.spellings, r.points) == (min(own, key=lambda s: (-own[s], s)), len(own), n)
        assert [r.non_functional, r.needs_repair, r.functional] == [states[key][c] for c in range(3)] and r.failing_share == states[key][0] / n
