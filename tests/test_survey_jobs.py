"""Jobs on the survey tables against plain Python over the same rows: profiles, cleaning, encoders and summaries."""

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean, stdev

import pytest
from conftest import duck

from wellspring.plans import cleaning, profiles, transforms
from wellspring.sources.survey import NUMERIC, TEXT_FEATURES

CODES = {"non functional": 0, "functional needs repair": 1, "functional": 2}
SIZES = ["amount_tsh", "gps_height", "population"]


def load(folder, table):
    found = duck(folder).execute(f"SELECT * FROM {table}")
    names = [d[0] for d in found.description]
    return [dict(zip(names, row)) for row in found.fetchall()]


@pytest.fixture(scope="module")
def tables(small_dir):
    stored = load(small_dir, "waterpoints")
    points = {r["id"]: r for r in stored}
    scoring = {r["id"]: r for r in load(small_dir, "waterpoints_scoring")}
    status = {r["id"]: r["status_group"] for r in load(small_dir, "waterpoint_status")}
    labelled = [r | {"target": CODES[status[i]]} for i, r in sorted(points.items()) if i in status]
    return {"stored": stored, "points": points, "scoring": scoring, "status": status, "labelled": labelled}


def known(rows, column):
    return sorted(r[column] for r in rows if r[column] is not None and r[column] == r[column])


def quantile(values, p):
    h = (len(values) - 1) * p
    low = math.floor(h)
    return values[low] + (h - low) * (values[min(low + 1, len(values) - 1)] - values[low])


def same(df, expected, keys=1):
    """Rows by their first ``keys`` columns are the expected ones, numbers up to rounding."""
    rows = [tuple(r) for r in df.collect()]
    got = {r[:keys] if keys > 1 else r[0]: r[keys:] for r in rows}
    assert len(got) == len(rows) and set(got) == set(expected)
    for key, values in expected.items():
        assert list(got[key]) == [pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v for v in values], key


def text(value):
    return str(value).lower() if isinstance(value, bool) else value


def test_profiles(spark, small_dir, tables):
    stored = tables["stored"]
    values = {c: [r[c] for r in stored if r[c] is not None] for c in stored[0]}
    nulls = {r["column"]: r for r in profiles.profile_nulls(spark, small_dir).collect()}
    assert {c: (r["rows"], r.non_null, r.nulls) for c, r in nulls.items()} == \
        {c: (len(stored), len(v), len(stored) - len(v)) for c, v in values.items()}
    same(profiles.profile_distinct(spark, small_dir), {c: (len(set(v)),) for c, v in values.items()})
    numbers = [c for c in values if isinstance(values[c][0], (int, float)) and not isinstance(values[c][0], bool)]
    same(profiles.profile_numeric(spark, small_dir), {c: (len(v), fmean(v), stdev(v), float(v[0]), *[float(quantile(v, p)) for p in (.25, .5, .75)],
                                                          float(v[-1])) for c in numbers for v in [sorted(values[c])]})
    expected = {}
    for c in values:
        if c not in numbers and c != "received_at":
            counts = Counter(map(text, values[c]))
            top = min(counts, key=lambda v: (-counts[v], v))
            expected[c] = (len(values[c]), len(counts), top, counts[top])
    same(profiles.profile_categorical(spark, small_dir), expected)


def test_contingency_of_text_and_flags(spark, small_dir, tables):
    expected = Counter((c, text(r[c]), r["target"]) for r in tables["labelled"] for c in (*TEXT_FEATURES, "permit") if r[c] is not None)
    found = profiles.contingency_table(spark, small_dir)
    same(found.where(found["column"].isin(*TEXT_FEATURES, "permit")), {k: (n,) for k, n in expected.items()}, keys=3)


def age(value):
    try:
        return float((date(2022, 12, 31) - date.fromisoformat(value)).days) if value and len(value) == 10 else None
    except ValueError:
        return None


@pytest.mark.parametrize("job", ["sigma", "iqr", "upper", "lower", "quantiles"])
def test_clipping(spark, small_dir, tables, job):
    rows = [{"id": r["id"], "days": age(r["date_recorded"])} | {c: r[c] for c in SIZES} for r in tables["points"].values()]
    bounds = {}
    for c in ("days", *SIZES):
        v = known(rows, c)
        q1, q3, low, high = (quantile(v, p) for p in (.25, .75, .01, .99))
        bounds[c] = {"sigma": (fmean(v) - 3 * stdev(v), fmean(v) + 3 * stdev(v)), "iqr": (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)),
                     "upper": (-math.inf, high), "lower": (low, math.inf), "quantiles": (low, high)}[job]
    clip = lambda c, x: None if x is None else float(min(max(x, bounds[c][0]), bounds[c][1]))
    same(getattr(cleaning, f"clip_{job}")(spark, small_dir), {r["id"]: [clip(c, r[c]) for c in bounds] for r in rows})


def test_placeholders_flags_and_labels(spark, small_dir, tables):
    points, status = tables["points"], tables["status"]
    columns = ["longitude", "latitude", "gps_height", "population", "construction_year"]
    same(cleaning.numeric_sentinel_to_null(spark, small_dir), {i: [None if r[c] in (0, -2e-08) else r[c] for c in columns] for i, r in points.items()})
    tokens = defaultdict(set, funder={"0"}, installer={"0", "-"}, wpt_name={"24", "21"})
    found = cleaning.text_sentinel_to_null(spark, small_dir)
    same(found, {i: [None if r[c] in {"Unknown", "unknown"} | tokens[c] else r[c] for c in found.columns[1:]] for i, r in points.items()})
    flags = [c for c in next(iter(points.values())) if len({r[c] for r in points.values()} - {None}) == 2]
    expected = {(i, c): (None if r[c] is None else float(r[c] == max(x[c] for x in points.values() if x[c] is not None)),)
                for c in flags for i, r in points.items()}
    same(cleaning.binary_to_flag(spark, small_dir), expected, keys=2)
    same(cleaning.label_codec(spark, small_dir), {i: (s, CODES[s], s) for i, s in status.items()})


def test_mode_cascade(spark, small_dir, tables):
    tokens = defaultdict(set, funder={"0"}, installer={"0", "-"})
    rows = [{c: None if v in ("Unknown", "unknown") or v in tokens[c] else v for c, v in r.items()} for r in tables["points"].values()]
    for r in rows:
        r["region_code"] = 60 if r["region_code"] == 40 else r["region_code"]
        r["waterpoint_type"] = "other" if r["waterpoint_type"] == "dam" else r["waterpoint_type"]
    sets = [("basin", "region", "region_code", "district_code"), ("basin", "region", "extraction_type_group", "waterpoint_type"),
            ("basin", "region"), ("basin",)]
    columns = ["funder", "installer", "scheme_management", "scheme_name"]
    counts = defaultdict(Counter)
    for r in rows:
        for keys in sets:
            for c in columns:
                if r[c] is not None:
                    counts[keys, c, tuple(r[k] for k in keys)][r[c]] += 1

    def fill(r, c):
        for keys in sets:
            if r[c] is None and (own := counts.get((keys, c, tuple(r[k] for k in keys)))):
                return min(own, key=lambda v: (-own[v], v))
        return r[c]

    assert any(r[c] is None for r in rows for c in columns)
    same(cleaning.impute_mode_cascade(spark, small_dir), {r["id"]: [fill(r, c) for c in columns] for r in rows})


def test_scaling_and_reciprocals(spark, small_dir, tables):
    points, scoring = tables["points"].values(), tables["scoring"]
    ends = {c: (v[0], v[-1]) for c in NUMERIC for v in [known(points, c)]}
    scale = lambda x, low, high: None if x is None else 0.0 if low == high else (x - low) / (high - low)
    same(transforms.minmax_scale(spark, small_dir), {i: [scale(r[c], *ends[c]) for c in NUMERIC] for i, r in scoring.items()})
    same(transforms.shifted_reciprocal(spark, small_dir),
         {r["id"]: [None if r[c] is None else 1 / (r[c] - min(ends[c][0], 1) + 1) for c in SIZES] for r in points})
