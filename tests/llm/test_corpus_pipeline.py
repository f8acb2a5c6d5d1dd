"""The pipeline on a small table, and each stage on odd rows. Addresses are made up for the test."""

from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir

PROSE = {"en": "the cat and the dog went over the hill to see what the others had found there ",
         "fr": "le chat et le chien sont partis dans la montagne pour voir ce que les autres ont "}


def test_stages_on_odd_rows(spark):
    rows = [(i, f"{PROSE[lang]} {i * 7919} " * 3, lang, "s", 1) for i, lang in enumerate(["en", "fr"] * 15)]
    rows += [(100, rows[0][1], None, None, None), (101, None, "en", "s", 0), (102, "123 !!", None, "s", 6), (103, "", None, "s", 0),
             (104, PROSE["en"] * 2 + "ask ann.lee@mail.example.org", "en", "s", 0)] + [rows[3]] * 2 + [(None, PROSE["fr"], "fr", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    columns = docs.columns
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert kept.columns == columns and {r.doc_id for r in kept.collect()} == {*range(30), 100, 104, None}
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == columns and ids.count(3) == 1 and 100 not in ids and {101, 102, 103, 104, None} <= set(ids)
    clean = {r.doc_id: r for r in corpus_pipeline.redact_personal_data(spark, docs, "").collect()}
    assert clean[104].text.endswith("ask [EMAIL]") and clean[104].n_chars == len(clean[104].text)
    assert clean[0].text == rows[0][1] and clean[101].text is None
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0, name


def test_rows_with_missing_or_shared_ids(spark):
    texts = {lang: [f"{PROSE[lang]} {i * 7919} " * 3 for i in range(12)] for lang in PROSE}
    rows = [(i, t, lang) for lang in PROSE for i, t in enumerate(texts[lang])]
    rows += [(None, texts["en"][0], None), (None, "12 !!", None), (3, "34 !!", None),
             (None, "ask ann.lee@mail.example.org", "en"), (None, PROSE["fr"] + "no address", "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    told = lambda df: sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in df.collect())
    expect = lambda kept: sorted((r[0] is None, r[0] or 0, r[1]) for r in kept)
    assert told(corpus_pipeline.identify_languages(spark, docs, "")) \
        == expect(r for r in rows if not r[1].endswith("!!"))
    assert told(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == expect(r for r in rows if r != rows[24])
    clean = corpus_pipeline.redact_personal_data(spark, docs.withColumn("n_chars", F.length("text").cast("long")), "")
    assert (True, 0, "ask [EMAIL]") in told(clean) and clean.count() == len(rows)


def test_whole_run(spark):
    sequences = corpus_pipeline.run(spark, data_dir("sf0.001")).collect()
    packed = {d for r in sequences for d in r.doc_ids}
    assert len(packed) > 100 and all(r.used <= r.length for r in sequences)


def test_clashing_column_names(spark):
    """Columns named like those that the stages make for themselves change nothing."""
    texts = [f"{PROSE[lang]} {i * 7919} " * 3 + "ask ann.lee@mail.example.org" * (i == 5) for lang in PROSE for i in range(10)]
    names = ["row_key", "found_in", "found_spans", "score", "lang_pred", "component_id", "kept", "row", "likely", "email"]
    rows = [(i % 15, text, text[3:5], *["same"] * len(names)) for i, text in enumerate([*texts, texts[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names)) \
                .withColumn("n_chars", F.length("text").cast("long"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    kept = docs.collect()
    assert len(kept) == len(texts) and {r.row_key for r in kept} == {"same"}
    assert sum(r.text.endswith("ask [EMAIL]") for r in kept) == 2
