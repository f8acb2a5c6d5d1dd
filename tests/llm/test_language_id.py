"""Language identification: held-out accuracy, gradients and odd rows."""

import numpy as np
from conftest import data_dir

from wellspring.llm.language_id import document_languages, fit, predict, train


def test_held_out_accuracy(spark):
    found = document_languages(spark, data_dir("sf0.01"))
    truth = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    rows = found.where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 250
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_gradients_match_differences():
    net = train(["abc def", "xyz uvw"] * 4, ["a", "b"] * 4, passes=1)
    windows, labels = np.random.default_rng(1).integers(97, 123, (5, 256)).astype(np.uint8), np.array([0, 1, 0, 1, 1])
    net.embedding, net.out = net.embedding.astype(np.float64), net.out.astype(np.float64)

    def loss():
        return -np.log(net.probabilities(windows)[np.arange(5), labels].astype(np.float64)).mean()

    gradient = net.gradients(windows, labels)[-2]
    for at in [(0, 0), (20, 1), (31, 0)]:
        before = loss()
        net.out[at] += 1e-2
        assert abs((loss() - before) / 1e-2 - gradient[at]) < 2e-2
        net.out[at] -= 1e-2


def test_odd_rows(spark):
    net = train(["the cat and the dog", "le chat et le chien"] * 20, ["en", "fr"] * 20)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 .. !"), (4, "the dog " * 9000), (4, "le chien"), (None, "x")],
                                 "doc_id long, text string")
    got = [(r.doc_id, r.lang_pred) for r in predict(docs, net).collect()]
    assert got[:5] == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "fr")]
    assert predict(docs.limit(0), net).count() == 0


def test_nothing_to_learn_from(spark, tmp_path):
    docs = spark.createDataFrame([(1, "the dog", None), (2, None, "en"), (3, "12", "en")], "doc_id long, text string, lang string")
    for name, rows in (("unlabelled", docs), ("empty", docs.limit(0))):
        rows.write.parquet(str(tmp_path / name / "documents.parquet"))
        found = document_languages(spark, str(tmp_path / name)).collect()
        assert {(r.lang_pred, r.score) for r in found} <= {("und", 0.0)} and len(found) == rows.count()


def test_rare_languages_are_learnt(spark):
    rows = [(i, f"the cat and the dog {i} " * 30, "en") for i in range(400)] + [(i, f"le chat et le chien {i} " * 30, "fr") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert fit(docs, rows=40).languages == ["en", "fr"]
