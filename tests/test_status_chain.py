"""The status chain end to end: generated features take part, and every scoring point gets a status."""

from wellspring.plans import status
from wellspring.plans.status import StatusChain
from wellspring.sources.survey import labelled_rows, survey_rows


def test_chain_uses_pair_features_and_beats_the_majority(spark, small_dir):
    labelled = labelled_rows(spark, small_dir).cache()
    parts = {name: labelled.where(f"pmod(xxhash64(id), 5) {sign} 0") for name, sign in (("train", "<>"), ("test", "="))}
    chain = StatusChain.fit(parts["train"], "xgb")
    assert any("*" in f for f in chain.features.features)
    found = chain.predict(parts["test"], ["target"]).collect()
    majority = max(sum(r.target == c for r in found) for c in range(3)) / len(found)
    assert sum(r.prediction == r.target for r in found) / len(found) > majority
    scoring = survey_rows(spark, small_dir, "waterpoints_scoring")
    assert {r.id for r in chain.predict(scoring).collect()} == {r.id for r in scoring.select("id").collect()}


def test_labelled_rows_are_joined_once(spark, small_dir):
    assert "Join" not in status._labelled(spark, small_dir)._jdf.queryExecution().executedPlan().toString()


def test_cleaning_reads_rows_once(spark, small_dir):
    labelled = status._labelled(spark, small_dir)
    cleaned = status.CleanModel.fit(labelled).transform(labelled, ["target"])
    assert cleaned._jdf.queryExecution().optimizedPlan().toString().count("] parquet") == 1
    assert cleaned.count() == labelled.count() and cleaned.columns[-1] == "target"
