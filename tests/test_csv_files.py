"""CSV round trips of texts, numbers and times that are easily damaged. All values are made up for the test."""

from datetime import datetime

from wellspring.plans.exchange import EXPORTED, csv_exchange
from wellspring.sources.csv_files import read_csv, write_csv
from wellspring.sources.survey import labelled_rows

TEXTS = ["a,b", 'say "hi"', '"', '""', "\\", 'back\\"slash', "two\nlines", "cr\r\nlf", "\r", " both ends ", "\t", "é漢😀", "x" * 50_000, "none",
         "NA ", "NA", "null", "None", "", None, "#comment", "'", ",", "a\\", "-"]


def test_values_survive_two_round_trips(spark, tmp_path):
    numbers = [0.1 + 0.2, 1e-320, -0.0, 1.7976931348623157e308, None, 35.123456789012345]
    rows = [(i, text, numbers[i % 6], None if i % 4 == 0 else i % 2 == 0, datetime(2013, 1, 2, 3, 4, 5, i), text)
            for i, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "id long, name string, size double, open boolean, at timestamp_ntz, last string")
    clean = lambda t: None if t in ("", "NA", "null", "None") else t
    expected = [(i, clean(a), x, o, at, clean(b)) for i, a, x, o, at, b in rows]
    for turn in ("first", "second"):
        path = str(tmp_path / turn)
        df = read_csv(spark, path, write_csv(df, ["last", "at", "open", "size", "name", "id", "unknown"], path))
        assert df.columns == ["id", "name", "size", "open", "at", "last"]
        assert list(map(repr, sorted(map(tuple, df.collect())))) == list(map(repr, expected))


def test_export_of_the_survey(spark, small_dir):
    loaded = csv_exchange(spark, small_dir)
    own = labelled_rows(spark, small_dir).select(*EXPORTED).replace({"": None, "NA": None, "null": None, "None": None})
    assert loaded.schema.simpleString() == own.schema.simpleString()
    assert sorted(map(repr, loaded.collect())) == sorted(map(repr, own.collect()))
