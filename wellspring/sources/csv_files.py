"""CSV files that give back what was written to them.

Every text is quoted and quotes are doubled, so commas, quotes, backslashes, line
breaks and outer white space survive; times keep their microseconds. CSV has no null,
so a text column reads an empty value and the usual tokens for one as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKENS = ("", "NA", "null", "None")
#: A file with line breaks in its values is read by one task, so its rows are bounded.
ROWS_PER_FILE = 1_000_000
FORMAT = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
          "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "encoding": "UTF-8"}


def chosen_columns(df: DataFrame, columns: list[str]) -> list[str]:
    """Those of ``columns`` that ``df`` has, in its order."""
    return [c for c in df.columns if c in set(columns)]


def write_csv(df: DataFrame, columns: list[str], path: str) -> T.StructType:
    """Write the chosen columns as new CSV files with a header under ``path``; returns their schema to read them with."""
    chosen = df.select(*chosen_columns(df, columns))
    chosen.write.options(**FORMAT, quoteAll="true", maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    return chosen.schema


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with declared types; a malformed value is an error, not a null."""
    df = spark.read.options(**FORMAT, multiLine="true", mode="FAILFAST", enforceSchema="false").schema(schema).csv(path)
    return df.withColumns({f.name: F.when(~F.col(f.name).isin(*NULL_TOKENS), F.col(f.name))
                           for f in schema if isinstance(f.dataType, T.StringType)})
