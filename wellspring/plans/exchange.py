"""Exchange of survey tables with tools that read CSV."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wellspring.session import scratch_path
from wellspring.sources.csv_files import read_csv, write_csv
from wellspring.sources.survey import labelled_rows

EXPORTED = ["id", "amount_tsh", "date_recorded", "funder", "installer", "longitude", "latitude", "wpt_name", "subvillage", "population",
            "public_meeting", "scheme_name", "construction_year", "received_at", "status_group"]


def csv_exchange(spark: SparkSession, table_dir: str, columns: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Export chosen columns of the labelled survey as CSV, to ``out_dir`` or a new scratch folder, and load the files back."""
    path = out_dir or scratch_path(spark, f"csv-{uuid.uuid4().hex}")
    schema = write_csv(labelled_rows(spark, table_dir), columns or EXPORTED, path)
    return read_csv(spark, path, schema)
