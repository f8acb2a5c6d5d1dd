"""Column expressions shared by the jobs. All stay inside whole-stage codegen."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tokens a CSV export leaves for a missing text value.
EXPORT_MISSING_TOKENS = ["", "NA", "null", "None"]
# Tokens the survey uses for an unknown text value in every column.
UNKNOWN_TOKENS = ["Unknown", "unknown"]
# Per-column placeholder codes for a missing text value.
COLUMN_MISSING_CODES = {"funder": ["0"], "installer": ["0", "-"], "wpt_name": ["24", "21"]}
# Latitude value that stands for 0 (unknown) in the survey.
LATITUDE_ZERO = -2e-08
# Columns whose zero is a placeholder for an unknown value.
ZERO_PLACEHOLDER_COLUMNS = ["longitude", "latitude", "gps_height", "population", "construction_year"]
# Anchor date for survey-date ages.
AGE_ANCHOR = "2022-12-31"


def nan_to_null(col: Column) -> Column:
    """Double NaN to SQL null (other values unchanged)."""
    return F.when(~F.isnan(col), col)


def null_if_in(col: Column, values: Iterable) -> Column:
    """Null where the value equals one of ``values`` exactly."""
    values = list(values)
    if not values:
        return col
    return F.when(~col.isin(values) | col.isNull(), col)


def text_placeholder_to_null(name: str, col: Column | None = None,
                             extra: Mapping[str, list] | None = None) -> Column:
    """Global unknown tokens plus the column's own codes become null."""
    col = F.col(name) if col is None else col
    codes = list(UNKNOWN_TOKENS) + list((extra or COLUMN_MISSING_CODES).get(name, []))
    return null_if_in(col, codes)


def numeric_placeholder_to_null(name: str, col: Column | None = None) -> Column:
    """Latitude -2e-08 reads as 0; then 0 becomes null in placeholder columns."""
    col = F.col(name) if col is None else col
    if name == "latitude":
        col = F.when(col == F.lit(LATITUDE_ZERO), F.lit(0.0)).otherwise(col)
    if name in ZERO_PLACEHOLDER_COLUMNS:
        return F.when(col != 0, col)
    return col


def parse_date(col: Column) -> Column:
    """Strict ``YYYY-MM-DD`` parse; anything else is null."""
    shaped = col.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(shaped, F.try_to_date(col, "yyyy-MM-dd"))


def days_before(col: Column, anchor: str = AGE_ANCHOR) -> Column:
    """Whole days from a ``YYYY-MM-DD`` text date to the anchor date."""
    return F.datediff(F.lit(anchor).cast("date"), parse_date(col))


def prefix_key(col: Column, width: int = 3) -> Column:
    """Drop '_', ' ' and '/', keep ``width`` characters, lower-case, wrap in '_'."""
    stripped = F.translate(col, "_ /", "")
    return F.when(col.isNotNull(),
                  F.concat(F.lit("_"), F.lower(F.substring(stripped, 1, width)), F.lit("_")))


def clip(col: Column, lower: float | None, upper: float | None) -> Column:
    """Clip into [lower, upper]; a missing bound is not applied; null stays null."""
    out = col
    if lower is not None:
        out = F.when(out < F.lit(lower), F.lit(lower)).otherwise(out)
    if upper is not None:
        out = F.when(out > F.lit(upper), F.lit(upper)).otherwise(out)
    return F.when(col.isNotNull(), out)


def as_level(col: Column, dtype: T.DataType) -> Column:
    """Render any value as exact text for level statistics.

    Booleans become 'true' / 'false'; doubles are normalised so that -0.0 and
    0.0 are one level and NaN is the level 'NaN'.
    """
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        d = col.cast("double")
        return F.when(F.isnan(d), F.lit("NaN")).otherwise((d + F.lit(0.0)).cast("string"))
    return col.cast("string")


def melt(df: DataFrame, ids: list[str], columns: list[str], value_type: str = "string",
         var_name: str = "column", value_name: str = "value") -> DataFrame:
    """Unpivot ``columns`` into (column, value) rows of one type."""
    casted = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in columns])
    return casted.unpivot(ids, columns, var_name, value_name)


def melt_levels(df: DataFrame, ids: list[str], columns: list[str],
                var_name: str = "column", value_name: str = "level") -> DataFrame:
    """Unpivot columns of any type into exact text levels."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [as_level(F.col(c), types[c]).alias(c) for c in columns]
    return df.select(*ids, *cols).unpivot(ids, columns, var_name, value_name)


def code_map(mapping: Mapping, key: Column) -> Column:
    """Look a value up in a small literal mapping; unmapped gives null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)
