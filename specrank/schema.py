"""The car record: 22 fields, their Spark types and their JSON spelling.

Inside the engine every field is snake_case. JSON Lines files and report
headers use the catalogue's hyphenated spelling (``year-from``,
``fuel-avg``); ``json_key`` converts between the two.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 record fields in record order, with their types.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("url", T.StringType()),
    ("name", T.StringType()),
    ("doors", T.LongType()),
    ("seats", T.LongType()),
    ("length", T.LongType()),
    ("width", T.LongType()),
    ("height", T.LongType()),
    ("trunk", T.LongType()),
    ("year_from", T.LongType()),
    ("year_to", T.LongType()),
    ("cc", T.LongType()),
    ("fuel", T.StringType()),
    ("hp", T.LongType()),
    ("vmax", T.LongType()),
    ("acc", T.DoubleType()),
    ("weight", T.LongType()),
    ("fuel_reports_count", T.LongType()),
    ("fuel_avg", T.DoubleType()),
    ("lpg_fuel_avg", T.DoubleType()),
    ("lpg_reports_count", T.LongType()),
    ("rating_count", T.LongType()),
    ("rating", T.DoubleType()),
]

RECORD_COLUMNS: list[str] = [name for name, _ in RECORD_FIELDS]

RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_FIELDS])

# Fields that come from the spec page (fields 1-16), the fuel page (17-20)
# and the rating page (21-22).
SPEC_COLUMNS = RECORD_COLUMNS[:16]
FUEL_COLUMNS = RECORD_COLUMNS[16:20]
RATING_COLUMNS = RECORD_COLUMNS[20:]


def json_key(column: str) -> str:
    """The hyphenated key a record field has in JSON Lines files."""
    return column.replace("_", "-")


JSON_RECORD_SCHEMA = T.StructType(
    [T.StructField(json_key(n), t, True) for n, t in RECORD_FIELDS]
)
