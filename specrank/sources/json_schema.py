"""The schema that raw JSON Lines really have, and the table it gives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specrank.sources.jsonl import one_json_object
from specrank.sources.versioned import write_version

CORRUPT_FIELD = "_corrupt_record"


def last_values(record: Column) -> Column:
    """The object's entries, of a repeated key only the last one."""
    entries = F.map_entries(record)
    last = F.filter(
        entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"])
    )
    repeats = F.size(F.array_distinct(F.map_keys(record))) < F.size(record)
    return F.when(repeats, last).otherwise(entries)


def infer_json_schema(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``field``, ``type``, ``lines`` and ``nulls`` of every top-level key.

    ``type`` covers all non-null values of a key: bigint, double, boolean, array
    or object if all are such, string otherwise. Lines that aren't exactly one
    JSON object are counted in a row named ``_corrupt_record``.
    """
    parsed = lines.select(one_json_object(F.col(line_col)).alias("record"))
    pairs = parsed.where("record is not null").select(F.explode(last_values(F.col("record"))).alias("pair"))
    kinds = pairs.select(F.col("pair.key").alias("field"), F.schema_of_variant("pair.value").alias("kind"))
    of_type = {
        "bigint": F.col("kind") == "BIGINT",
        "double": F.col("kind").rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"),
        "boolean": F.col("kind") == "BOOLEAN",
        "array": F.col("kind").startswith("ARRAY<"),
        "object": F.col("kind").startswith("OBJECT<"),
    }
    counts = kinds.groupBy("field").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("kind") == "VOID").alias("nulls"),
        *[F.count_if(test).alias(f"n_{name}") for name, test in of_type.items()],
    )
    filled = F.col("lines") - F.col("nulls")
    inferred = F.lit("string")
    for name in reversed(of_type):
        inferred = F.when((filled > 0) & (F.col(f"n_{name}") == filled), name).otherwise(inferred)
    corrupt = parsed.agg(F.count_if(F.col("record").isNull()).alias("lines")).where("lines > 0")
    return counts.select("field", inferred.alias("type"), "lines", "nulls").unionByName(
        corrupt.select(F.lit(CORRUPT_FIELD).alias("field"), F.lit("string").alias("type"), "lines", F.lit(0).cast("long").alias("nulls"))
    )


def write_with_schema(lines: DataFrame, fields: DataFrame, table: str, line_col: str = "line") -> int:
    """Write the readable lines as the next version of the Parquet ``table``.

    ``fields`` is the result of ``infer_json_schema``. Arrays and objects are
    kept as JSON text. Parquet readers ignore case, so of keys that differ only
    in case the later ones get a number.
    """
    columns, taken = [], set()
    values = F.col("values")
    for r in sorted(fields.where(F.col("field") != CORRUPT_FIELD).collect(), key=lambda r: r["field"]):
        name, n = r["field"], 2
        while name.lower() in taken:
            name, n = f"{r['field']}_{n}", n + 1
        taken.add(name.lower())
        kind = r["type"] if r["type"] in ("bigint", "double", "boolean") else "string"
        columns.append(F.try_element_at(values, F.lit(r["field"])).try_cast(kind).alias(name))
    readable = lines.where(one_json_object(F.col(line_col)).isNotNull())
    texts = F.map_from_entries(last_values(F.from_json(line_col, "map<string,string>")))
    return write_version(readable.select(texts.alias("values")).select(*columns), table)
