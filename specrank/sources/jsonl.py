"""JSON Lines and Parquet record files.

Records are written one JSON object per line with the hyphenated keys and
nulls written out. Reading parses each line with the declared record
schema (no inference pass over the data) and flags corrupt lines: cut-off
or merged lines, values of the wrong JSON type, or text around the object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specrank.schema import JSON_RECORD_SCHEMA, RECORD_COLUMNS, RECORD_FIELDS, json_key
from specrank.sources.versioned import current_path, current_version, write_version

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(JSON_RECORD_SCHEMA.fields + [T.StructField(_CORRUPT, T.StringType())])

# Types, as Spark names them, that the values of each kind of field may have.
_ALLOWED_TYPES = {"string": "STRING", "bigint": "BIGINT", "double": "BIGINT|DOUBLE|DECIMAL.*"}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def to_json_columns(records: DataFrame) -> DataFrame:
    """Record columns renamed to their hyphenated JSON keys, in record order."""
    return records.select(*[F.col(c).alias(json_key(c)) for c in RECORD_COLUMNS])


def json_lines(records: DataFrame) -> DataFrame:
    """One JSON text per record (column ``line``), nulls written out."""
    js = to_json_columns(records)
    return js.select(F.to_json(F.struct(*js.columns), {"ignoreNullFields": "false"}).alias("line"))


_JSON_OPTIONS = {"ignoreNullFields": "false", "encoding": "UTF-8"}


def write_jsonl(records: DataFrame, path: str) -> None:
    """Write records as UTF-8 JSON Lines with hyphenated keys and nulls to a
    new folder ``path`` (which must not exist).

    Spark's file commit protocol publishes the files only when the whole
    job succeeds, so a failed or restarted run never leaves partial output.
    """
    to_json_columns(records).write.mode("errorifexists").options(**_JSON_OPTIONS).json(path)


def replace_jsonl(records: DataFrame, folder: str) -> str:
    """Replace the JSON Lines output kept in ``folder``; returns its path.

    The records become the folder's next version; readers of the current
    version switch to it once the write has committed, and earlier output
    is never deleted.
    """
    n = write_version(to_json_columns(records), folder, fmt="json", options=_JSON_OPTIONS)
    return current_path(folder, n)


def read_jsonl_text(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a JSON Lines folder, as column ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def one_json_object(text: Column) -> Column:
    """The keys and values of a text that is exactly one JSON object, else null.

    A map of variants. A key that the object repeats is in it several times, in
    the order written. Only a value that repeats a key inside itself isn't read.
    """
    # The text is read as the first of two objects. The second holds the text's own
    # hash, so it is where it belongs only if the text is one object and nothing else.
    mark = F.xxhash64(text).cast("string")
    both = F.concat(F.lit("["), text, F.lit(',{"end":'), mark, F.lit("}]"))
    objects = F.from_json(both, "array<map<string,variant>>", _STRICT_JSON)

    def first_of_two(found: Column) -> Column:
        end = F.variant_get(F.try_element_at(F.get(found, 1), F.lit("end")), "$", "string")
        return F.when((F.size(found) == 2) & (end == mark), F.get(found, 0))

    return F.get(F.transform(F.array(objects), first_of_two), 0)


def parse_record_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``corrupt`` and the 22 snake_case record fields parsed from a line.

    A line is well-formed when it is exactly one JSON object whose known
    keys hold values of their declared types (or null); missing keys give
    nulls and unknown keys are ignored. Of a repeated key the last value
    counts. All fields are null on a corrupt line.
    """
    text = F.col(line_col)
    parsed = F.from_json(
        text, _PARSE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}
    )

    def as_declared(entry: Column) -> Column:
        fits = F.lit(True)
        for kind, allowed in _ALLOWED_TYPES.items():
            keys = [json_key(n) for n, t in RECORD_FIELDS if t.simpleString() == kind]
            found = F.schema_of_variant(entry["value"]).rlike(f"^(VOID|{allowed})$")
            fits = F.when(entry["key"].isin(keys), found).otherwise(fits)
        return fits

    # The object is an array's only element here, so that it is parsed once for all
    # fields, also where Spark copies this test into a filter.
    good = F.exists(
        F.array(one_json_object(text)), lambda o: o.isNotNull() & F.forall(F.map_entries(o), as_declared)
    )
    with_parsed = lines.withColumn("_j", parsed).withColumn("corrupt", ~F.coalesce(good, F.lit(False)))
    fields = [
        F.when(~F.col("corrupt"), F.col("_j")[json_key(n)]).cast(t).alias(n) for n, t in RECORD_FIELDS
    ]
    return with_parsed.select(*[c for c in lines.columns], "corrupt", *fields)


def jsonl_scan(lines: DataFrame) -> DataFrame:
    """Every stored line with its corrupt flag and parsed record fields."""
    return parse_record_lines(lines).select(
        "line_id", "crawl_id", "line_no", "corrupt", *RECORD_COLUMNS
    )


def well_formed(scanned: DataFrame) -> DataFrame:
    return scanned.where(~F.col("corrupt"))


def read_jsonl_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of a JSON Lines folder written by ``write_jsonl``."""
    return parse_record_lines(read_jsonl_text(spark, path)).where(~F.col("corrupt")).select(*RECORD_COLUMNS)


def json_to_parquet(
    scanned: DataFrame,
    target: str,
    quarantine: str,
    overwrite: bool = False,
    extra: list[str] | None = None,
) -> str:
    """Write well-formed records as an unpartitioned Parquet table.

    ``target`` and ``quarantine`` are versioned folders: the table and the
    corrupt lines (``crawl_id``, ``line_no``, text) are written as their
    next version. The job fails when ``target`` already holds a version,
    unless ``overwrite`` is set, in which case the new version replaces it
    for readers. Returns the path of the written table.
    """
    spark = scanned.sparkSession
    if current_version(spark, target) is not None and not overwrite:
        raise FileExistsError(f"{target} already holds a table; pass overwrite=True to replace it")
    keys = list(extra if extra is not None else ["crawl_id", "line_no"])
    good = scanned.where(~F.col("corrupt")).select(*keys, *RECORD_COLUMNS)
    n = write_version(good, target)
    bad = scanned.where(F.col("corrupt")).select(*keys, F.col("line").alias("text"))
    write_version(bad, quarantine)
    return current_path(target, n)


def corrupt_flag() -> Column:
    return F.col("corrupt")
