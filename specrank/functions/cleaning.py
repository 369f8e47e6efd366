"""Column expressions that turn extracted page texts into typed values.

Every function is a ``Column -> Column`` built from native Spark functions,
so cleaning stays inside whole-stage code generation. ``on_error`` selects
between failing the job on a malformed value (``"fail"``, the catalogue
crawler's behaviour) and turning it into a null (``"null"``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a base-10 integer and as a decimal number.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Phrase the catalogue puts in front of every spec page title.
TITLE_PREFIX = "Dane techniczne"

# Path segments of the spec, fuel and rating page of an engine.
SPEC_SEGMENT = "dane-techniczne"
FUEL_SEGMENT = "spalanie"
RATING_SEGMENT = "oceny"

ON_ERROR_MODES = ("fail", "null")


def _check_mode(on_error: str) -> None:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def parse_error(cleaned: Column, kind: str) -> Column:
    """True when ``cleaned`` holds text that is not a value of ``kind``."""
    pattern = INTEGER_PATTERN if kind == "long" else DECIMAL_PATTERN
    ok = cleaned.rlike(pattern)
    if kind == "long":
        ok = ok & cleaned.try_cast("int").isNotNull()
    return (F.coalesce(cleaned, F.lit("")) != "") & ~F.coalesce(ok, F.lit(False))


def parse_typed(cleaned: Column, kind: str, on_error: str = "fail") -> Column:
    """Empty or null text gives null; otherwise a 32-bit integer or a double.

    Integers outside 32 bits are malformed, like any other unparsable text.
    """
    _check_mode(on_error)
    if kind not in ("long", "double"):
        raise ValueError(f"kind must be 'long' or 'double', got {kind!r}")
    if kind == "long":
        value = cleaned.try_cast("int").cast("long")
    else:
        value = cleaned.try_cast("double")
    err = parse_error(cleaned, kind)
    if on_error == "fail":
        return F.when(
            err, F.raise_error(F.concat(F.lit(f"malformed {kind} value: "), cleaned))
        ).otherwise(F.when(~err, value)).cast(kind)
    return F.when(~err, value).cast(kind)


def strip_unit(text: Column, unit: str) -> Column:
    """Remove every occurrence of ``unit``, then trim spaces."""
    return F.trim(F.replace(text, F.lit(unit), F.lit("")))


def decimal_comma(text: Column) -> Column:
    """Turn every ',' into '.'."""
    return F.translate(text, ",", ".")


def dash_to_null(text: Column) -> Column:
    """Remove every '-' and trim; a text that was only dashes becomes null."""
    return F.nullif(F.trim(F.replace(text, F.lit("-"), F.lit(""))), F.lit(""))


def token_at(text: Column, index: int, on_error: str = "null") -> Column:
    """The ``index``-th token (from 0) of ``text`` split on single spaces."""
    _check_mode(on_error)
    token = F.get(F.split(text, " "), index)
    if on_error == "fail":
        return F.when(
            (F.coalesce(text, F.lit("")) != "") & token.isNull(),
            F.raise_error(F.concat(F.lit(f"no token {index} in: "), text)),
        ).otherwise(token)
    return token


def year_range(text: Column, on_error: str = "null") -> Column:
    """Struct of ``year_from`` (token 1) and ``year_to`` (token 3, only when
    the text has exactly five tokens) of a production-years text."""
    tokens = F.split(F.trim(text), " ")
    start = token_at(F.trim(text), 1, on_error)
    end = F.when(F.size(tokens) == 5, F.get(tokens, 3))
    return F.struct(
        parse_typed(start, "long", on_error).alias("year_from"),
        parse_typed(end, "long", on_error).alias("year_to"),
    )


def clean_title(title: Column, phrase: str = TITLE_PREFIX) -> Column:
    """Remove every occurrence of the title prefix and trim."""
    return F.trim(F.replace(F.coalesce(title, F.lit("")), F.lit(phrase), F.lit("")))


def fuel_path(path: Column) -> Column:
    return F.replace(path, F.lit(SPEC_SEGMENT), F.lit(FUEL_SEGMENT))


def rating_path(path: Column) -> Column:
    """Rating page path: computed from the fuel path, as the crawler did."""
    return F.replace(fuel_path(path), F.lit(FUEL_SEGMENT), F.lit(RATING_SEGMENT))


def spec_path_of(path: Column) -> Column:
    """Spec page path of a fuel or rating page path."""
    return F.replace(
        F.replace(path, F.lit(FUEL_SEGMENT), F.lit(SPEC_SEGMENT)),
        F.lit(RATING_SEGMENT),
        F.lit(SPEC_SEGMENT),
    )


def sibling_urls(root: Column, path: Column) -> Column:
    """Struct of the spec, fuel and rating URLs of an engine path."""
    return F.struct(
        F.concat(root, path).alias("url"),
        F.concat(root, fuel_path(path)).alias("fuel_url"),
        F.concat(root, rating_path(path)).alias("rating_url"),
    )


def site_root(url: Column) -> Column:
    """Scheme and host of an absolute URL: the text before its third '/'."""
    return F.substring_index(url, "/", 3)


def site_path(url: Column) -> Column:
    """The site-relative path of an absolute URL, from its third '/' on."""
    root = site_root(url)
    return F.substring(url, F.length(root) + 1, 1 << 30)


def fail_if(condition: Column, message: Column) -> Column:
    """A filter condition that is true for good rows and fails the job on a
    row where ``condition`` holds; use as ``df.where(fail_if(...))``."""
    return F.when(F.coalesce(condition, F.lit(False)), F.raise_error(message)).otherwise(F.lit(True)).cast("boolean")
