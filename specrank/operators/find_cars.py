"""Find cars by names that may be misspelled.

An inverted index holds every name under all pairs of its quarters. Two edits change
at most two quarters, so the other two are in the search text as they are, moved by
the edits before them. Only names that share such a pair with a search are compared
with it.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_EDITS = 2
# Polish letters and what they are read as.
ACCENTED, PLAIN = "ąćęłńóśźż", "acelnoszz"


def plain_name(name: Column) -> Column:
    """The name in lower case, without Polish accents and needless white space."""
    return F.trim(F.regexp_replace(F.translate(F.lower(name), ACCENTED, PLAIN), r"(?U)\s+", " "))


def _placements() -> list[tuple[int, int, int, int, int]]:
    """Where two unchanged quarters of a name can be after at most two edits.

    Each entry has the two quarters, how far either has moved, and how much longer the
    text has become. Two edits within one quarter move the others like one edit in each
    quarter of the same half, so they need no entries of their own.
    """
    found = set()
    for kept in combinations(range(4), 2):
        changed = [q for q in range(4) if q not in kept]
        for longer in product((-1, 0, 1), repeat=2):
            moved = [sum(n for q, n in zip(changed, longer, strict=True) if q < k) for k in kept]
            found.add((*kept, *moved, sum(longer)))
    return sorted(found)


def quarter_pairs(texts: DataFrame, text: str, placements: list[tuple[int, int, int, int, int]]) -> DataFrame:
    """Add ``key``, a hash of two quarters that a name has if ``text`` came from it by edits.

    There is one row for each text and placement.
    """
    fields = ["first", "second", "first_moved", "second_moved", "longer"]
    places = F.array(*[F.struct(*[F.lit(v).alias(f) for f, v in zip(fields, p, strict=True)]) for p in placements])
    length = F.length(text) - F.col("place.longer")

    def quarter(n: Column, moved: Column) -> Column:
        start, end = (F.floor(length * k / 4).cast("int") for k in (n, n + 1))
        return F.substring(text, start + moved + 1, end - start)

    pair = [quarter(F.col(f"place.{n}"), F.col(f"place.{n}_moved")) for n in ("first", "second")]
    key = F.xxhash64(length, "place.first", "place.second", *pair)
    return texts.withColumn("place", F.explode(places)).withColumn("key", key).drop("place")


def find_cars(searches: DataFrame, cars: DataFrame) -> DataFrame:
    """The names that take the fewest edits to reach from each search text.

    ``searches`` has a column ``search``. An edit inserts, deletes or replaces one
    character; names are compared in plain form (see ``plain_name``). Returns
    ``search``, ``name`` (plain), ``edits`` and ``cars``, the number of URLs of that
    name: all names that tie, but none beyond two edits. Repeated searches count
    once. Empty names and searches are left out.
    """
    names = (
        cars.select(plain_name(F.col("name")).alias("name"), "url").where("name <> ''")
        .groupBy("name").agg(F.count_distinct("url").alias("cars"))
    )
    wanted = searches.select("search", plain_name(F.col("search")).alias("wanted")).where("wanted <> ''").distinct()
    unmoved = [(*kept, 0, 0, 0) for kept in combinations(range(4), 2)]
    index = quarter_pairs(names, "name", [(*kept, 0, 0, 0) for kept in combinations(range(4), 2)])
    lookups = quarter_pairs(wanted.select("wanted").distinct(), "wanted", _placements())
    edits = F.levenshtein("wanted", "name", MOST_EDITS)
    # Spark would judge the keys by the size of the files they come from and broadcast them.
    met = lookups.hint("merge").join(index, "key").select("wanted", "name", "cars", edits.alias("edits")).where("edits >= 0").distinct()
    fewest = F.min("edits").over(Window.partitionBy("wanted"))
    return (
        met.withColumn("fewest", fewest).where("edits = fewest").join(wanted, "wanted")
        .select("search", "name", F.col("edits").cast("long").alias("edits"), "cars")
    )
