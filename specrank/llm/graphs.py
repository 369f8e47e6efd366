"""Large groups compared in tiles, and the links found within them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specrank.session import stored



def in_tiles(
    rows: DataFrame, bucket: list[str], id_column: str, tile_rows: int, weight: str | None = None
) -> DataFrame:
    """Deal every bucket into tiles and repeat its rows for each pair of tiles.

    Every pair of a bucket's rows meets in exactly one (``bucket``, ``_i``,
    ``_j``): across two tiles where ``_i < _j``, within one where they are equal.
    ``_tile`` is a row's own tile. ``_slot`` puts small ones together, so that a
    group by it holds a few thousand rows, however large or small the buckets
    are. Buckets of one row are left out. ``weight`` names a column that says how
    many ordinary rows a large one counts for.
    """
    size = F.sum(weight) if weight else F.count("*")
    sizes = rows.groupBy(*bucket).agg(F.count("*").alias("_rows"), size.alias("_n")).where("_rows > 1")
    sizes = stored(sizes.drop("_rows"), "bucket-sizes")
    tiles = F.ceil(F.col("_n") / tile_rows).cast("int")
    dealt = sizes.agg(F.sum(F.col("_n") * tiles)).first()[0] or 0
    return (
        rows.join(sizes, bucket)
        .withColumn("_tile", F.pmod(F.xxhash64(id_column), tiles).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .withColumn("_i", F.least("_tile", "_other"))
        .withColumn("_j", F.greatest("_tile", "_other"))
        .withColumn("_slot", F.pmod(F.xxhash64(*bucket, "_i", "_j"), F.lit(dealt // tile_rows + 1)))
        .drop("_n", "_other")
    )


def meetings(table: pa.Table, bucket: list[str]) -> Iterator[pa.Table]:
    """Split a slot's rows by bucket and pair of tiles."""
    keys = [*bucket, "_i", "_j"]
    table = table.sort_by([(k, "ascending") for k in keys]).combine_chunks()
    change = np.zeros(max(0, len(table) - 1), dtype=bool)
    for k in keys:
        values = table.column(k).to_numpy()
        change |= values[1:] != values[:-1]
    bounds = [0, *(np.flatnonzero(change) + 1).tolist(), len(table)]
    for start, end in zip(bounds, bounds[1:], strict=False):
        if end - start > 1:
            yield table.slice(start, end - start)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` points the smallest index it reaches over links (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
