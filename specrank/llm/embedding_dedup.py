"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors are rotated and split into blocks. Two vectors within squared
distance D of each other are within D / blocks in at least one block, so each
block is range-joined by itself under that budget. A block's space is halved
along its first axes; a vector goes to its own cell and, as a guest, to every
cell that a close partner may lie in. Vectors at home in a cell are compared
with all of it, guests with none of each other. Candidates are verified by their
exact cosine where they meet, and only counts and spanning links leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specrank.llm.graphs import in_tiles, local_roots, meetings
from specrank.operators.components import components
from specrank.session import ship_package, stored

MIN_COSINE = 0.98
BLOCKS = 6
TILE_ROWS = 1_500
# Cells are halved until they hold about this many vectors of a label.
CELL_ROWS = 500
ROWS_AT_ONCE = 10_000
SLACK = 1e-9


def rotation(dimensions: int, seed: int = 5) -> np.ndarray:
    """A random rotation, which spreads every difference over all blocks."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))[0]


class Subspaces:
    """Blocks of the rotated space, their cells and distance budgets."""

    def __init__(self, dimensions: int, halvings: int, min_cosine: float):
        self.turn = rotation(dimensions)
        self.blocks = [b for b in np.array_split(np.arange(dimensions), BLOCKS) if len(b)]
        self.budget = (2 - 2 * min_cosine) / len(self.blocks) + SLACK
        self.halvings = [min(halvings, len(b)) for b in self.blocks]

    def unit(self, vectors: np.ndarray) -> np.ndarray:
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def axes(self, rotated: np.ndarray, block: int) -> np.ndarray:
        return rotated[:, self.blocks[block][: self.halvings[block]]]

    def cells(self, rotated: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, cell, the row's own cell) for every cell that a row goes to.

        Crossing to another cell costs the squares of the axes crossed, and only
        vectors that can pay their share of the budget are guests.
        """
        x = self.axes(rotated, block)
        own = (x > 0) @ (1 << np.arange(x.shape[1]))
        row, cell, paid = np.arange(len(x)), own, np.zeros(len(x))
        for axis in range(x.shape[1]):
            cost = paid + x[row, axis] ** 2
            able = cost <= self.budget / 2 + SLACK
            row, paid = np.concatenate([row, row[able]]), np.concatenate([paid, cost[able]])
            cell = np.concatenate([cell, cell[able] ^ (1 << axis)])
        guest = paid <= self.share(np.bitwise_count(cell ^ own[row]))
        return row[guest], cell[guest], own[row[guest]]

    def share(self, crossed: np.ndarray) -> np.ndarray:
        """What one of two partners pays at most, by the number of axes between them.

        Across one axis the nearer one is at most half the distance from the border,
        a quarter of its square; across several its squares add up to at most half.
        """
        return self.budget / np.where(crossed == 1, 4, 2) + SLACK

    def first_block(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For pairs of rotated vectors, the first block within budget."""
        near = np.stack([((a[:, c] - b[:, c]) ** 2).sum(axis=1) <= self.budget for c in self.blocks])
        return np.where(near.any(axis=0), near.argmax(axis=0), -1)


def link_cell(table: pa.Table, min_cosine: float, halvings: int) -> tuple[np.ndarray, ...]:
    """Ids, weighted link counts and local roots of the linked vectors of one cell group."""
    table = table.sort_by("rep")
    vectors = np.array(table.column("vector").to_pylist(), dtype=np.float64)
    ids, copies, own_cell, tile = (
        table.column(c).to_numpy() for c in ("rep", "copies", "own_cell", "_tile")
    )
    block, cell, i, j = (table.column(c)[0].as_py() for c in ("block", "cell", "_i", "_j"))
    space = Subspaces(vectors.shape[1], halvings, min_cosine)
    units = space.unit(vectors)
    rotated = units @ space.turn
    left = np.flatnonzero(tile == i)
    right = np.flatnonzero(tile == j)
    at_home = own_cell == cell
    pairs = []
    for x, y in ((left[at_home[left]], right), (left[~at_home[left]], right[at_home[right]])):
        a, b = np.nonzero(units[x] @ units[y].T >= min_cosine)
        pairs.append((x[a], y[b]))
    a, b = map(np.concatenate, zip(*pairs, strict=True))
    if i == j:
        a, b = a[a < b], b[a < b]
    # One of the two must be at home here; partners who could also meet in the
    # other's home meet in the lower cell. Every pair counts in one block only.
    home_a, home_b = at_home[a], at_home[b]
    guest = np.where(home_a, b, a)
    host = np.where(home_a, a, b)
    x = space.axes(rotated, block)
    crossed = (x[guest] > 0) != (x[host] > 0)
    host_pays = np.where(crossed, x[host] ** 2, 0).sum(axis=1) <= space.share(crossed.sum(axis=1))
    here = (home_a & home_b) | ((home_a | home_b) & ~(host_pays & (own_cell[guest] < cell)))
    here &= space.first_block(rotated[a], rotated[b]) == block
    a, b = a[here], b[here]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    root = local_roots(len(ids), a, b)
    linked = np.flatnonzero(links)
    return ids[linked], links[linked].astype(np.int64), ids[root[linked]]


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``min_cosine``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Returns one row per vector: ``vec_id``, ``n_links``,
    ``component_id`` (smallest id it reaches over links) and ``kept`` (it is that
    one). Null labels, null, empty or zero vectors and those with null or
    non-finite components link with nothing, nor do vectors of unequal length.
    """
    ship_package(vectors.sparkSession)
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists(value, lambda x: x != 0), F.lit(False))
    # Adding zero turns a negative zero into a positive one, so equal vectors group.
    rows = vectors.select(
        "vec_id", "label", F.when(usable, F.transform(value, lambda x: x + F.lit(0.0))).alias("vector")
    )
    equal = stored(
        rows.where("vector is not null")
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    largest = equal.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    halvings = max(1, round(math.log2(max(2, largest / CELL_ROWS))))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lengths = np.array([len(v) for v in b.column("vector").to_pylist()])
            for n in np.unique(lengths):
                same = b.filter(pa.array(lengths == n))
                values = np.array(same.column("vector").to_pylist(), dtype=np.float64)
                space = Subspaces(int(n), halvings, min_cosine)
                rotated = space.unit(values) @ space.turn
                for block in range(len(space.blocks)):
                    row, cell, own = space.cells(rotated, block)
                    for at in range(0, len(row), ROWS_AT_ONCE):
                        some = slice(at, at + ROWS_AT_ONCE)
                        part = same.take(pa.array(row[some]))
                        size = part.num_rows
                        numbers = [np.full(size, n), np.full(size, block), cell[some], own[some]]
                        yield pa.RecordBatch.from_arrays(
                            [*part.columns, *(pa.array(x.astype(np.int64)) for x in numbers)],
                            [*part.schema.names, "dimensions", "block", "cell", "own_cell"],
                        )

    kinds = {f.name: f.dataType.simpleString() for f in equal.schema}
    schema = ", ".join(f"{c} {k}" for c, k in kinds.items())
    dealt = equal.mapInArrow(
        spread, schema + ", dimensions long, block long, cell long, own_cell long"
    )
    bucket = ["label", "dimensions", "block", "cell"]

    def link(table: pa.Table) -> pa.Table:
        found = [link_cell(t, min_cosine, halvings) for t in meetings(table, bucket)]
        return pa.table(
            [pa.array(np.concatenate([[], *c]).astype(np.int64)) for c in zip(*found, strict=True)]
            or [pa.array([], pa.int64())] * 3,
            ["rep", "links", "root"],
        )

    found = stored(
        in_tiles(dealt, bucket, "rep", TILE_ROWS)
        .groupBy("_slot")
        .applyInArrow(link, "rep long, links long, root long"),
        "vector-links",
    )
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = components(found.select("rep", "root")).withColumnRenamed("node", "rep")
    classes = stored(
        equal.join(links, "rep", "left").join(groups, "rep", "left").where("copies > 1 or links > 0"),
        "vector-classes",
    )
    component = F.coalesce("component", "rep", "vec_id")
    return rows.join(classes, ["label", "vector"], "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
