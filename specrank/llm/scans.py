"""Running sums and list ranking over tables of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specrank.session import ship_package, stored

# A list this short is walked on the driver.
WALKED_AT_ONCE = 20_000


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _sums_in_order(groups: np.ndarray, values: np.ndarray, last: int | None, carried: np.ndarray) -> np.ndarray:
    """Inclusive sums of the columns of ``values`` that start anew with each group.

    ``carried`` is added to the first group if that is ``last``.
    """
    total = np.cumsum(values, axis=0, dtype=np.uint64)
    first = np.concatenate([[True], groups[1:] != groups[:-1]])
    starts = np.flatnonzero(first)
    before = total[starts] - values[starts]
    if last is not None and groups[0] == last:
        before[0] -= carried
    return total - before[np.cumsum(first) - 1]


def running_sums(rows: DataFrame, group: str, order: list[str], sums: list[str]) -> DataFrame:
    """Replace the long columns ``sums`` by their running sums within each group.

    A group's rows are taken by ``order`` and each row counts in its own sum; a
    column ``<name>_before`` leaves it out. ``group`` is a long column without
    nulls. Sums wrap around at 64 bits, so that hashes can be summed. Rows are
    dealt out by ranges, also those of one group: each task sums its own range and
    then adds what the ranges before it held of the group that they share. Only one
    total for each range meets on the driver.
    """
    ship_package(rows.sparkSession)
    before = [f"{c}_before" for c in sums]
    summed = [*sums, *before]
    schema = ", ".join([_ddl(rows), *(f"`{c}` long" for c in before)])

    def numbers(b: pa.RecordBatch, names: list[str]) -> np.ndarray:
        return np.stack([b.column(c).to_numpy(zero_copy_only=False).view(np.uint64) for c in names], axis=1)

    def with_numbers(b: pa.RecordBatch, values: np.ndarray) -> dict[str, pa.Array]:
        found = {c: pa.array(np.ascontiguousarray(values[:, k]).view(np.int64)) for k, c in enumerate(summed)}
        return dict(zip(b.schema.names, b.columns, strict=True)) | found

    def within_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        last, carried, seen = None, np.zeros(len(sums), np.uint64), 0
        for b in batches:
            if b.num_rows:
                groups, own = b.column(group).to_numpy(zero_copy_only=False), numbers(b, sums)
                total = _sums_in_order(groups, own, last, carried)
                last, carried = int(groups[-1]), total[-1].copy()
                columns = with_numbers(b, np.concatenate([total, total - own], axis=1))
                columns["_range"] = pa.array(np.full(b.num_rows, part, np.int64))
                columns["_place"] = pa.array(np.arange(seen, seen + b.num_rows))
                seen += b.num_rows
                yield pa.RecordBatch.from_pydict(columns)

    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    local = stored(ordered.mapInArrow(within_range, f"{schema}, _range long, _place long"), "range-sums")
    ranges = local.groupBy("_range").agg(
        F.min(group).alias("first"), F.max_by(F.struct(group, *sums), "_place").alias("last")
    )
    carries: dict[int, tuple[int, np.ndarray]] = {}
    group_before, total = None, np.zeros(len(sums), np.uint64)
    for r in sorted(ranges.collect()):
        own = np.array(r["last"][1:], np.int64).view(np.uint64)
        if r["first"] == group_before:
            carries[r["_range"]] = (group_before, total)
        total = own + total if r["last"][0] == group_before else own
        group_before = r["last"][0]

    def with_earlier_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            groups, parts = (b.column(c).to_numpy(zero_copy_only=False) for c in (group, "_range"))
            values = numbers(b, summed)
            for part in np.unique(parts).tolist():
                if part in carries:
                    owner, more = carries[part]
                    values[(parts == part) & (groups == owner)] += np.tile(more, 2)
            columns = with_numbers(b, values)
            yield pa.RecordBatch.from_pydict({c: columns[c] for c in b.schema.names[:-2]})

    return local.mapInArrow(with_earlier_ranges, schema)


def list_ranks(links: DataFrame) -> DataFrame:
    """Place (``rank``, from 0) of every element of a linked list.

    ``links`` has the long columns ``element`` and ``next``; the last element's
    next is null, and element 0 is the first. In each round a random quarter of the
    elements, no two of them neighbours, is taken up by the elements before them,
    until the list is short enough to be walked. Then the rounds are undone, and
    every element gets its place from the one that took it up. A round is one
    join with unique keys, so no task gets more than its share.
    """
    alive = stored(links.select("element", "next", F.lit(1).cast("long").alias("length")), "list")
    taken = []
    while alive.count() > WALKED_AT_ONCE:
        heads = (F.xxhash64(F.lit(len(taken)), "element") % 2 == 0) | (F.col("element") == 0)
        after = alive.where(~heads).select(
            F.col("element").alias("gone"), F.col("next").alias("gone_next"), F.col("length").alias("gone_length")
        )
        met = stored(alive.where(heads).join(after, F.col("next") == F.col("gone"), "full"), "list-round")
        both = F.col("element").isNotNull() & F.col("gone").isNotNull()
        taken.append(met.where(both).select("element", "gone", "length"))
        alive = met.select(
            F.coalesce("element", "gone").alias("element"),
            F.when(F.col("gone").isNull(), F.col("next")).otherwise(F.col("gone_next")).alias("next"),
            (F.coalesce("length", F.lit(0)) + F.coalesce("gone_length", F.lit(0))).alias("length"),
        )
    rest = {r["element"]: (r["next"], r["length"]) for r in alive.collect()}
    walked, element, rank = [], 0 if rest else None, 0
    while element is not None:
        walked.append((element, rank))
        element, length = rest[element]
        rank += length
    ranks = links.sparkSession.createDataFrame(walked, "element long, rank long")
    for step in reversed(taken):
        own = F.struct("element", "rank")
        other = F.struct(F.col("gone").alias("element"), (F.col("rank") + F.col("length")).alias("rank"))
        both = F.when(F.col("gone").isNull(), F.array(own)).otherwise(F.array(own, other))
        ranks = stored(ranks.join(step, "element", "left").select(F.inline(both)), "list-ranks")
    return ranks
