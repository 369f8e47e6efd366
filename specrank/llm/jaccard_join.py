"""N-gram Jaccard join by chosen paths.

A run sends every shingle set down one path: at each step the path so far picks
one of the set's sampled tokens (its smallest under one of many hash orders),
and the token picks the branch. Similar sets often pick alike, so they end in
the same small bucket, where sketches are compared by brute force. Runs are
repeated until two sets at the threshold share a bucket with the target recall.
Candidates are then joined exactly on their full shingle sets.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specrank.llm.common import smaller_batches, whole_text, with_row_keys
from specrank.llm.graphs import in_tiles, local_roots, meetings
from specrank.llm.words import STEP, scramble, shingle_set, word_hashes
from specrank.operators.components import components
from specrank.session import ship_package, stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
TARGET_RECALL = 0.995
PATH_LENGTH = 6
TOKENS = 96
# More leaves than this for each text would be too many to store.
MOST_RUNS = 100_000
# Sketches err by 0.04 at the threshold; candidates may look this much less alike.
SKETCH_MARGIN = 0.2
TILE_ROWS = 1_000
# A text counts as one more row of a tile for each so many words.
ROW_WORDS = 2_000
# Up to so many candidates are sent to where the texts are, instead of the texts to them.
MOST_SENT = 2_000_000
TEXTS_AT_ONCE = 200

MULTIPLIERS = scramble(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def runs_needed(similarity: float, recall: float) -> int:
    """Runs after which a pair at ``similarity`` has met with probability ``recall``.

    All runs pick from the same sampled tokens, so how many of these the pair
    shares decides its chance in every run.
    """
    shared = np.arange(TOKENS + 1)
    chance = np.array([math.comb(TOKENS, k) * similarity**k * (1 - similarity) ** (TOKENS - k) for k in shared.tolist()])
    apart = 1 - (shared / TOKENS) ** PATH_LENGTH
    runs = range(1, MOST_RUNS + 1)
    found = bisect.bisect_left(runs, True, key=lambda n: bool(chance @ apart**n <= 1 - recall))
    if found == len(runs):
        raise ValueError(f"a recall of {recall} at similarity {similarity} takes more than {MOST_RUNS} runs")
    return runs[found]


def sampled_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest token of each non-empty set under each of the hash orders."""
    flat = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    return np.stack([np.minimum.reduceat(flat * m, starts) for m in MULTIPLIERS], axis=1)


def paths(tokens: np.ndarray, runs: int) -> np.ndarray:
    """The leaf each set reaches in each run."""
    leaf = np.tile(scramble(np.arange(1, runs + 1, dtype=np.uint64)), (len(tokens), 1))
    rows = np.arange(len(tokens))[:, None]
    for _ in range(PATH_LENGTH):
        choice = (leaf % np.uint64(TOKENS)).astype(np.int64)
        leaf = scramble(leaf * STEP + tokens[rows, choice])
    return leaf


def sketch(docs: DataFrame, runs: int) -> DataFrame:
    """Per text with words: a digest of its shingle set, a sketch and its leaves."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                b = whole.slice(at, TEXTS_AT_ONCE)
                hashes, bounds = word_hashes(b.column("text"))
                filled = np.flatnonzero(np.diff(bounds))
                if not len(filled):
                    continue
                sets = [shingle_set(hashes[bounds[i] : bounds[i + 1]], SHINGLE_WORDS) for i in filled]
                tokens = sampled_tokens(sets)
                digest = [np.array([s.sum(), scramble(s).sum(), len(s)], np.uint64).tobytes() for s in sets]
                short = (tokens >> np.uint64(48)).astype("<u2")
                yield pa.RecordBatch.from_arrays(
                    [
                        b.column("doc_id").take(pa.array(filled)),
                        pa.array(digest, pa.binary()),
                        pa.array([r.tobytes() for r in short], pa.binary()),
                        pa.array(list(paths(tokens, runs).view(np.int64)), pa.list_(pa.int64())),
                        pa.array(1 + np.diff(bounds)[filled] // ROW_WORDS),
                    ],
                    ["doc_id", "shingles", "sketch", "leaves", "weight"],
                )

    texts = docs.select("doc_id", whole_text().alias("text"))
    return texts.mapInArrow(
        read, f"doc_id {id_type}, shingles binary, sketch binary, leaves array<long>, weight long"
    )


def alike_in_bucket(table: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Candidates of one bucket, each with the smallest one it hangs together with."""
    table = table.sort_by("rep")
    ids, tile = table.column("rep").to_numpy(), table.column("_tile").to_numpy()
    tokens = np.frombuffer(b"".join(table.column("sketch").to_pylist()), "<u2").reshape(len(ids), TOKENS)
    left, right = (np.flatnonzero(tile == table.column(c)[0].as_py()) for c in ("_i", "_j"))
    links = []
    for i in left:
        same = (tokens[right] == tokens[i]).sum(axis=1)
        near = right[same >= least * TOKENS]
        links.append((np.full(len(near), i), near))
    a, b = (np.concatenate([np.zeros(0, int), *c]) for c in zip(*links, strict=True)) if links else ([], [])
    root = local_roots(len(ids), np.asarray(a, int), np.asarray(b, int))
    hung = np.flatnonzero(root != np.arange(len(ids)))
    return ids[hung], ids[root[hung]]


def shared_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each left set shares with each right one."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[column] > 1
    owner, column = owner[common], column[common]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(left), len(right)), np.float32)
    width = max(1, 5_000_000 // max(1, len(sets)))
    start = 0
    while start < len(column):
        first = column[start]
        end = int(np.searchsorted(column, first + width))
        block = np.zeros((len(sets), int(column[end - 1] - first) + 1), np.float32)
        block[owner[start:end], column[start:end] - first] = 1
        total += block[left] @ block[right].T
        start = end
    return total


def join_exactly(table: pa.Table, least: float) -> tuple[np.ndarray, ...]:
    """Ids, weighted link counts and local roots of the linked texts of one component."""
    table = table.sort_by("rep")
    ids, copies, tile = (table.column(c).to_numpy() for c in ("rep", "copies", "_tile"))
    hashes, bounds = word_hashes(table.column("text").combine_chunks())
    sets = [shingle_set(hashes[s:e], SHINGLE_WORDS) for s, e in zip(bounds, bounds[1:], strict=False)]
    sizes = np.array([len(s) for s in sets])
    i, j = (table.column(c)[0].as_py() for c in ("_i", "_j"))
    left, right = np.flatnonzero(tile == i), np.flatnonzero(tile == j)
    if not len(left) or not len(right):
        return ids[:0], copies[:0], ids[:0]
    shared = shared_counts(sets, left, right)
    enough = least / (1 + least) * (sizes[left][:, None] + sizes[right][None, :])
    a, b = np.nonzero(shared >= enough - 1e-6)
    a, b = left[a], right[b]
    if i == j:
        a, b = a[a < b], b[a < b]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    root = local_roots(len(ids), a, b)
    linked = np.flatnonzero(links)
    return ids[linked], links[linked].astype(np.int64), ids[root[linked]]


def _columns(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    parts = zip(*found, strict=True) if found else [()] * len(names)
    return pa.table([pa.array(np.concatenate([np.zeros(0, np.int64), *p])) for p in parts], names)


def jaccard_join(
    docs: DataFrame, min_similarity: float = MIN_SIMILARITY, recall: float = TARGET_RECALL
) -> DataFrame:
    """Link documents whose sets of five-word shingles have at least this similarity.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored. Returns one row per document: ``doc_id``, ``n_links`` (other
    documents linked directly), ``class_id`` (smallest id reached over links) and
    ``kept`` (it is that one). Documents with equal shingle sets are joined as one
    and counted each. A text of one to four words is one shingle; null and empty
    texts link with nothing. Repeated rows count as copies.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with smaller_batches(docs.sparkSession):
        sketches = stored(sketch(docs, runs_needed(min_similarity, recall)), "shingle-sketches")
    distinct = stored(
        sketches.groupBy("shingles", "sketch", "leaves").agg(
            F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.max("weight").alias("weight")
        ),
        "distinct-shingle-sets",
    )

    def candidates(table: pa.Table) -> pa.Table:
        least = min_similarity - SKETCH_MARGIN
        return _columns([alike_in_bucket(t, least) for t in meetings(table, ["leaf"])], ["rep", "root"])

    # Leaves differ between runs, so a leaf alone names its bucket. Sketches
    # follow only the few sets that share a leaf with another one.
    leaves = distinct.select("rep", F.explode("leaves").alias("leaf"))
    shared = stored(leaves.groupBy("leaf").count().where("count > 1").select("leaf"), "shared-leaves")
    met = leaves.join(shared, "leaf").join(distinct.select("rep", "sketch"), "rep")
    near = stored(
        in_tiles(met, ["leaf"], "rep", TILE_ROWS)
        .groupBy("_slot")
        .applyInArrow(candidates, "rep long, root long"),
        "jaccard-candidates",
    )
    groups = stored(components(near).withColumnRenamed("node", "rep"), "candidate-components")

    def verify(table: pa.Table) -> pa.Table:
        found = [join_exactly(t, min_similarity) for t in meetings(table, ["component"])]
        return _columns(found, ["rep", "links", "root"])

    # Texts follow their tiles, so only candidates' texts are moved.
    members = groups.join(distinct.select("rep", "copies", "weight"), "rep")
    tiles = stored(in_tiles(members, ["component"], "rep", TILE_ROWS, "weight").drop("weight"), "candidate-tiles")
    sent = F.broadcast(tiles) if tiles.count() <= MOST_SENT else tiles
    found = stored(
        docs.dropna(subset=["text"]).withColumnRenamed("doc_id", "rep").join(sent, "rep")
        .groupBy("_slot")
        .applyInArrow(verify, "rep long, links long, root long"),
        "jaccard-links",
    )
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    linked = components(found.select("rep", "root")).withColumnRenamed("node", "rep")
    classes = stored(
        distinct.select("shingles", "rep", "copies")
        .join(links, "rep", "left")
        .join(linked, "rep", "left")
        .where("copies > 1 or links > 0"),
        "jaccard-classes",
    )
    keys = docs.select("doc_id").join(sketches.select("doc_id", "shingles").distinct(), "doc_id", "left")
    class_id = F.coalesce("component", "rep", "doc_id")
    return keys.join(classes, "shingles", "left").select(
        "doc_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        class_id.alias("class_id"),
        (F.col("doc_id") == class_id).alias("kept"),
    )


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """One row of each class that ``jaccard_join`` finds, with all its columns.

    The row with the smallest id stays, and one of them where that id is
    repeated. Rows without an id stay only where no other has one.
    """
    rows, key = with_row_keys(docs)
    classes = jaccard_join(rows.select(F.col(key).alias("doc_id"), "text")).where("n_links > 0")
    linked = stored(classes.select(F.col("doc_id").alias(key), "class_id"), "linked-rows")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)
    kept = linked.join(rows.select("doc_id", key), key).groupBy("class_id").agg(F.min(order)[key].alias(key))
    dropped = stored(linked.select(key).join(kept, key, "left_anti"), "dropped-near-copies")
    return rows.join(dropped, key, "left_anti").select(docs.columns)
