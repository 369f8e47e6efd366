"""The trie of conversation beginnings, and what sharing them would save.

Conversations that begin with the same turns share a path from the root. The
trie's subtrees are summed by the Euler-tour technique: every node has an arc
that enters it and one that leaves it, the arcs form one list around the whole
trie, and a subtree is what lies between its node's two arcs in that list.
Neither a long conversation nor a node with many children or members is ever
gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specrank.llm.common import whole_text
from specrank.llm.scans import list_ranks, running_sums
from specrank.session import stored

NO_CONVERSATIONS = hashlib.sha256(b"").hexdigest()


def beginnings(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth from 1, with digests of the turns so far.

    A beginning's digest is the sum of hashes of its turns and their places, so it
    is a running sum. Two of 64 bits together tell all beginnings apart. Texts are
    hashed where they are read and never moved.
    """
    hashed = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *[F.xxhash64(F.lit(k), whole_text("role"), whole_text()).alias(c) for k, c in enumerate("ab")],
        F.octet_length(whole_text()).cast("long").alias("bytes"),
        F.lit(1).cast("long").alias("depth"),
    ).where("conv_id is not null")
    placed = running_sums(hashed, "conv_id", ["turn", "a", "b"], ["depth"])
    own = placed.select("conv_id", "depth", "bytes", *[F.xxhash64("depth", c).alias(c) for c in "ab"])
    return running_sums(own, "conv_id", ["depth"], ["a", "b"])


def ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each node.

    The digest has to read a node's ids in order, so they pass through one task,
    as a stream of numbers that is never held.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for b in batches:
            found = []
            for *key, c in zip(*(x.to_pylist() for x in b.columns), strict=True):
                if key == node:
                    digest.update(b",%d" % c)
                else:
                    if node is not None:
                        found.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(b"%d" % c)
            yield from rows(found)
        if node is not None:
            yield from rows([(*node, digest.hexdigest())])

    def rows(found: list[tuple]) -> Iterator[pa.RecordBatch]:
        if found:
            names = ["depth", "a", "b", "ends_sha256"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names)

    key = ["depth", "a", "b"]
    dealt = ends.select(*key, "conv_id").repartition(*key).sortWithinPartitions(*key, "conv_id")
    return dealt.mapInArrow(read, "depth long, a long, b long, ends_sha256 string")


def trie_nodes(steps: DataFrame, ids: DataFrame) -> DataFrame:
    """Nodes with their members, parent and the digest of what ends there.

    ``steps`` are the ``beginnings`` and ``ids`` all conversations (``conv_id``). A
    node is known by its smallest member and its depth.
    """
    last = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end"))
    nothing = F.lit(0).cast("long")
    ends = ids.join(last, "conv_id", "left").select(
        "conv_id", *[F.coalesce(F.col("end")[c], nothing).alias(c) for c in ("depth", "a", "b")]
    )
    members = steps.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("bytes").alias("bytes"),
        F.min("a_before").alias("up_a"), F.min("b_before").alias("up_b"),
    )
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[nothing.alias(c) for c in ("depth", "a", "b")], "conv_id", "n_convs", nothing.alias("bytes"),
        *[F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b")],
    )
    nodes = stored(members.unionByName(root).join(ends_digests(ends), ["depth", "a", "b"], "left"), "trie-nodes")
    above = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    return nodes.join(above, ["depth", "up_a", "up_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs",
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
        F.coalesce("ends_sha256", F.lit(NO_CONVERSATIONS)).alias("ends_sha256"),
    )


def euler_tour(nodes: DataFrame) -> DataFrame:
    """The list of arcs around the trie: ``element`` and ``next``.

    Node ``no`` is entered by arc ``2 * no`` and left by ``2 * no + 1``. Siblings
    have consecutive numbers, so leaving one leads to entering the next number,
    unless the parent says that it was the last.
    """
    enter, leave = F.col("no") * 2, F.col("no") * 2 + 1
    inner = F.col("n_children") > 0

    def arc(element: Column, turn: int, to: Column) -> Column:
        return F.struct(element.alias("element"), F.lit(turn).alias("turn"), to.alias("next"))

    last_child = F.when(inner, F.col("first_child") + F.col("n_children") - 1)
    arcs = F.array(
        arc(enter, 0, F.when(inner, F.col("first_child") * 2).otherwise(leave)),
        arc(leave, 1, F.when(F.col("no") > 0, enter + 2)),
        arc(last_child * 2 + 1, 0, leave),
    )
    turns = nodes.select(F.inline(arcs)).where("element is not null")
    return turns.groupBy("element").agg(F.min(F.struct("turn", "next"))["next"].alias("next"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, and what its subtree holds.

    ``turns`` needs ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; other
    columns are ignored. ``conversations`` (``conv_id``) adds conversations without
    any turn. Returns one row per node: ``conv_id`` (smallest member), ``depth`` (0
    for the root, which has no turn), ``parent_conv_id`` (null for the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes of its
    subtree), ``saved_tokens`` (bytes of text that members share with the smallest
    one, over its subtree) and ``ends_sha256`` (digest of the members that end here).

    Turns are ordered by number, null first; turns of one number follow in an order
    fixed by what they hold, and a repeated row is a turn of its own. Null roles
    and texts count as empty. Rows without a ``conv_id`` are left out. Without
    conversations the result is empty.
    """
    steps = stored(beginnings(turns), "conversation-beginnings")
    ids = steps.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")))
    nodes = trie_nodes(steps, ids.where("conv_id is not null").distinct())

    # Numbered by parent, so that siblings follow one another and the root is 0.
    counted = nodes.withColumns({"no": F.lit(1).cast("long"), "_all": F.lit(0).cast("long")})
    numbered = running_sums(counted, "_all", ["depth", "parent_conv_id", "conv_id"], ["no"])
    numbered = stored(numbered.withColumn("no", F.col("no_before")).drop("_all", "no_before"), "numbered-nodes")
    children = numbered.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id")).agg(
        F.min("no").alias("first_child"), F.count("*").alias("n_children")
    )
    numbered = stored(
        numbered.join(children, ["depth", "conv_id"], "left").fillna(0, ["n_children"]), "nodes-with-children"
    )
    ranks = list_ranks(euler_tour(numbered))

    no, entering = F.shiftright("element", 1), F.col("element") % 2 == 0
    leaf = (F.col("n_children") == 0).cast("long")
    weights = numbered.select("no", leaf.alias("leaf"), "saved")
    arcs = ranks.select(no.alias("no"), "rank", entering.alias("entering")).join(weights, "no").select(
        "no", "rank", "entering", F.lit(0).cast("long").alias("_all"),
        *[F.when(F.col("entering"), F.col(c)).otherwise(0).alias(c) for c in ("leaf", "saved")],
    )
    summed = running_sums(arcs, "_all", ["rank"], ["leaf", "saved"])
    within = summed.groupBy("no").agg(
        *[
            F.sum(F.when(F.col("entering"), -F.col(f"{c}_before")).otherwise(F.col(c))).alias(total)
            for c, total in (("leaf", "n_leaves"), ("saved", "saved_tokens"))
        ]
    )
    return numbered.join(within, "no").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
