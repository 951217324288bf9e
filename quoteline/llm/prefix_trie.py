"""The trie of shared conversation beginnings, built by cutting at half depth.

A trie of depth 2d is cut into an upper trie of depth d and the lower forests that hang
below it, and so are these, down to single turns. Cuts stand at fixed depths: the one at an
odd multiple of 2**j closes an upper part of 2**j turns. So all parts of the recursion are
worked on at once, and two turns of a conversation meet at just one cut, the first that
separates them. On the way down each upper part adds to the names of the prefixes below it,
and on the way up each lower forest grafts its totals onto the nodes above it. A turn takes
part in at most one cut for each halving, and no task needs a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteline.llm.ranks import with_ranks
from quoteline.llm.stored import stored

#: Ids of one node that are put in order together.
PIECE = 512


class Trie(NamedTuple):
    #: node, parent, depth, conv_id, parent_conv_id, n_convs, n_children, n_leaves and saved_tokens.
    nodes: DataFrame
    #: The node at which each conversation ends: node and conv_id.
    ends: DataFrame


def _cuts_above(levels: int) -> Column:
    """The cuts below whose upper parts the turn at ``rank`` lies."""
    cut = lambda j: F.expr(f"shiftleft(shiftright(rank, {j}), {j})")
    return F.filter(F.array(*[F.when(F.getbit("rank", F.lit(j)) == 1, cut(j)) for j in range(levels)]), lambda c: c.isNotNull())


def _cuts_below(levels: int) -> Column:
    """The cuts that close the upper parts in which the turn at ``rank`` lies."""
    cut = lambda j: F.expr(f"shiftleft(shiftright(rank, {j}) + 1, {j})")
    return F.filter(F.array(*[F.when(F.getbit("rank", F.lit(j)) == 0, cut(j)) for j in range(levels)]), lambda c: c.isNotNull())


def _named_turns(turns: DataFrame, levels: int) -> DataFrame:
    """Name the prefixes that end at each of ``turns`` (conv_id, rank, digest, tokens): adds depth, parent and node.

    A name is the exclusive or of 128 bits for each turn and place. That of an upper part is worked out
    once, in parts that need not meet, and passed to the turns below its cut.
    """
    halves = [F.xxhash64("digest", "rank").alias("a"), F.xxhash64("rank", F.reverse("digest")).alias("b")]
    turns = turns.select("conv_id", "rank", "tokens", *halves)
    upper = turns.select("conv_id", F.explode(_cuts_below(levels)).alias("cut"), "a", "b").groupBy("conv_id", "cut").agg(
        F.bit_xor("a").alias("above_a"), F.bit_xor("b").alias("above_b")
    )
    lower = turns.withColumn("cut", F.explode_outer(_cuts_above(levels))).join(upper, ["conv_id", "cut"], "left")
    joined = lower.groupBy("conv_id", "rank", "tokens", "a", "b").agg(
        F.coalesce(F.bit_xor("above_a"), F.lit(0)).alias("above_a"), F.coalesce(F.bit_xor("above_b"), F.lit(0)).alias("above_b")
    )
    own = [F.col(f"above_{half}").bitwiseXOR(F.col(half)).alias(half) for half in "ab"]
    parent = F.struct(F.col("above_a").alias("a"), F.col("above_b").alias("b")).alias("parent")
    return joined.select("conv_id", (F.col("rank") + 1).alias("depth"), "tokens", parent, F.struct(*own).alias("node"))


def _grafted(nodes: DataFrame, places: DataFrame, levels: int) -> DataFrame:
    """Totals that the lower forests graft onto the nodes above them: rows (node, n_leaves, saved_tokens)."""
    sums = [F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")]
    at = places.select("conv_id", "depth", "node")
    below = nodes.select("conv_id", (F.col("depth") - 1).alias("rank"), "n_leaves", "saved_tokens")
    forests = below.select("conv_id", F.explode(_cuts_above(levels)).alias("depth"), "n_leaves", "saved_tokens").groupBy("conv_id", "depth").agg(*sums)
    # Each cut node gets its forest's total, and one conversation through it leads to the nodes above.
    roots = forests.join(at, ["conv_id", "depth"]).groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    height = F.col("depth").bitwiseAND(-F.col("depth"))
    upper = roots.select("conv_id", F.explode(F.sequence(F.col("depth") - height + 1, F.col("depth"))).alias("depth"), "n_leaves", "saved_tokens")
    return upper.join(at, ["conv_id", "depth"]).select("node", "n_leaves", "saved_tokens")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text): one node for each distinct beginning.

    Turns follow each other by ``turn``, null first, and equal ones by content. A null role or text counts as
    an empty one, and turns without a conv_id are left out. ``conversations`` (conv_id) may name
    more conversations, which have no turns. All begin at the root, which has depth 0 and
    no parent. A node's conv_id is the smallest of its conversations; n_leaves counts the nodes without children in its
    subtree, itself included; saved_tokens sums, over the subtree, the UTF-8 bytes of each node's
    last text times its conversations but one. Without conversations there are no nodes.
    """
    known = lambda c: F.coalesce(F.col(c), F.lit(""))
    content = F.concat(F.octet_length(known("role")).cast("string"), F.lit(":"), known("role"), known("text"))
    slim = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.sha2(content.cast("binary"), 256).alias("digest"), F.octet_length(known("text")).cast("long").alias("tokens")
    )
    ranked = stored(with_ranks(slim, "conv_id", ["turn", "digest"]).drop("turn"), "turns")
    lengths = ranked.groupBy("conv_id").agg(F.count("*").alias("depth"))
    levels = int(lengths.agg(F.max("depth")).first()[0] or 1).bit_length()
    places = stored(_named_turns(ranked, levels), "places")

    shared = places.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("depth").alias("depth"), F.max("tokens").alias("tokens"),
        F.max("parent.a").alias("a"), F.max("parent.b").alias("b"),
    ).select("node", F.struct("a", "b").alias("parent"), "depth", "conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("tokens")).alias("saved_tokens"))
    children = shared.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(
        shared.join(children, "node", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("n_leaves", (F.col("n_children") == 0).cast("long")),
        "nodes",
    )
    own = nodes.select("node", "n_leaves", "saved_tokens")
    totals = own.unionAll(_grafted(nodes, places, levels)).groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    everyone = slim.select("conv_id") if conversations is None else slim.select("conv_id").unionAll(conversations.select("conv_id"))
    everyone = everyone.where("conv_id is not null").distinct()
    top = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    # The root's own row comes from one row for each conversation and each node.
    none = F.lit(0).cast("long")
    parts = everyone.select("conv_id", F.lit(1).alias("n_convs"), none.alias("n_children"), none.alias("n_leaves"), none.alias("saved_tokens")).unionAll(
        nodes.select(F.lit(None).cast("long"), F.lit(0), (F.col("depth") == 1).cast("long"), "n_leaves", "saved_tokens")
    )
    root = parts.agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"),
        F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
    ).where("n_convs > 0").select(
        top.alias("node"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"), none.alias("depth"),
        "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
    )
    every = nodes.drop("n_leaves", "saved_tokens").join(totals, "node").select(root.columns).unionAll(root)
    parents = every.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    last = everyone.join(lengths, "conv_id", "left").withColumn("depth", F.coalesce("depth", F.lit(0)))
    ends = last.join(places, ["conv_id", "depth"], "left").select(F.coalesce("node", top).alias("node"), "conv_id")
    return Trie(every.join(parents, "parent", "left"), ends)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["node"] != node:
                if digest:
                    done.append({"node": node, "ids_sha256": digest.hexdigest()})
                node, digest = row["node"], hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(row["ids"].encode())
        yield pa.RecordBatch.from_pylist(done, _DIGESTS)
    if digest:
        yield pa.RecordBatch.from_pylist([{"node": node, "ids_sha256": digest.hexdigest()}], _DIGESTS)


_DIGESTS = pa.schema([("node", pa.struct([("a", pa.int64()), ("b", pa.int64())])), ("ids_sha256", pa.string())])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in ascending order and joined by commas.

    Ids are sorted in small ranges of their values. One task then reads a node's ranges in order, without holding them.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(ids.alias("ids"))
    return pieces.repartition("node").sortWithinPartitions("node", "piece").mapInArrow(_digests, "node struct<a:bigint,b:bigint>, ids_sha256 string")
