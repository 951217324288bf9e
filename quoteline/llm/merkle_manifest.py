"""A Merkle tree over the records of a dataset, and proofs that a record belongs to it.

The records of each source form a tree, and the sources' roots form one above them. Every
node is labelled with the interval of leaf ranks that it covers, so that ancestors are found
by containment and siblings as what the parent covers beside the node. Levels are worked out
in bands: the nodes of a band that lie under one top node form a bucket, a row of bounded
size, and a node is joined once a band with the bucket that contains it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteline.llm.ranks import with_ranks
from quoteline.llm.stored import stored

#: Nodes that share a parent, and levels of a band: a bucket has at most 81 members.
FANOUT, BAND = 3, 4
SPAN = FANOUT**BAND


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts put together, as lower-case hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def record_digest(*columns: Column | str) -> Column:
    """Digest of a record: of each value its length in UTF-8 bytes, a colon and the value, or a dash for null."""

    def field(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*[field(c) for c in columns])


def _parents(nodes: Column) -> Column:
    """The nodes above ``nodes``, which are in order: each covers up to FANOUT of them, its children."""

    def parent(first: Column) -> Column:
        below = F.slice(nodes, first + 1, F.lit(FANOUT))
        children = F.transform(below, lambda c: F.struct(c["lo"].alias("lo"), c["hi"].alias("hi"), c["digest"].alias("digest")))
        return F.struct(
            F.element_at(below, 1)["lo"].alias("lo"), F.element_at(below, -1)["hi"].alias("hi"), digest(_joined(below)).alias("digest"), children.alias("children")
        )

    return F.transform(F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(FANOUT)), parent)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _buckets(nodes: DataFrame, width: int) -> DataFrame:
    """Buckets of ``nodes`` (tree, leaves, lo, hi, digest) that cover ``width`` leaves each.

    Rows (tree, leaves, bucket, inner, top): the nodes that this band puts above them, lowest first, and the highest node.
    """
    node = F.struct("lo", "hi", "digest", F.array().cast("array<struct<lo:bigint,hi:bigint,digest:string>>").alias("children"))
    rows = nodes.groupBy("tree", "leaves", F.floor(F.col("lo") / width).alias("bucket")).agg(F.array_sort(F.collect_list(node)).alias("_0"))
    for level in range(BAND):
        # A tree ends at the level where one node covers all leaves.
        covered = width // FANOUT ** (BAND - level)
        rows = rows.withColumn(f"_{level + 1}", F.when(F.col("leaves") <= covered, F.col(f"_{level}")).otherwise(_parents(F.col(f"_{level}"))))
    inner = F.array_distinct(F.flatten(F.array(*[f"_{level + 1}" for level in range(BAND)])))
    return rows.select("tree", "leaves", "bucket", F.filter(inner, lambda n: F.size(n["children"]) > 0).alias("inner"), F.get(f"_{BAND}", F.lit(0)).alias("top"))


def build_trees(leaves: DataFrame) -> list[DataFrame]:
    """The trees over ``leaves`` (tree, rank, digest), as the buckets of each band from the lowest up.

    While a level has several nodes, every FANOUT consecutive ones, the last perhaps fewer,
    become the digest of their digests. The last band has one bucket a tree, whose top is the root.
    """
    sizes = leaves.groupBy(F.col("tree").alias("_tree")).agg(F.count("*").alias("leaves"))
    rank = F.col("rank")
    nodes = leaves.join(sizes, F.col("tree").eqNullSafe(F.col("_tree"))).select("tree", "leaves", rank.alias("lo"), rank.alias("hi"), "digest")
    most = sizes.agg(F.max("leaves")).first()[0] or 0
    bands: list[DataFrame] = []
    while not bands or SPAN ** len(bands) < most:
        bands.append(stored(_buckets(nodes, SPAN ** (len(bands) + 1)), "merkle"))
        nodes = bands[-1].select("tree", "leaves", "top.lo", "top.hi", "top.digest")
    return bands


def _siblings(inner: Column, lo: Column, hi: Column) -> Column:
    """For each node in ``inner`` that contains ``lo`` to ``hi``: the digests of what else it covers, before and after."""
    return F.transform(
        F.filter(inner, lambda n: (n["lo"] <= lo) & (n["hi"] >= hi)),
        lambda n: F.struct(
            _joined(F.filter(n["children"], lambda c: c["hi"] < lo)).alias("before"),
            _joined(F.filter(n["children"], lambda c: c["lo"] > hi)).alias("after"),
        ),
    )


def with_paths(leaves: DataFrame, bands: list[DataFrame], above: DataFrame) -> DataFrame:
    """Add to ``leaves`` (tree, rank) the ``path`` to the root of their tree, and on from there.

    A path holds the siblings of each level, lowest first, as the digests before and after the node. ``above`` (tree,
    path, and columns to add) says how each tree's root goes on.
    """
    known = above.withColumnRenamed("tree", "_tree").withColumn("_bucket", F.lit(0).cast("long")).withColumn("_inner", F.array().cast(bands[0].schema["inner"].dataType))
    nodes = [leaves.withColumn("_lo", F.col("rank")).withColumn("_hi", F.col("rank"))]
    nodes += [band.select("tree", "bucket", "inner", F.col("top.lo").alias("_lo"), F.col("top.hi").alias("_hi")) for band in bands]
    for level in range(len(bands), -1, -1):
        inside = F.col("tree").eqNullSafe(F.col("_tree")) & (F.floor(F.col("_lo") / SPAN ** (level + 1)) == F.col("_bucket"))
        path = F.concat(_siblings(F.col("_inner"), F.col("_lo"), F.col("_hi")), "path")
        known = nodes[level].join(known, inside).withColumn("path", path).drop("_tree", "_bucket", "_inner", "_lo", "_hi")
        if level:
            known = known.withColumnsRenamed({"tree": "_tree", "bucket": "_bucket", "inner": "_inner"})
    return known


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, leaf, lambda below, level: digest(level["before"], below, level["after"]))


def path_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""))


def build_manifest(records: DataFrame, source: str, order: str) -> DataFrame:
    """Put ``records`` (with their ``digest``) into a manifest, and give each the proof that it belongs there.

    Records stand in their source by ``order``, then by digest, and sources by name. Nulls
    come first, and records without a source form one of their own. Equal records are separate leaves. Returns ``record`` (the
    columns of ``records``), ``subroot`` (the root of its source), ``root`` and ``path`` (see ``fold``).
    """
    # Under one name, the records' own columns cannot clash with those of the tree.
    rows = records.select(F.struct(records.columns).alias("record"), F.col(source).alias("tree"), F.col(order).alias("order"), "digest")
    leaves = with_ranks(rows, "tree", ["order", "digest"])
    sources = build_trees(leaves)
    one = F.lit(0).alias("tree")
    subroots = with_ranks(sources[-1].select(one, F.col("tree").alias("source"), F.col("top.digest").alias("digest")), "tree", ["source"])
    whole = build_trees(subroots)
    end = F.array().cast("array<struct<before:string,after:string>>").alias("path")
    paths = with_paths(subroots, whole, whole[-1].select("tree", F.col("top.digest").alias("root"), end))
    above = paths.select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return with_paths(leaves, sources, above).select("record", "subroot", "root", "path")
