"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints that differ in at most r of 64 bits agree in at least one of r + 1 blocks
of bits. Those that agree in a block meet in one shard, which holds a BK-tree over
them: the children of a node are keyed by their distance to it, so a search with
radius r only follows the keys within r of its own distance. The shards' trees are
built where the shards lie, since together they grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteline.llm.links import connected_components
from quoteline.llm.texts import ascii_lower, words
from quoteline.session import checkpoint_dir
from quoteline.sources.folder import read_table

#: Fingerprints that a shard holds on average, and from which a block value is split by further bits.
SHARD_ROWS, SPLIT_ROWS = 16_384, 8_192
#: Fingerprints in a leaf of a tree.
LEAF = 64
BITS = 64


def simhash(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a text, signed as Spark's long.

    A bit is 1 if it is set in over half of the XXH64 hashes of the text's shingles,
    repeated ones included. A text shorter than a shingle is one; without words it is 0.
    """
    import xxhash

    found = words(ascii_lower(text or ""))
    if not found:
        return 0
    digest = xxhash.xxh64_intdigest
    starts = range(max(1, len(found) - shingle + 1))
    set_bits = np.zeros(BITS, dtype="int64")
    for at in range(0, len(starts), 65_536):
        part = starts[at : at + 65_536]
        hashes = np.array([digest(" ".join(found[i : i + shingle]), seed=42) for i in part], dtype="<u8")
        set_bits += np.unpackbits(hashes.view("uint8").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="int64")
    majority = np.packbits(2 * set_bits > len(starts), bitorder="little")
    return int(majority.view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """Add the column ``fingerprint`` (long) to ``docs``."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", fingerprint(text))


def tree_links(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each of the distinct fingerprints, the place of the first one of its component.

    One pass down a BK-tree, in which all fingerprints are searched at once: at each
    node, those whose distance to it is within ``radius`` of a child's key go on to
    that child.
    """
    component = np.arange(len(prints))

    def unite(node: int, near: np.ndarray) -> None:
        found = np.unique(component[near])
        if len(found) > 1 or found[0] != component[node]:
            found = np.union1d(found, component[node : node + 1])
            component[np.isin(component, found)] = found[0]

    everything = np.arange(len(prints))
    waiting = [(everything, everything)]  # (members of a subtree, fingerprints searched in it)
    while waiting:
        members, asked = waiting.pop()
        if len(members) <= LEAF:
            for node in members:
                unite(node, asked[np.bitwise_count(prints[asked] ^ prints[node]) <= radius])
            continue
        root, rest = members[0], members[1:]
        distance = np.bitwise_count(prints[asked] ^ prints[root]).astype("int64")
        unite(root, asked[distance <= radius])
        keys = np.bitwise_count(prints[rest] ^ prints[root]).astype("int64")
        for key in np.unique(keys):
            follow = asked[np.abs(distance - key) <= radius]
            if len(follow):
                waiting.append((rest[keys == key], follow))
    return component


def _blocks(value: Column, first: int, bits: int, blocks: int) -> Iterator[tuple[int, Column]]:
    """Number and value of each of ``blocks`` blocks of ``value``, of ``bits`` bits from bit ``first`` on in all."""
    edges = [first + bits * i // blocks for i in range(blocks + 1)]
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        yield i, F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1))


def _keys(value: Column, first: int, bits: int, blocks: int, *more: Column) -> Column:
    return F.explode(F.array(*[F.xxhash64(F.lit(i), block, *more) for i, block in _blocks(value, first, bits, blocks)]))


def near_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Components of the distinct ``prints`` (fingerprint) that links of at most ``radius`` bits join.

    Returns (node, component) for the fingerprints that have a link. A block value that
    very many fingerprints share is split by blocks of their other bits, found by
    rotating each fingerprint so that the shared block comes first.
    """
    spark, value, blocks = prints.sparkSession, F.col("fingerprint"), radius + 1
    width = BITS // blocks
    turned = F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"), F.shiftleft(value, BITS - width * i).bitwiseOR(F.shiftrightunsigned(value, width * i)).alias("turned") if i else value.alias("turned"))
        for i in range(blocks)
    ]))
    keyed = prints.select("fingerprint", turned.alias("t")).select("fingerprint", "t.*")
    keyed = keyed.withColumn("key", F.xxhash64("block", F.col("turned").bitwiseAND(F.lit((1 << width) - 1))))
    large = keyed.groupBy("key").count().where(F.col("count") > SPLIT_ROWS).select("key", F.lit(True).alias("large"))
    keyed = keyed.join(large, "key", "left")
    small = keyed.where("large is null").select("fingerprint", "key")
    split = keyed.where("large").select("fingerprint", _keys(F.col("turned"), width, BITS - width, blocks, F.col("key")).alias("key"))

    shards = max(1, prints.count() * blocks // SHARD_ROWS)
    schema = "a long, b long"

    def linked(shard: pd.DataFrame) -> pd.DataFrame:
        own = shard["fingerprint"].unique()
        first = own[tree_links(own.view("uint64"), radius)]
        return pd.DataFrame({"a": own, "b": first})[own != first]

    links = (
        small.unionAll(split)
        .select("fingerprint", F.pmod("key", F.lit(shards)).alias("shard"))
        .groupBy("shard")
        .applyInPandas(linked, schema)
    )
    checkpoint_dir(spark)
    return connected_components(links)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The near-duplicate group of each of ``docs`` (doc_id, text).

    Returns doc_id, fingerprint (long) and component_id: the smallest doc_id that links
    of at most ``max_bits`` differing bits reach. Null texts count as empty, and all
    empty texts are alike. Rows without a doc_id link others too; the component of
    rows that reach no doc_id is null.
    """
    checkpoint_dir(docs.sparkSession)
    marked = with_fingerprint(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint").checkpoint()
    # One row for each fingerprint, however many copies have it.
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    linked = near_fingerprints(prints.select("fingerprint"), max_bits).withColumnRenamed("node", "fingerprint")
    grouped = prints.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = grouped.select("fingerprint", "component").join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
