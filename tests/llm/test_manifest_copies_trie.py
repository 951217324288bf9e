"""Manifest, exact copies and prefix trie against plain Python, on small rows made up for the tests."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from quoteline.llm import exact_dedup, merkle_manifest, prefix_trie
from quoteline.llm.ranks import with_ranks

DOCS = "doc_id long, text string, source string, digest string, keep_id string, tree string, path string, _lo int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(digests):
    """The root over ``digests``, and for each the digests before and after it at every level."""
    paths, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for i, place in enumerate(places):
            run, at = digests[place // 3 * 3 :][:3], place % 3
            paths[i].append(("".join(run[:at]), "".join(run[at + 1 :])))
            places[i] = place // 3
        digests = [sha("".join(digests[i : i + 3])) for i in range(0, len(digests), 3)]
    return digests[0], paths


def test_ranks_of_a_group_that_holds_most_rows(spark):
    rows = [(None if i % 9 == 0 else "hot" if i % 9 < 7 else f"g{i % 50}", (i * 7919) % 1000 if i % 11 else None, i) for i in range(1000)]
    got = with_ranks(spark.createDataFrame(rows, "g string, o int, tie int").repartition(5), "g", ["o", "tie"]).collect()
    order = lambda r: (r[1] is not None, r[1] or 0, r[2])
    for group in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == group), key=order)
        assert [tuple(r)[:3] for r in sorted((r for r in got if r["g"] == group), key=lambda r: r["rank"])] == mine
    assert with_ranks(spark.createDataFrame([], "g string, o int"), "g", ["o"]).count() == 0


@pytest.mark.parametrize("sizes", [[1], [3, 1], [4, 81, 82, 2, 300]])
def test_manifest(spark, sizes):
    # The first source is null; the last records lack an id, and two of them are equal.
    sources = [None, "B", "a", "é", "日"][: len(sizes)]
    rows = [(None if n == size - 1 or n == size - 2 else 9 * n, s, str(n - n % 2 * (n == size - 1))) for s, size in zip(sources, sizes) for n in range(size)]
    records = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("digest", merkle_manifest.record_digest("doc_id", "text"))
    got = merkle_manifest.build_manifest(records.withColumn("root", F.lit("clash")), "source", "doc_id")
    folded = got.select("record.*", "subroot", got["root"].alias("_root"), "path", merkle_manifest.fold(F.col("record.digest"), F.col("path")).alias("folded")).collect()
    expected, tops = [], []
    for source in sources:
        field = lambda v: "-" if v is None else f"{len(str(v))}:{v}"
        mine = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, sha(field(r[0]) + field(r[2]))))
        tops.append((source, *plain_tree([sha(field(r[0]) + field(r[2])) for r in mine]), mine))
    root, above = plain_tree([top[1] for top in tops])
    for (source, subroot, paths, mine), up in zip(tops, above):
        expected += [(str(r), subroot, root, root, p + up) for r, p in zip(mine, paths)]
    found = [(str((r["doc_id"], r["source"], r["text"])), r["subroot"], r["_root"], r["folded"], [tuple(p) for p in r["path"]]) for r in folded]
    assert sorted(found) == sorted(expected)


def test_manifest_of_nothing_and_of_changed_records(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, digest string")
    assert merkle_manifest.build_manifest(empty, "source", "doc_id").count() == 0
    rows = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    got = merkle_manifest.build_manifest(rows, "source", "doc_id")
    assert got.where(merkle_manifest.fold(F.sha2("record.digest", 256), F.col("path")) == F.col("root")).count() == 0


def test_copies(spark):
    texts = [None, "", "A b", "a B", "É", "é", "a b ", "x" * 300_000, "X" * 300_000, *[f"only {i}" for i in range(300)]]
    rows = [(i, t) for i, t in enumerate(texts)] + [(900 + i, "Same") for i in range(200)]
    # Repeated ids, and groups in which some or all ids are missing.
    rows += [(1099, "same"), (None, "same"), (None, "none"), (None, "none"), (None, "one")]
    docs = spark.createDataFrame([(*r, "s", "clash", "clash", "t", "p", 1) for r in rows], DOCS).repartition(7)
    groups = {}
    for doc_id, text in rows:
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        groups.setdefault(sha(low), []).append(doc_id)
    expected = []
    for digest, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        first = ids.index(keep)
        expected += [(i, keep, len(ids), place == first, digest) for place, i in enumerate(ids)]
    assert sorted(map(str, map(tuple, exact_dedup.mark_copies(docs).collect()))) == sorted(map(str, expected))
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.mark_copies(docs.limit(0)).count() == 0


def test_texts_without_copies_pass_a_full_filter(spark, monkeypatch):
    """With room for a few bits only, every row is compared, and the result stays."""
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 2000).cast("string").alias("text"))
    rows = exact_dedup.mark_copies(docs).orderBy("doc_id").collect()
    monkeypatch.setattr(exact_dedup, "MOST_PAGES", 1)
    monkeypatch.setattr(exact_dedup, "SPREAD_PAGES", 1)
    assert exact_dedup.mark_copies(docs).orderBy("doc_id").collect() == rows
    assert sum(r["kept"] for r in rows) == 2000


def plain_trie(talks):
    """Every node of the trie of ``talks`` (id to list of turns), as build_trie describes it, and the ids that end there."""
    members = {}
    for talk, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(talk)
    below = lambda node: [other for other in members if other[: len(node)] == node]
    rows = []
    for node, ids in members.items():
        subtree = below(node)
        leaves = sum(not any(len(other) == len(leaf) + 1 for other in below(leaf)) for leaf in subtree)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n)
        children = sum(len(n) == len(node) + 1 for n in subtree)
        ends = ",".join(str(i) for i in sorted(i for i in ids if len(talks[i]) == len(node)))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children, leaves, saved, sha(ends) if ends else None))
    return rows


def trie_rows(trie):
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ids_sha256"]
    return [tuple(r) for r in trie.nodes.join(prefix_trie.end_digests(trie.ends), "node", "left").select(columns).collect()]


def test_trie(spark):
    pick = random.Random(3)
    # Talks of up to 21 turns with few different turns, so that many share their beginnings.
    talks = {i * 400: [(pick.choice(["user", ""]), pick.choice(["", "é", "no"])) for _ in range(pick.choice([1, 2, 3, 8, 21]))] for i in range(40)}
    talks |= {100_000 + i: talks[0] for i in range(1500)}
    rows = [(c, turn if turn else None, role or None, text or None, "clash") for c, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, depth string")
    silent = spark.createDataFrame([(7,), (7,), (0,), (None,)], "conv_id long")
    assert sorted(trie_rows(prefix_trie.build_trie(turns.repartition(5), silent)), key=str) == sorted(plain_trie(talks | {7: []}), key=str)


def test_trie_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie_rows(prefix_trie.build_trie(turns)) == []
    talks = spark.createDataFrame([(3,), (5,)], "conv_id long")
    assert trie_rows(prefix_trie.build_trie(turns, talks)) == [(3, 0, None, 2, 0, 1, 0, sha("3,5"))]
