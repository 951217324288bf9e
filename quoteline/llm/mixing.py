"""Mixing of sources to target weights by balanced sampling.

A source that shall give r times its words gives every document floor(r) times, and
once more with the probability that is left. The cube method picks these documents: it
moves the probabilities along directions that leave the source's expected words and
documents as they are, until each is 0 or 1 but for a few short ones, which then land one by one. Each move
goes one of two ways by chance, so a document is taken as often as its probability says.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteline.llm.texts import WORD
from quoteline.session import checkpoint_dir
from quoteline.sources.folder import read_table

#: Documents whose probabilities one task moves together.
BLOCK_ROWS = 1_024
#: Probabilities this near to 0 or 1 have arrived.
NEAR = 1e-9
WEIGHTS, SHARE, MOST = (5.0, 2.0, 1.0), 1.5, 2.0


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """How much each source gives, so that they give ``total`` by weight, but none over ``most`` times its size.

    What a source cannot give is shared among the others by weight.
    """
    targets, open_ = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size > 0]
    left = min(total, most * sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / weight > most * sizes[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def _move(p: np.ndarray, direction: np.ndarray, draw: float) -> np.ndarray:
    """Move ``p`` along ``direction`` or against it until one of them is 0 or 1, with the odds that keep each one's mean."""
    moves = direction != 0
    up, down = (1 - p[moves]) / np.abs(direction[moves]), p[moves] / np.abs(direction[moves])
    rises = direction[moves] > 0
    ahead, back = np.where(rises, up, down).min(), np.where(rises, down, up).min()
    return np.clip(p + (ahead if draw * (ahead + back) < back else -back) * direction, 0, 1)


def _between(p: np.ndarray, places: np.ndarray) -> np.ndarray:
    return places[(p[places] > NEAR) & (p[places] < 1 - NEAR)]


def cube_flight(p: np.ndarray, size: np.ndarray, draws: np.random.Generator) -> np.ndarray:
    """Move the probabilities ``p`` to 0 or 1 while sum(p) and sum(p * size) stay, until at most three are left between.

    The longest undecided document moves, and all others a little against it, so those left are short. Which of
    two ways it goes is drawn, so that each probability is still the mean of what becomes of it.
    """
    p, left = p.astype("float64"), _between(p, np.argsort(-size, kind="stable"))
    while len(left) > 3:
        first, others = size[left[0]], size[left[1:]]
        free = p[left[1:]] * (1 - p[left[1:]])
        # The others move by free * (a + b * size), which keeps the number of documents and of words.
        n, words, squares = free.sum(), free @ others, free @ others**2
        spread = n * squares - words**2
        if spread > NEAR * n * squares:
            a, b = (squares - words * first) / spread, (n * first - words) / spread
        else:
            a, b = (first / others[0] if others[0] else 1.0) / n, 0.0
        p[left] = _move(p[left], np.append(1.0, -free * (a + b * others)), draws.random())
        left = _between(p, left)
    return p


def land(p: np.ndarray, draws: np.random.Generator) -> np.ndarray:
    """Decide the last probabilities: two move against each other, which keeps their number, and one left alone is drawn."""
    p, left = p.copy(), _between(p, np.arange(len(p)))
    while len(left):
        p[left[:2]] = _move(p[left[:2]], np.array([1.0, -1.0])[: len(left)], draws.random())
        left = _between(p, left)
    return np.round(p)


def _moved(last: bool, turn: int):
    def move(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "rows", "order"], ascending=False, ignore_index=True)
        size = (block["size"] * block["rows"]).to_numpy(dtype="float64")
        # The draws depend on the seed and the documents alone.
        draws = np.random.default_rng([turn, int(np.bitwise_xor.reduce(block["order"].to_numpy().view("uint64")))])
        p = cube_flight(block["p"].to_numpy(), size, draws)
        return block.assign(p=land(p, draws) if last else p)

    return move


def balanced_sample(units: DataFrame, group: str) -> DataFrame:
    """Turn the probabilities ``p`` of ``units`` into 0 or 1, keeping each group's expected documents and words.

    Blocks of a group fly on their own. The few undecided units of all blocks form the
    next, far smaller round, until a group is one block, which lands.
    """
    blocks = units.groupBy(F.col(group).alias("_group")).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    waiting = units.join(F.broadcast(blocks), F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
    done = None
    for turn in count():
        one = waiting.agg(F.max("blocks")).first()[0]
        last = one is None or one <= 1
        flown = (
            waiting.withColumn("block", F.pmod(F.xxhash64("order"), F.col("blocks")))
            .groupBy(group, "block")
            .applyInPandas(_moved(last, turn), waiting.schema.simpleString()[7:-1] + ",block:bigint")
            .drop("block")
            .checkpoint()
        )
        between = (F.col("p") > NEAR) & (F.col("p") < 1 - NEAR)
        decided = flown.where(~between)
        done = decided if done is None else done.unionAll(decided)
        if last:
            return done.drop("blocks")
        waiting = flown.where(between).withColumn("blocks", F.ceil(F.col("blocks") * 3 / BLOCK_ROWS))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST, seed: int = 0
) -> DataFrame:
    """How often the mix takes each of ``docs`` (doc_id, text, source).

    The sources, in code-point order with null last, weigh ``weights``, repeated. They
    give ``share`` times all words together, and none over ``most`` times its own. Sizes
    are numbers of words, 0 for a null text. Rows equal in doc_id, source and text share
    one decision. Returns doc_id, source, text_hash, rows (how many are equal so), size,
    source_size, target and copies.
    """
    checkpoint_dir(docs.sparkSession)
    sized = (
        docs.select("doc_id", "source", text_hash("text"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .groupBy("doc_id", "source", "text_hash", "size")
        .agg(F.count("*").alias("rows"))
        .checkpoint()
    )
    # One row for each source. Python orders strings by code point.
    totals = {r["source"]: int(r["words"]) for r in sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("words")).collect()}
    names = sorted(totals, key=lambda name: (name is None, name or ""))
    sizes = [totals[name] for name in names]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], share * sum(sizes), most)
    plan = docs.sparkSession.createDataFrame(
        [(name, size, target) for name, size, target in zip(names, sizes, targets)], "name string, source_size long, target double"
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (
        sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name")))
        .drop("name")
        .withColumn("whole", F.floor(rate + NEAR))
        .withColumn("p", F.greatest(rate - F.col("whole"), F.lit(0.0)))
        .withColumn("order", F.xxhash64("doc_id", "text_hash", F.lit(seed)))
    )
    return balanced_sample(units, "source").withColumn("copies", (F.col("whole") + F.round("p")).cast("int")).drop("whole", "p", "order")


def text_hash(text: str):
    """Column ``text_hash`` that tells apart texts of rows with the same doc_id."""
    return F.xxhash64(text).alias("text_hash")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )
