"""Junk documents found by an isolation forest over rule statistics.

Every document gets a few countable properties. A forest of random splits is grown
on documents that people called good; junk leaves such trees after few splits. The
length from which a document counts as junk is read off labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteline.llm.stored import stored
from quoteline.llm.texts import words
from quoteline.sources.folder import read_table

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHAPES = ["n_upper", "n_distinct", "n_marks"]
_SPACES, _SYMBOLS, _MARKS = b" \t\n\x0b\x0c\r", b"#*$%&|<>", b"!?;:=_~^+@/\\{}[]()"

#: Trees of a forest, splits from their root to the deepest leaves, and the rows that so many splits tell apart.
TREES, DEPTH, TREE_ROWS = 100, 8, 256
FEATURES = 7
#: How many times worse it is to lose a good document than to keep a junk one.
GOOD_COST = 20


def repeated_words(hashes: np.ndarray, window: int = 3) -> int:
    """Words inside windows of ``window`` words that occur twice or more in the text,
    which is given as one 64-bit hash for each word."""
    starts = len(hashes) - window + 1
    if starts < 2:
        return 0
    mixed = np.zeros(starts, dtype="uint64")
    for i in range(window):
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + starts]
    _, which, counts = np.unique(mixed, return_inverse=True, return_counts=True)
    if len(counts) == starts:
        return 0
    covered = np.zeros(len(hashes), dtype=bool)
    again = np.flatnonzero(counts[which] > 1)
    for i in range(window):
        covered[again + i] = True
    return int(covered.sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The numbers named by STATISTICS and SHAPES; all 0 for a text without words."""
    found = words(text)
    if not found:
        return (0,) * len(STATISTICS + SHAPES)
    hashes = np.fromiter(map(hash, found), dtype="int64", count=len(found)).view("uint64")
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), dtype="uint8"), minlength=256)
    lines = [line for line in text.split("\n") if line.strip(_SPACES.decode())]
    return (
        len(found),
        len(text) - int(raw[list(_SPACES)].sum()),
        int(raw[list(_SYMBOLS)].sum()),
        len(lines) - len(set(lines)),
        repeated_words(hashes),
        int(raw[ord("A") : ord("Z") + 1].sum()),
        len(np.unique(hashes)),
        int(raw[list(_MARKS)].sum()),
    )


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct column ``statistics`` to ``docs``."""
    names = STATISTICS + SHAPES

    @F.pandas_udf(", ".join(f"{n} long" for n in names))
    def statistics(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=names, dtype="int64")

    return docs.withColumn("statistics", statistics(text))


def rule_features(s: pd.DataFrame) -> np.ndarray:
    """Statistics as shares of the text's size, so that long and short texts compare."""
    n, chars = s["n_words"] + 20.0, s["word_chars"] + 100.0
    return np.column_stack([
        np.log(chars / n),
        s["n_symbols"] / n,
        s["n_dup_lines"] / n,
        s["n_repeat_words"] / n,
        s["n_upper"] / chars * 2,
        s["n_marks"] / n,
        s["n_words"] / n - s["n_distinct"] / n,
    ]).astype("float64")


@dataclass(frozen=True)
class IsolationForest:
    """Trees in arrays: the children of node k are 2k + 1 and 2k + 2."""

    feature: np.ndarray
    cut: np.ndarray
    length: np.ndarray

    def nodes(self, tree: int, x: np.ndarray, level: int) -> np.ndarray:
        """Where in ``tree`` rows are after ``level`` splits; those in a leaf stay there."""
        at, rows = np.zeros(len(x), dtype="int64"), np.arange(len(x))
        for _ in range(level):
            feature = self.feature[tree, at]
            at = np.where(feature >= 0, 2 * at + 1 + (x[rows, feature] > self.cut[tree, at]), at)
        return at

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1 in steps of 0.0001, higher for rows that fewer splits isolate."""
        total = sum(self.length[tree, self.nodes(tree, x, DEPTH)] for tree in range(TREES))
        return np.round(2.0 ** (-total / TREES / _usual_length(TREE_ROWS)), 4)


def _usual_length(rows: np.ndarray | float) -> np.ndarray:
    """Mean number of splits that isolate one of ``rows`` rows in a random tree; 0 for one row or less."""
    rows = np.maximum(rows, 1.0)
    return np.maximum(2 * (np.log(rows - 0.5) + 0.5772156649) - 2 * (rows - 1) / rows, 0.0)


def _node_ranges(forest: IsolationForest, level: int, by: np.ndarray):
    """For each node of ``level``: how many rows reach it, and their least and greatest value of the feature ``by``."""
    first, width = 2**level - 1, 2**level

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = np.zeros((TREES, width), dtype="int64")
        low, high = np.full((TREES, width), np.inf), np.full((TREES, width), -np.inf)
        for batch in batches:
            x = batch.to_numpy()
            for tree in range(TREES):
                at = forest.nodes(tree, x, level)
                here = np.flatnonzero(at >= first)
                node = at[here] - first
                values = x[here, by[tree, at[here]]]
                count[tree] += np.bincount(node, minlength=width)
                np.minimum.at(low[tree], node, values)
                np.maximum.at(high[tree], node, values)
        tree, node = np.nonzero(count)
        yield pd.DataFrame({"tree": tree, "node": node + first, "n": count[tree, node], "low": low[tree, node], "high": high[tree, node]})

    return ranges


def grow_forest(rows: DataFrame, seed: int = 7) -> IsolationForest:
    """Random trees over all ``rows``, whose columns are the features.

    They grow level by level, each from the ranges of all rows in its nodes, so the order of the rows does not
    matter. A cut may fall outside the values seen, by up to their usual spread, so that rows beyond
    them leave early. A leaf is as deep as if TREE_ROWS rows were spread over the tree like all rows are.
    """
    random, nodes = np.random.default_rng(seed), 2 ** (DEPTH + 1) - 1
    by, draw = random.integers(len(rows.columns), size=(TREES, nodes)), random.random((TREES, nodes))
    # Rounded, since sums of floats depend on their order.
    spread = rows.agg(*[F.round(F.stddev_pop(c), 6) for c in rows.columns]).first()
    margin = np.maximum(3 * np.array(spread, dtype="float64"), 0.05)
    forest = IsolationForest(np.full((TREES, nodes), -1), np.zeros((TREES, nodes)), np.zeros((TREES, nodes)))
    for level in range(DEPTH + 1):
        found = rows.mapInPandas(_node_ranges(forest, level, by), "tree int, node int, n long, low double, high double")
        found = found.groupBy("tree", "node").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).toPandas()
        at = found["tree"].to_numpy(), found["node"].to_numpy()
        if level == 0:
            total = int(found["n"].iloc[0])
        forest.length[:, 2**level - 1 : 2 ** (level + 1) - 1] = level
        if level == DEPTH:
            forest.length[at] += _usual_length(min(TREE_ROWS, total) * found["n"].to_numpy() / total)
        else:
            low, high = found["low"].to_numpy() - margin[by[at]], found["high"].to_numpy() + margin[by[at]]
            forest.feature[at], forest.cut[at] = by[at], low + draw[at] * (high - low)
    return forest


def junk_threshold(scores: np.ndarray, good: np.ndarray, junk: np.ndarray) -> float:
    """The score above which rows are junk: where the share of labelled junk found, less GOOD_COST times
    the share of good rows lost, is greatest.

    ``scores`` ascend, and ``good`` and ``junk`` rows have each of them. Without labels of both kinds nothing is junk.
    """
    if not good.sum() or not junk.sum():
        return 1.0
    above = lambda counts: 1 - np.cumsum(counts) / counts.sum()
    best = int((above(junk) - GOOD_COST * above(good)).argmax())
    return float((scores[best] + scores[min(best + 1, len(scores) - 1)]) / 2)


@dataclass(frozen=True)
class QualityModel:
    forest: IsolationForest
    threshold: float


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Forest and threshold from all ``labels`` (doc_id, quality 0/1) of ``docs`` (doc_id, text).

    None if no labelled document is good, as there is nothing to tell junk from.
    """
    features = [f"x{i}" for i in range(FEATURES)]

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(rule_features(batch), columns=features).assign(good=batch["quality"].to_numpy() == 1)

    # Texts are measured before the join, which then moves a few numbers for each of them.
    measured = with_statistics(docs.select("doc_id", "text")).select("doc_id", "statistics.*")
    known = measured.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    known = stored(known.mapInPandas(featured, ", ".join(f"{f} double" for f in features) + ", good boolean"), "labelled")
    good = known.where("good").select(features)
    if good.isEmpty():
        return None
    forest = grow_forest(good)

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(forest.scores(np.column_stack(columns)))

    counts = known.select(score(*features).alias("score"), "good").groupBy("score").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("junk"))
    return QualityModel(forest, junk_threshold(*counts.orderBy("score").toPandas().to_numpy().T))


def apply_quality_rules(
    docs: DataFrame, model: QualityModel | None, text: str = "text", into: str = "rules"
) -> DataFrame:
    """Add to ``docs`` the struct ``into``: the statistics, base_failed, anomaly (0 to 1) and kept.

    base_failed marks texts of under 50 words and texts of which over half the words
    are repeated. Such documents go, and so do those that the forest isolates early.
    Null and empty texts have no words and go.
    """

    names = STATISTICS + SHAPES

    @F.pandas_udf(", ".join(f"{n} long" for n in names) + ", base_failed boolean, anomaly double, kept boolean")
    def judged(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([text_statistics(t) for t in texts], columns=names, dtype="int64")
        out["base_failed"] = (out["n_words"] < 50) | (100 * out["n_repeat_words"] > 50 * out["n_words"])
        out["anomaly"] = model.forest.scores(rule_features(out)) if model else 0.0
        out["kept"] = ~out["base_failed"] & (out["anomaly"] <= (model.threshold if model else 1.0))
        return out

    return docs.withColumn(into, judged(text))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether it is fit for the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return apply_quality_rules(docs, model).select(
        "doc_id", *[f"rules.{n}" for n in STATISTICS], "rules.base_failed", "rules.anomaly", "rules.kept"
    )
