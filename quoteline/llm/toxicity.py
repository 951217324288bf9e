"""Toxicity scores from a weighted lexicon that labelled documents teach.

The lexicon holds word beginnings, since insults are inflected and compounded. It is
matched with one Aho-Corasick automaton on folded text: look-alike letters of other
scripts, digits and signs written for letters, and invisible characters are undone
first. Matches inside exception phrases do not count, and the sum of the matched
weights is held against the length of the text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteline.llm.samples import labelled_sample
from quoteline.session import checkpoint_dir
from quoteline.sources.folder import read_table

#: Cyrillic and Greek letters that look like the Latin ones below them.
LOOKALIKES = str.maketrans(
    "авеікмнорсстухѕјԁɡαβεικνορτυχ",
    "abeikmhopcctyxsjdgabeikvoptux",
)
#: Digits and signs that stand for letters.
WRITTEN_FOR = str.maketrans("013457@$", "oieastas")
#: Phrases in which an insult is none.
EXCEPTIONS = (
    "class clown", "clown fish", "clown nose", "trash bag", "trash bin", "trash can", "scum line", "pond scum",
    "worthless check", "sore loser rule", "stupid question",
)

#: Labelled rows to learn from, at most, and the lengths of the word beginnings.
MAX_LABELLED, BEGINNINGS = 20_000, range(3, 11)
#: Toxic documents that must share a beginning: so many, and this share of them.
LEAST_TOXIC, LEAST_SHARE = 3, 0.005
#: Log of how much likelier in toxic documents an entry must be.
LEAST_WEIGHT = 2.5
TOXIC_AT = 0.3


#: Signs that stand between words which belong together. All others end a phrase.
_JOINS = "-_'\u2019\u2010\u2011/"
#: Letters that stand alone, one after the other, as in a word that is spelled out.
_SPELLED = re.compile(r" [^\W\d_](?:,? [^\W\d_]){2,}(?![^\W\d_])")


class _Folding(dict):
    """Maps code points to folded text, worked out when first met."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        if char.translate(WRITTEN_FOR) != char:
            out = char.translate(WRITTEN_FOR)
        elif unicodedata.category(char) in ("Cf", "Mn"):
            out = ""
        else:
            parts = unicodedata.normalize("NFKD", char).lower().translate(LOOKALIKES)
            plain = "".join(c for c in parts if unicodedata.category(c) != "Mn")
            out = "".join(c if c.isalpha() else " " if c.isspace() or c in _JOINS else ", " for c in plain)
        self[code] = out
        return out


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """``text`` as lower-case words with one space before each, and a comma where a phrase ends.

    Look-alikes, letters with accents, and digits and signs read as plain letters, and spelled-out words as words.
    """
    folded = " " + " ".join(unicodedata.normalize("NFC", text or "").translate(_FOLDING).split()).replace(" ,", ",")
    return _SPELLED.sub(lambda m: " " + m[0].replace(",", "").replace(" ", ""), folded)


def word_beginnings(text: str | None) -> set[str]:
    """The beginnings of the words of a folded text, each after a space."""
    return {f" {word[:n]}" for word in set(fold(text).replace(",", " ").split()) for n in BEGINNINGS if len(word) >= n}


@dataclass
class Lexicon:
    """Entries and exception phrases (folded, each after a space) with their weights; exceptions weigh 0."""

    weights: Mapping[str, float]
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return {"weights": dict(self.weights), "_automaton": None}

    def measure(self, text: str | None) -> tuple[float, float, int]:
        """Sum of the weights matched in ``text``, its number of words, and the number of matches."""
        if self._automaton is None:
            import ahocorasick

            self._automaton = ahocorasick.Automaton()
            for entry, weight in self.weights.items():
                self._automaton.add_word(entry, (len(entry), weight))
            self._automaton.make_automaton()
        folded = fold(text)
        found, done = [], 0
        # Of entries that overlap, the first counts, and of those that begin together the longest.
        for start, end, weight in sorted(self._matches(folded), key=lambda m: (m[0], -m[1])):
            if start >= done:
                done = end
                found += [weight] if weight else []
        return sum(found), folded.count(" ") if len(folded) > 1 else 0, len(found)

    def _matches(self, folded: str) -> Iterator[tuple[int, int, float]]:
        """Start, end and weight of all entries in ``folded``; an exception must end with its word or a plural s."""
        for last, (length, weight) in self._automaton.iter(folded) if self.weights else ():
            end = last + 1
            if weight or not folded[end : end + 2].removeprefix("s")[:1].isalpha():
                yield end - length, end, weight


def weigh_entries(toxic: Mapping[str, int], clean: Mapping[str, int], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Log ratio of how often toxic and clean documents hold each entry, where it is high.

    Of entries that begin alike and stand in equally many toxic documents the longest
    is kept ("idiot", not "idi"). An entry that says no more than a shorter one that it
    begins with is left out.
    """
    weights: dict[str, float] = {}
    extended = {entry[:-1] for entry, count in toxic.items() if toxic.get(entry[:-1]) == count}
    for entry in sorted(toxic.keys() - extended, key=lambda e: (len(e), e)):
        in_toxic, in_clean = (toxic[entry] + 0.5) / (n_toxic + 1), (clean.get(entry, 0) + 0.5) / (n_clean + 1)
        weight = float(np.log(in_toxic / in_clean))
        shorter = next((weights[entry[:n]] for n in range(len(entry) - 1, 1, -1) if entry[:n] in weights), 0.0)
        if weight >= LEAST_WEIGHT and weight > shorter:
            weights[entry] = weight
    return weights


def toxicity_features(weight: np.ndarray, n_words: np.ndarray, matches: np.ndarray) -> np.ndarray:
    """What the score rests on: weight for each word of length, and how much was matched at all."""
    density = weight / (n_words + 20.0)
    return np.column_stack([np.ones(len(weight)), np.sqrt(density), density, np.log1p(matches)])


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.05, steps: int = 30) -> np.ndarray:
    """Coefficients of a lightly penalised logistic regression, by Newton steps."""
    coefficients = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1]) * penalty
    for _ in range(steps):
        p = probability(x, coefficients)
        slope = x.T @ (y - p) - ridge @ coefficients
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
        coefficients = coefficients + np.clip(change, -5, 5)
    return coefficients


def probability(x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-(x @ coefficients)))


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    coefficients: np.ndarray


def _measures(lexicon: Lexicon):
    """Struct (weight, n_words, matches) of a text column."""

    @F.pandas_udf("weight double, n_words long, matches long")
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([lexicon.measure(t) for t in texts], columns=["weight", "n_words", "matches"])

    return measured


def _counts(texts: DataFrame, entries) -> DataFrame:
    """In how many of ``texts`` each of the ``entries`` of a text stands."""
    return texts.select(F.explode(entries("text")).alias("entry")).groupBy("entry").count()


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, exceptions: Iterable[str] = EXCEPTIONS, max_labelled: int = MAX_LABELLED
) -> ToxicityModel:
    """Learn lexicon and score from ``labels`` (doc_id, toxic 0/1) of ``docs`` (doc_id, text).

    At most about ``max_labelled`` labelled documents are used. Without toxic or
    without clean ones nothing can be learned, and every score is 0.
    """
    # Written to the checkpoint folder once, since every step below reads it.
    known = labelled_sample(docs, labels, "toxic", max_labelled).checkpoint()
    toxic, clean = known.where("toxic = 1"), known.where("toxic <> 1")
    n_toxic, n_clean = toxic.count(), clean.count()

    @F.pandas_udf("array<string>")
    def beginnings(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(word_beginnings(t)), na_action=None)

    least = max(LEAST_TOXIC, int(n_toxic * LEAST_SHARE))
    in_toxic = dict(map(tuple, _counts(toxic, beginnings).where(F.col("count") >= least).collect()))
    candidates = frozenset(in_toxic)

    @F.pandas_udf("array<string>")
    def known_beginnings(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(word_beginnings(t) & candidates), na_action=None)

    in_clean = dict(map(tuple, _counts(clean, known_beginnings).collect()))
    weights = weigh_entries(in_toxic, in_clean, n_toxic, n_clean)
    lexicon = Lexicon(weights | {fold(phrase): 0.0 for phrase in exceptions})
    if not n_toxic or not n_clean:
        return ToxicityModel(lexicon, np.array([-np.inf, 0, 0, 0]))
    rows = known.select(_measures(lexicon)("text").alias("m"), "toxic").select("m.*", "toxic").toPandas()
    x = toxicity_features(rows["weight"].to_numpy(), rows["n_words"].to_numpy(), rows["matches"].to_numpy())
    return ToxicityModel(lexicon, fit_logistic(x, (rows["toxic"] == 1).to_numpy(dtype="float64")))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add to ``docs`` a score from 0 to 1 (``score``) and the number of lexicon ``matches``.

    Null and empty texts match nothing. Columns of these names are replaced.
    """
    lexicon, coefficients = model.lexicon, model.coefficients

    @F.pandas_udf("score double, matches long")
    def scored(texts: pd.Series) -> pd.DataFrame:
        found = np.array([lexicon.measure(t) for t in texts], dtype="float64").reshape(-1, 3)
        p = probability(toxicity_features(*found.T), coefficients)
        return pd.DataFrame({"score": p, "matches": found[:, 2].astype("int64")})

    return (
        docs.withColumn("_scored", scored(text))
        .withColumn("score", F.col("_scored.score"))
        .withColumn("matches", F.col("_scored.matches"))
        .drop("_scored")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. A quarter of the ids is held out from learning, to measure accuracy on."""
    checkpoint_dir(spark)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"), "matches"
    )
