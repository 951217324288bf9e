"""Removal of passages that already stand earlier in the corpus.

A window of words is a repeat if it also starts earlier. Most windows are unique, so the
search doubles its length level by level: only where short windows repeat are ones of
twice that length looked at, up to the full window. At a short level, each full window is
represented by the short one inside it that has the smallest hash. Equal windows have
equal representatives, so no repeat is missed, and only a small part of the words is looked up.

Windows are looked up by 64-bit hashes, and those of full length are compared by 32 more bits
from a second hash. Tasks hash many texts at once, as arrays of bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteline.llm.stored import stored
from quoteline.llm.texts import batch_parts
from quoteline.sources.folder import read_table

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: A random number for each byte; none for white space, which ends a word.
_BYTE = np.random.default_rng(20).integers(1, 2**64, 256, dtype="uint64")
_BYTE[[0x20, *range(0x09, 0x0E)]] = 0
#: Bytes of text, or words, that a task works on at once; more only for a longer text.
AT_ONCE = 1 << 20
#: So much of a text, to the end of a word.
_PIECE = re.compile(rb"(?s).{1,%d}[^\x20\x09-\x0D]*" % AT_ONCE)

#: Windows shorter than this repeat so often by chance that looking them up narrows little.
SHORTEST = 10

PLACES = "doc_id long, start int, place int, hash long"
WINDOWS = "doc_id long, place int, hash long, second int"
STRETCHES = "doc_id long, start int, words array<long>"


class Stretches(NamedTuple):
    """Word hashes of several stretches of text, one after the other."""

    doc_id: np.ndarray
    start: np.ndarray
    #: Where each stretch begins in ``words``, and at last where they end.
    edges: np.ndarray
    words: np.ndarray

    def owners(self) -> np.ndarray:
        """For each word, the stretch that it belongs to."""
        return np.repeat(np.arange(len(self.doc_id)), np.diff(self.edges))


def mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> np.uint64(31)) * _ODD


def factors(count: int) -> np.ndarray:
    """An odd number for each of the first places in a word, as good as independent of the others."""
    return mixed(mixed(np.arange(1, count + 1, dtype="uint64") * _ODD)) | np.uint64(1)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of UTF-8 texts, and where each text's words begin among them, and at last where they end."""
    hashes, places, at = [np.zeros(0, "uint64")], [np.zeros(0, "int64")], 0
    for piece in _PIECE.findall(b"\n".join(texts)):
        values = _BYTE[np.frombuffer(piece, "uint8")]
        inside = values != 0
        begins = np.flatnonzero(inside & np.append(True, ~inside[:-1]))
        if len(begins):
            values = values[begins[0] :]
            lengths = np.diff(begins, append=begins[0] + len(values))
            begins_here = begins - begins[0]
            values *= factors(lengths.max())[np.arange(len(values)) - np.repeat(begins_here, lengths)]
            hashes.append(mixed(mixed(np.add.reduceat(values, begins_here))))
            places.append(begins + at)
        at += len(piece)
    text_edges = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), text_edges)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every window of ``length`` words; windows of even length from their halves."""
    starts = len(hashes) - length + 1
    if starts < 1:
        return hashes[:0]
    if length == 1:
        return hashes
    first = length // 2 if length % 2 == 0 else length - 1
    left, right = window_hashes(hashes, first), window_hashes(hashes, length - first)
    return mixed(left[:starts]) + right[first : first + starts]


def smallest_places(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` values, the place of a smallest one; equal runs choose equal values."""
    places, done = np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        left, right = places[:-step], places[step:]
        places, done = np.where(values[right] < values[left], right, left), done + step
    return places


def full_windows(some: Stretches, window: int) -> np.ndarray:
    """Where full windows start that lie within one stretch."""
    room = np.repeat(some.edges[1:], np.diff(some.edges)) - np.arange(len(some.words))
    return np.flatnonzero(room >= window)


def representatives(some: Stretches, length: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the windows of ``length`` words, starts of the full windows, and the place of the smallest hash in each."""
    short, starts = window_hashes(some.words, length), full_windows(some, window)
    return short, starts, smallest_places(short, window - length + 1)[starts] if len(starts) else starts


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Stretches]]:
    """Batches of texts or of stretches in parts of bounded size, with their word hashes."""
    for batch in batches:
        of_texts = "text" in batch.schema.names
        sizes = pc.binary_length(batch["text"]) if of_texts else pc.list_value_length(batch["words"])
        for rows in batch_parts(batch, sizes, AT_ONCE):
            doc_id = rows["doc_id"].to_numpy(zero_copy_only=False)
            if of_texts:
                start = np.zeros(len(doc_id), "int64")
                words, edges = word_hashes(rows["text"].cast(pa.binary()).fill_null(b"").to_pylist())
            else:
                start = rows["start"].to_numpy(zero_copy_only=False).astype("int64")
                words = rows["words"].flatten().to_numpy(zero_copy_only=False).view("uint64")
                edges = np.append(0, np.cumsum(pc.list_value_length(rows["words"]).to_numpy(zero_copy_only=False), dtype="int64"))
            yield rows, Stretches(doc_id, start, edges, words)


def _rows(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(dict(zip((field.split()[0] for field in schema.split(", ")), columns)))


def _representative_places(length: int, window: int):
    """Where in each stretch the representatives of its full windows stand."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, some in parts(batches):
            short, _, chosen = representatives(some, length, window)
            # A smallest place stays so for neighbouring windows, hence in runs.
            chosen = chosen[np.diff(chosen, prepend=-1) != 0]
            own = some.owners()[chosen]
            place = (chosen - some.edges[own]).astype("int32")
            yield _rows(PLACES, some.doc_id[own], some.start[own].astype("int32"), place, short[chosen].view("int64"))

    return places


def _narrowed(length: int, window: int):
    """Cut stretches down to where full windows have a repeated representative."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, some in parts(batches):
            places, counts = rows["places"].flatten().to_numpy(), pc.list_value_length(rows["places"]).to_numpy()
            own = np.repeat(np.arange(len(counts)), counts)
            places = places + some.edges[own]
            repeated = np.zeros(len(some.words), dtype=bool)
            # Another row with the same doc_id may be shorter than a place.
            repeated[places[places < some.edges[own + 1]]] = True
            _, starts, chosen = representatives(some, length, window)
            alive = starts[repeated[chosen]]
            first = alive[np.diff(alive, prepend=-2) > 1]
            end = alive[np.diff(alive, append=len(some.words) + 1) > 1] + window
            own = some.owners()[first]
            lengths = end - first
            offsets = np.append(0, np.cumsum(lengths))
            words = some.words[np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], lengths)].view("int64")
            start = (some.start[own] + first - some.edges[own]).astype("int32")
            yield _rows(STRETCHES, some.doc_id[own], start, pa.ListArray.from_arrays(offsets.astype("int32"), words))

    return cut


def narrow(stretches: DataFrame, length: int, window: int, then=iter, schema: str = STRETCHES) -> DataFrame:
    """What ``then`` makes of the parts of ``stretches`` in which windows of ``length`` words occur more than once; by default these parts."""
    # The places are worked out twice, which takes less than keeping them. The repeated hashes are
    # stored, so that the join can split a hash that very many places share.
    places = stretches.mapInArrow(_representative_places(length, window), PLACES)
    repeated = stored(places.groupBy("hash").count().where("count > 1").select("hash"), "repeated")
    alive = places.join(repeated, "hash").groupBy("doc_id", "start").agg(F.collect_list("place").alias("places"))
    cut = _narrowed(length, window)
    return stretches.join(alive, ["doc_id", "start"]).mapInArrow(lambda batches: then(cut(batches)), schema)


def _all_windows(window: int):
    """Every full window. One that the same part of the batch holds earlier has no hash."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, some in parts(batches):
            starts = full_windows(some, window)
            own, hashes = some.owners()[starts], window_hashes(some.words, window)[starts]
            second = (window_hashes(mixed(~some.words), window)[starts] >> np.uint64(32)).astype("uint32")
            ids, place = some.doc_id[own], some.start[own] + starts - some.edges[own]
            order = np.lexsort((place, ids, second, hashes))
            differs = (np.diff(hashes[order]) != 0) | (np.diff(second[order]) != 0)
            group = np.flatnonzero(np.append(np.ones(min(1, len(order)), dtype=bool), differs))
            first = np.empty_like(order)
            first[order] = np.repeat(order[group], np.diff(group, append=len(order)))
            later = (ids != ids[first]) | (place != place[first])
            yield _rows(WINDOWS, ids, place.astype("int32"), pa.array(hashes.view("int64"), mask=later), second.view("int32"))

    return places


def repeated_places(docs: DataFrame, window: int = 20) -> DataFrame:
    """Where windows start that also start earlier (at a smaller doc_id, or before in the same document): (doc_id, place)."""
    lengths = [window]
    while lengths[0] % 2 == 0 and lengths[0] // 2 >= SHORTEST:
        lengths.insert(0, lengths[0] // 2)
    stretches = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.lit(0).alias("start"), "text")
    for length in lengths[:-2]:
        stretches = stored(narrow(stretches, length, window), "stretches")
    # The last stretches are used once, so they are not stored: their word hashes take about as much room as the texts.
    windows = _all_windows(window)
    full = stored(narrow(stretches, lengths[-2], window, windows, WINDOWS) if lengths[1:] else stretches.mapInArrow(windows, WINDOWS), "windows")
    # What a part has earlier is decided there; the rest are held against the first place of all.
    # Document and place as one number keep this a hash aggregate.
    at = F.expr("cast(doc_id as decimal(20, 0)) * 2147483648 + place")
    open_ = full.where("hash is not null")
    first = open_.groupBy("hash", "second").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = open_.join(stored(first.select("hash", "second", "first"), "first"), ["hash", "second"]).where(at > F.col("first"))
    return full.where("hash is null").select("doc_id", "place").unionAll(later.select("doc_id", "place"))


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) the words covered by windows that also start earlier.

    Returns doc_id, n_words, n_removed and kept: the remaining words joined by one space.
    Windows are judged on the input. A null text has no words. Rows that share a doc_id
    count as one document's, and rows without one keep all words and remove none elsewhere.
    """
    # Stored, so that the windows' shuffles are off the disks before the texts are shuffled.
    places = stored(repeated_places(docs, window).groupBy("doc_id").agg(F.collect_list("place").alias("places")), "places")

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        out = []
        for text, starts in zip(texts, places):
            # Bytes are split at ASCII white space alone.
            kept = found = (text or "").encode().split()
            if starts is not None:
                starts = starts[starts + window <= len(found)]
                edges = np.bincount(starts, minlength=len(found) + 1) - np.bincount(starts + window, minlength=len(found) + 1)
                kept = list(compress(found, np.cumsum(edges) == 0))
            out.append((len(found), len(found) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    return docs.select("doc_id", "text").join(places, "doc_id", "left").select("doc_id", cut("text", "places").alias("c")).select("doc_id", "c.*")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands earlier in the corpus, with a digest of what is left."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
