"""Document fingerprints by winnowing.

Every run of GRAM words has a hash, and of every WINDOW consecutive runs the smallest
hash is selected, the rightmost one of equal ones. At both ends of a text, where fewer windows
reach, WINDOW - 1 runs are selected each, so short texts keep enough hashes to be compared. Two texts that share a passage of
WINDOW + GRAM - 1 words therefore share a selected hash, wherever the passage stands.
Everything is array arithmetic in Spark SQL: runs and windows grow by doubling, each
step pairing an array with itself shifted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteline.sources.folder import read_table

#: Words in a hashed run and runs in a window; powers of two.
GRAM, WINDOW = 2, 4
#: A selected entry holds the hash above these bits and, inverted, the run's position in them.
POSITION_BITS = 30
_LAST_POSITION = (1 << POSITION_BITS) - 1

#: Rows that are ordered in one piece. Pieces are cut in two levels, each with at most so many parts, so there may be a million.
PIECE_ROWS, MOST_PARTS = 4_096, 1_000


def _paired(array: str, shift: int, combine) -> Column:
    """``combine`` of each element and the one ``shift`` places on; shorter arrays stay as they are."""
    rest = F.size(array) - F.lit(shift)
    pairs = F.zip_with(F.slice(array, F.lit(1), F.greatest(rest, F.lit(0))), F.slice(array, F.lit(shift + 1), F.greatest(rest, F.lit(0))), combine)
    return F.when(rest > 0, pairs).otherwise(F.col(array))


def with_selection(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the array ``name`` of selected entries of the column ``text``, in order of position.

    A text shorter than a run counts as its words' hashes. Null texts and texts without words select nothing.
    """
    spaced = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    out = docs.withColumn("_runs", F.transform(F.filter(F.split(spaced, " "), lambda w: w != ""), lambda w: F.xxhash64(w)))
    shift = 1
    while shift < GRAM:
        out = out.withColumn("_runs", _paired("_runs", shift, lambda a, b: F.xxhash64(a, b)))
        shift *= 2
    packed = lambda h, i: F.shiftleft(F.shiftrightunsigned(h, POSITION_BITS + 1), POSITION_BITS).bitwiseOR(F.lit(_LAST_POSITION) - i)
    out = out.withColumn("_runs", F.transform("_runs", packed)).withColumn("_all", F.col("_runs"))
    shift = 1
    while shift < WINDOW:
        out = out.withColumn("_runs", _paired("_runs", shift, lambda a, b: F.least(a, b)))
        shift *= 2
    # Up to the last runs, which all follow, so the entries stay in order.
    last = F.greatest(F.size("_all") - (WINDOW - 1), F.lit(0))
    inner = F.filter("_runs", lambda e: F.lit(_LAST_POSITION) - e.bitwiseAND(F.lit(_LAST_POSITION)) < last)
    selected = F.array_distinct(F.concat(F.slice("_all", F.lit(1), F.lit(WINDOW - 1)), inner, F.slice("_all", last + 1, F.lit(WINDOW - 1))))
    return out.withColumn(name, F.coalesce(selected, F.array().cast("array<bigint>"))).drop("_runs", "_all")


def hashes_of(selection: Column) -> Column:
    """The distinct hashes of a selection."""
    return F.array_distinct(F.transform(selection, lambda e: F.shiftright(e, POSITION_BITS)))


def positions_of(selection: Column) -> Column:
    """The positions (in words, from 0) of the selected runs."""
    return F.transform(selection, lambda e: F.lit(_LAST_POSITION) - e.bitwiseAND(F.lit(_LAST_POSITION)))


def likeness(a: str, b: str) -> Column:
    """Share of the distinct hashes of two hash arrays that both have; 1 for two empty ones."""
    both, either = F.size(F.array_intersect(a, b)), F.size(a) + F.size(b)
    return F.when(either == 0, 1.0).otherwise(both / (either - both))


def _part(starts: Column, k: Column) -> Column:
    """Which of the parts that begin at ``starts`` holds ``k``, from 1."""
    return F.size(F.filter(starts, lambda start: start <= k))


def _pieces(keys: DataFrame) -> tuple[Column, DataFrame]:
    """Cut ``keys`` (k) into pieces of about PIECE_ROWS rows, at quantiles and again within these.

    Returns the first-level part of ``k``, and a row for each part: starts (of its pieces), before (pieces in earlier parts) and pieces in all.
    """
    parts = min(MOST_PARTS, math.ceil(math.sqrt(max(1, keys.count()) / PIECE_ROWS)))
    shares = [i / parts for i in range(parts)]
    starts = F.array_sort(F.array_distinct(F.concat(F.array(F.min("k")), F.percentile_approx("k", shares, 10 * MOST_PARTS))))
    top = keys.agg(starts.alias("starts")).first()["starts"]
    part = _part(F.lit(top or []).cast("array<bigint>"), F.col("k"))
    cuts = keys.groupBy(part.alias("_part")).agg(starts.alias("_starts"))
    # A row for each part, so at most MOST_PARTS.
    order = Window.orderBy("_part")
    count = F.sum(F.size("_starts"))
    return part, cuts.select("_part", "_starts", (count.over(order) - F.size("_starts")).alias("_before"), count.over(Window.partitionBy()).alias("_pieces"))


def with_next(docs: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Add columns of the row that follows by ``key`` (a long): ``columns`` maps names to new ones.

    The last row is followed by the first. Keys are cut into pieces, and the first row of each
    piece is also sent to the piece before it, so no task orders many
    rows. Rows of equal keys follow each other by the columns' values; null keys come first.
    """
    keyed = docs.withColumn("k", F.coalesce(F.col(key), F.lit(-(1 << 63))))
    part, cuts = _pieces(keyed.select("k"))
    # At most MOST_PARTS rows of as many numbers, which is 8 MB.
    placed = keyed.withColumn("_part", part).join(F.broadcast(cuts), "_part")
    piece = F.col("_before") + _part(F.col("_starts"), F.col("k"))
    before = F.when(piece == 1, F.col("_pieces")).otherwise(piece - 1)
    own, guest = F.struct(piece.alias("piece"), F.lit(False).alias("guest")), F.struct(before.alias("piece"), F.lit(True).alias("guest"))
    copies = F.when(F.array_contains("_starts", F.col("k")), F.array(own, guest)).otherwise(F.array(own))
    order = Window.partitionBy("_at.piece").orderBy("_at.guest", F.col(key).asc_nulls_first(), *columns)
    followed = placed.select(*docs.columns, F.explode(copies).alias("_at"))
    return followed.select("*", *[F.lead(c).over(order).alias(new) for c, new in columns.items()]).where("not _at.guest").drop("_at")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they change under an edit.

    The edit puts the beginning of the next document in the place of each text's last
    quarter. A fingerprint is the digest of the selected hashes and positions.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Only texts are sent on; working out their selections again takes less room than sending them.
    followed = with_next(docs, "doc_id", {"text": "next_text"})
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), F.substring("next_text", F.lit(1), cut))
    both = followed.withColumn("n_chars", F.char_length("text").cast("long")).withColumn("edited", edited)
    for column, name in (("text", "chosen"), ("edited", "edited_chosen"), ("next_text", "next_chosen")):
        both = with_selection(both, column, name)
    digest = lambda c: F.md5(F.array_join(c, ",").cast("binary"))
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        digest("chosen").alias("fingerprint"),
        digest("edited_chosen").alias("edited_fingerprint"),
        *[hashes_of(F.col(c)).alias(f"_{c}") for c in ("chosen", "edited_chosen", "next_chosen")],
    ).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("_chosen", "_edited_chosen").alias("near_edited"),
        likeness("_chosen", "_next_chosen").alias("near_next"),
    )
