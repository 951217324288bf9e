"""Removal of exact copies with a Bloom filter.

In the first pass every text sets two bits of a filter whose bits are spread over the
cluster. Only bits set more than once matter: folded into a filter of bounded size, they
are sent to all tasks. In the second pass, a text with both bits there may have a copy,
and only such rows are shuffled and compared. All others pass straight through. A filter
that is too full for its bound lets more rows be compared, and changes no result.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteline.llm.stored import stored
from quoteline.sources.folder import read_table

#: The filter is cut into pages of this many bits (4 KB), and both bits of a text lie in one page.
PAGE_BITS = 15
#: Pages of the first pass, which are never held in one place, and of the filter that is sent to all tasks (128 MB).
SPREAD_PAGES, MOST_PAGES = 1 << 25, 1 << 15
#: Bits of the sent filter for each one that is set.
ROOM = 8


def lower_ascii(text: str) -> Column:
    """``text`` with A-Z in lower case and all else as it is; null as the empty text."""
    known = F.coalesce(F.col(text), F.lit(""))
    # Where all characters are ASCII, the faster function does the same.
    plain = F.octet_length(known) == F.char_length(known)
    return F.when(plain, F.lower(known)).otherwise(F.translate(known, ascii_uppercase, ascii_lowercase))


def _page(text_hash: Column) -> Column:
    return F.shiftrightunsigned(text_hash, 64 - SPREAD_PAGES.bit_length() + 1)


def _places(text_hash: Column) -> list[Column]:
    """The two places in its page that a text sets."""
    within = F.lit((1 << PAGE_BITS) - 1)
    return [text_hash.bitwiseAND(within), F.shiftrightunsigned(text_hash, PAGE_BITS).bitwiseAND(within)]


def repeated_bits(hashes: DataFrame) -> DataFrame:
    """The filter's bits that more than one row of ``hashes`` (text_hash) sets, as rows (page, place)."""
    first, second = _places(F.col("text_hash"))
    bits = F.array_distinct(F.array(first, second))
    count = hashes.select(_page(F.col("text_hash")).alias("page"), F.explode(bits).alias("place")).groupBy("page", "place").count()
    return count.where("count > 1").select("page", "place")


def sent_filter(bits: DataFrame) -> tuple[DataFrame, int]:
    """``bits`` as one bitmap a page, folded into at most MOST_PAGES pages, and the number of pages."""
    pages = 1
    wanted = bits.count() * ROOM >> PAGE_BITS
    while pages < min(wanted, MOST_PAGES):
        pages *= 2
    folded = F.col("page").bitwiseAND(F.lit(pages - 1)).alias("_page")
    return bits.select(folded, "place").groupBy("_page").agg(F.bitmap_construct_agg("place").alias("_bitmap")), pages


def _is_set(bitmap: str, place: Column) -> Column:
    byte = F.substring(bitmap, (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.getbit(value, place.bitwiseAND(F.lit(7)).cast("int")) == 1


def mark_copies(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Find rows of ``docs`` (doc_id, text) whose texts are equal but for the case of A-Z.

    Returns doc_id, the columns ``carry``, keep_id (the largest doc_id among equal texts),
    group_size, kept (true for one row of each group, which has that doc_id) and text_sha256
    of the text in lower case. A null text counts as an empty one. Among rows that share
    the largest doc_id, or have none, one is kept. The copies of a text are counted in every
    task before they meet, and only bounded numbers about them are shuffled to one place.
    """
    rows = docs.select("doc_id", *carry, lower_ascii("text").alias("_text")).withColumn("text_hash", F.xxhash64("_text"))
    sent, pages = sent_filter(stored(repeated_bits(rows.select("text_hash")), "bits"))
    # At most MOST_PAGES rows of 4 KB.
    tested = rows.withColumn("_page", _page(F.col("text_hash")).bitwiseAND(F.lit(pages - 1))).join(F.broadcast(sent), "_page", "left")
    first, second = _places(F.col("text_hash"))
    maybe = F.col("_bitmap").isNotNull() & _is_set("_bitmap", first) & _is_set("_bitmap", second)
    digest = F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256")

    single = tested.where(~maybe).select(
        "doc_id", *carry, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), digest
    )
    # Stored, the rows keep their numbers, which decide between equal doc_ids.
    compared = stored(tested.where(maybe).select("doc_id", *carry, digest, F.monotonically_increasing_id().alias("_row")), "compared")
    # One number for both keeps this a hash aggregate. Rows without a doc_id come last.
    place = F.coalesce(F.col("doc_id").cast("decimal(20,0)") + 1, F.lit(-(1 << 63)).cast("decimal(20,0)")) * F.lit(1 << 60).cast("decimal(19,0)") + F.col("_row")
    groups = compared.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"), F.max(place).alias("_last"))
    copies = compared.join(groups, "text_sha256").select(
        "doc_id", *carry, "keep_id", "group_size", (place == F.col("_last")).alias("kept"), "text_sha256"
    )
    return single.unionAll(copies)


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest doc_id."""
    whole = docs.select("doc_id", "text", F.struct(docs.columns).alias("_whole"))
    return mark_copies(whole, ["_whole"]).where("kept").select("_whole.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it is the one that stays."""
    return mark_copies(read_table(spark, tables_dir, "documents"))
