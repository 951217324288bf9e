"""Byte-level BPE encoding with a sentencepiece model written from a rank file.

The vocabulary is given as ranks of byte strings. Sentencepiece merges the pair
whose piece scores highest, so a piece scored by its negative rank is merged in
the order of the ranks. Bytes are mapped to one printable character each, and the
model normalises nothing, so any byte string passes through unchanged.
"""

from __future__ import annotations

import base64
import os
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteline.llm.texts import batch_parts
from quoteline.sources.folder import read_table

#: How a text is cut before merging: contractions, words, numbers, other signs, white space.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Pre-tokens whose ids a Python worker remembers, and characters whose pre-tokens it looks up together.
REMEMBERED, CHARS_AT_ONCE = 400_000, 1_000_000


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it is printable Latin-1, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol-buffers message."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the places in ``tokens``, plus one unknown piece after them."""
    to_char = byte_characters()
    normal, unknown, bpe = 1, 2, 2
    pieces = [
        _field(1, "".join(to_char[b] for b in token).encode()) + _field(2, -float(rank)) + _field(3, normal)
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, identity)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return [ranks[rank] for rank in range(len(ranks))]


class ByteBpe:
    """Encodes texts to token ids and back."""

    def __init__(self, tokens: list[bytes]) -> None:
        import regex
        from sentencepiece import SentencePieceProcessor

        self._tokens = pa.array(tokens, pa.binary())
        self._cut = regex.compile(PRE_TOKEN).findall
        self._to_char = dict(enumerate(byte_characters()))
        self._pieces = SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        #: The ids as 32-bit integers in a row, which take far less memory than lists.
        self._known: dict[str, bytes] = {}

    def _learn(self, pre_tokens: set[str]) -> None:
        """Encode the pre-tokens not yet known, all in one call."""
        new = [p for p in pre_tokens if p not in self._known]
        if len(self._known) + len(new) > REMEMBERED:
            self._known.clear()
            new = list(pre_tokens)
        mapped = [p.encode().decode("latin-1").translate(self._to_char) for p in new]
        self._known.update(zip(new, (array("i", ids).tobytes() for ids in self._pieces.encode(mapped, num_threads=1))))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text."""
        cuts = [self._cut(text) for text in texts]
        self._learn(set(chain.from_iterable(cuts)))
        ids = [b"".join(map(self._known.__getitem__, cut)) for cut in cuts]
        edges = np.cumsum([0, *map(len, ids)]) // array("i").itemsize
        return pa.ListArray.from_arrays(edges.astype("int32"), np.frombuffer(b"".join(ids), "int32"))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that the ids of each text stand for."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self._tokens.take(ids.flatten())), b"")


@cache
def _shipped_tokenizer(file_name: str) -> ByteBpe:
    """The tokenizer of a file that the session has sent to this worker."""
    return ByteBpe(read_ranks(SparkFiles.get(file_name)))


def encoded_parts(bpe: ByteBpe, batches: Iterable[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The batches with ``token_ids`` and ``decoded``, in parts of bounded size, so that long texts don't fill the memory."""
    for batch in batches:
        for rows in batch_parts(batch, pc.utf8_length(batch[text]), CHARS_AT_ONCE):
            ids = bpe.encode([t or "" for t in rows[text].to_pylist()])
            columns = dict(zip(rows.schema.names, rows.columns))
            yield pa.record_batch(columns | {"token_ids": ids, "decoded": bpe.decode(ids)})


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add to ``docs`` the array ``token_ids`` of its texts and ``decoded``, the bytes these ids stand for.

    The rank file is sent to the executors once. A null text is encoded as an empty
    one; columns of these names are replaced.
    """
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)
    added = T.StructType().add("token_ids", T.ArrayType(T.IntegerType())).add("decoded", T.BinaryType())
    fields = {field.name: field for field in [*docs.schema, *added]}
    return docs.mapInArrow(lambda batches: encoded_parts(_shipped_tokenizer(name), batches, text), T.StructType([*fields.values()]))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the decoded bytes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return encode_texts(docs, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
