"""Words of a text, as the operators of this package count them, and parts of large batches of texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

_WORDS = re.compile(WORD)
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def words(text: str | None) -> list[str]:
    """The words of ``text``; none for null."""
    return _WORDS.findall(text) if text else []


def ascii_lower(text: str) -> str:
    """``text`` with A-Z in lower case and every other character as it is."""
    return text.lower() if text.isascii() else text.translate(_LOWER)


def batch_parts(batch: pa.RecordBatch, sizes: pa.Array, at_once: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts whose rows' ``sizes`` sum up to about ``at_once``; more only for a larger row."""
    part = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False), dtype="int64") // at_once
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    for first, end in zip(cuts, cuts[1:]):
        yield batch.slice(first, end - first)
