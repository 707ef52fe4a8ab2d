"""Words, lines and word hashes of texts, shared by the corpus operators.

A word is a run of characters other than ASCII white space.  The same pattern is
used by Spark's regular expressions and by Python's.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Texts are hashed together in groups of about this many bytes, to bound memory.
GROUP_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_BYTE_CODES[_IS_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


def is_space(raw: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 texts are ASCII white space."""
    return _IS_SPACE[raw]


def small_letters(text: str | Column) -> Column:
    """The text with the letters A-Z made small, and no others."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_count(text: str | Column) -> Column:
    """Number of words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer's file, by default in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def hash_words(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word in UTF-8 bytes, and the words' byte positions."""
    word = np.concatenate([[False], ~_IS_SPACE[raw], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    steps = np.ones(len(raw), np.int64)
    steps[0] = 0
    steps[starts[1:]] = 1 - np.diff(starts)
    place = np.cumsum(steps) - starts[0]
    place[: starts[0]] = 0
    powers = np.cumprod(np.full(int((ends - starts).max()) + 1, _BASE))
    values = _BYTE_CODES[raw] * powers[np.minimum(place, len(powers) - 1)]
    return mixed(np.add.reduceat(values, starts)), starts


def word_hashes(texts: list[str | None], lower: bool = False) -> Iterator[np.ndarray]:
    """The word hashes of each text in order; none for a NULL text.

    ``lower`` makes the letters A-Z small first.
    """
    group: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode("utf-8", "replace")
        group.append(raw)
        size += len(raw) + 1
        if size > GROUP_BYTES:
            yield from _hash_group(group, lower)
            group, size = [], 0
    yield from _hash_group(group, lower)


def _hash_group(group: list[bytes], lower: bool) -> Iterator[np.ndarray]:
    if not group:
        return
    joined = b"\n".join(group)
    hashes, starts = hash_words(np.frombuffer(joined.lower() if lower else joined, np.uint8))
    ends = np.cumsum([len(x) + 1 for x in group])
    yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))
