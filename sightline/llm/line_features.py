"""Counts and shares that describe the lines of texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from sightline.llm.text import GROUP_BYTES, hash_words

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
FEATURES = ("one", "capitals", "symbols", "digits", "exclamations", "repeated_words", "word_length", "length", "duplicate")


class Described(NamedTuple):
    """A text's counts, and the features and words of each of its lines that has a word."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    features: np.ndarray
    line_words: np.ndarray


def _is(signs: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(signs)] = 1
    return table


_LETTERS = _is(bytes([*range(65, 91), *range(97, 123)]))
_CAPITALS = _is(bytes(range(65, 91)))
_SYMBOLS, _DIGITS, _EXCLAMATIONS = _is(SYMBOLS), _is(b"0123456789"), _is(b"!")
#: First bytes of characters that are not white space.
_CHARS = 1 - _is(bytes([0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)]))


def repeated_window_words(words: np.ndarray) -> int:
    """How many words stand in a window of five words that occurs twice or more."""
    if len(words) <= WINDOW:
        return 0
    windows = np.zeros(len(words) - WINDOW + 1, np.uint64)
    for place in range(WINDOW):
        windows = (windows ^ words[place : place + len(windows)]) * np.uint64(0x9E3779B97F4A7C15 + 2 * place)
        windows ^= windows >> np.uint64(29)
    _, where, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[where] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    change[again] += 1
    change[again + WINDOW] -= 1
    return int((np.cumsum(change) > 0).sum())


def describe(texts: list[str | None]) -> Iterator[Described]:
    """Describe whole texts, in order.  A NULL text is an empty one."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size > GROUP_BYTES:
            yield from _describe_group(group)
            group, size = [], 0
    if group:
        yield from _describe_group(group)


def _describe_group(texts: list[str]) -> Iterator[Described]:
    encoded = [text.encode("utf-8", "replace") + b"\n" for text in texts]
    raw = np.frombuffer(b"".join(encoded), np.uint8)
    starts = np.concatenate([[0], np.flatnonzero(raw == 10)[:-1] + 1])
    words, places = hash_words(raw)
    line = np.searchsorted(starts, places, "right") - 1
    n = np.bincount(line, minlength=len(starts))
    again = np.zeros(len(words))
    again[1:] = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
    total = {name: np.add.reduceat(table[raw], starts) for name, table in (
        ("letters", _LETTERS), ("capitals", _CAPITALS), ("symbols", _SYMBOLS), ("digits", _DIGITS),
        ("exclamations", _EXCLAMATIONS), ("chars", _CHARS))}
    some, letters = np.maximum(n, 1), np.maximum(total["letters"], 1)
    features = np.stack([
        np.ones(len(starts)), total["capitals"] / letters, np.minimum(total["symbols"] / some, 3), total["digits"] / np.maximum(total["chars"], 1),
        np.minimum(total["exclamations"] / some, 3), np.bincount(line, again, len(starts)) / some,
        np.minimum(total["chars"] / some / 10, 3), np.log1p(n) / 5, np.zeros(len(starts))], 1)

    first_line = first_word = 0
    for text in texts:
        lines = text.split("\n")
        own = slice(first_line, first_line + len(lines))
        n_words = int(n[own].sum())
        seen: set[str] = set()
        for place, value in enumerate(lines):
            if n[first_line + place]:
                features[first_line + place, -1] = value in seen
                seen.add(value)
        used = n[own] > 0
        yield Described(
            n_words, int(total["chars"][own].sum()), int(total["symbols"][own].sum()), int(features[own, -1].sum()),
            repeated_window_words(words[first_word : first_word + n_words]), features[own][used], n[own][used])
        first_line, first_word = own.stop, first_word + n_words
