"""Encode texts to the ids of a SentencePiece BPE vocabulary, and decode them.

The pieces are the keys of an Aho-Corasick automaton.  One pass over a word finds,
by the automaton's output links, every piece that ends at each position; a Viterbi
table keeps for each position the best piece that a valid path ends with.

A path is valid if merging would produce it.  That holds exactly when it holds for
each two neighbouring pieces, so it can be decided while the table is filled: the
boundary between two pieces must outlast all merges that lead to them.  The ids
are therefore those that the vocabulary's models were trained with, in linear
time also for very long words.

Only the vocabulary is read from the model's file.  It must join spaces to the front of
words, never join letters to signs, and have a piece for each byte, as is usual.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.text import read_table, tokenizer_file

SPACE = "▁"
#: Words whose ids a process remembers, in bytes with what a dictionary needs for each.
REMEMBERED_BYTES, ENTRY_BYTES = 24 << 20, 200
#: Neighbouring pieces of which a process remembers whether they are valid.
REMEMBERED_PAIRS = 200_000
#: Texts whose ids are handed on together.
TEXTS_AT_ONCE = 200
NEVER = float("inf")

#: A word with the spaces before it, signs and digits likewise, spaces alone, or a line break.
_letters = r"[^\W\d_¹²³]"
_chunks = re.compile(rf"{SPACE}*{_letters}+|{SPACE}*(?:(?!{_letters})[^{SPACE}\n])+|{SPACE}+|\n")


class Pieces:
    """A vocabulary, by the path of its model file."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self.names = [model.id_to_piece(i) for i in range(size)]
        self.lengths = [len(name) for name in self.names]
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special = {i for i in range(size) if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        self.ids = {name: i for i, name in enumerate(self.names) if i not in special}
        if any(_chunks.fullmatch(name) is None for name in self.ids):
            raise ValueError("pieces that join letters to signs, or spaces to the end of a word, are not supported")
        self.rank = {name: -model.get_score(i) for name, i in self.ids.items()}
        self.bytes = [name.replace(SPACE, " ").encode() for name in self.names]
        for byte, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([byte])
        self.runs = sorted((len(name) for name in self.ids if not name.strip(SPACE)), reverse=True)
        self.halves: dict[str, tuple[str, str]] = {}
        self.stable_pairs: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        for name in sorted(self.ids, key=self.rank.get):
            if len(name) == 1 or self._find_halves(name):
                self.automaton.add_word(name, (self.ids[name], len(name)))
        self.automaton.make_automaton()
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def _find_halves(self, name: str) -> bool:
        """Find the two pieces whose merge makes ``name``; pieces that no merge makes are unused."""
        for at in range(1, len(name)):
            left, right = name[:at], name[at:]
            if all(len(x) == 1 or x in self.halves for x in (left, right)) and self._stable(left, right, self.rank[name]):
                self.halves[name] = left, right
                return True
        return False

    def _stable(self, left: str, right: str, before: float = NEVER) -> bool:
        """Whether the boundary of two pieces outlasts all merges of a rank under ``before``.

        Goes back in time, undoing the later merge of the two neighbours of the boundary.
        They would have been merged with each other if that merge ranked before the next
        one of either; of equal merges, the leftmost comes first.
        """
        until_left = until_right = before
        while True:
            merge = self.rank.get(left + right, NEVER)
            if merge < until_left and merge <= until_right and merge < before:
                return False
            born_left = self.rank[left] if len(left) > 1 else -1
            born_right = self.rank[right] if len(right) > 1 else -1
            if born_left < 0 and born_right < 0:
                return True
            if born_left > born_right:
                until_left, left = born_left, self.halves[left][1]
            else:
                until_right, right = born_right, self.halves[right][0]

    def _path(self, word: str) -> list[int]:
        """The ids of a word with one space before it at most.

        A position has one valid last piece at most, so once it is found the
        shorter ones of the same position are passed over.
        """
        size, stable = len(self.names), self.stable_pairs
        last = [-1] * len(word)  # a character without a piece is left as -1
        for end, (piece, length) in self.automaton.iter(word):
            if last[end] >= 0:
                continue
            start = end - length
            if start >= 0 and last[start] >= 0:
                pair = last[start] * size + piece
                valid = stable.get(pair)
                if valid is None:
                    if len(stable) > REMEMBERED_PAIRS:
                        stable.clear()
                    valid = stable[pair] = self._stable(self.names[last[start]], self.names[piece])
                if not valid:
                    continue
            last[end] = piece
        path, at = [], len(word) - 1
        while at >= 0:
            piece = last[at]
            if piece >= 0:
                path.append(piece)
                at -= self.lengths[piece]
            else:
                path += [self.byte_ids[byte] for byte in reversed(word[at].encode("utf-8", "replace"))]
                at -= 1
        path.reverse()
        return path

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of a word with the spaces before it, as 32-bit integers.

        Runs of spaces merge last, so the word takes its space first if it can.
        """
        word = chunk.lstrip(SPACE)
        spaces = len(chunk) - len(word)
        path = self._path((SPACE if spaces else "") + word) if word else []
        if spaces and path:
            path, spaces = (path[1:], spaces) if path[0] == self.ids[SPACE] else (path, spaces - 1)
        runs = []
        while spaces:
            run = next(n for n in self.runs if n <= spaces)
            runs.append(self.ids[SPACE * run])
            spaces -= run
        return np.array(runs + path, np.int32).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; none for an empty or NULL one."""
        known, found = self.known, []
        for chunk in _chunks.findall((SPACE + text).replace(" ", SPACE)) if text else []:
            ids = known.get(chunk)
            if ids is None:
                ids = self._encode_chunk(chunk)
                if len(chunk) < 64:
                    if self.known_bytes > REMEMBERED_BYTES:
                        known.clear()
                        self.known_bytes = 0
                    known[chunk] = ids
                    self.known_bytes += len(chunk) + len(ids) + ENTRY_BYTES
            found.append(ids)
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids.  A sign that stands for the space in the vocabulary becomes a space."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


_loaded: dict[str, Pieces] = {}


def pieces(path: str) -> Pieces:
    """The vocabulary of a file, read once in each Python process."""
    if path not in _loaded:
        _loaded[path] = Pieces(path)
    return _loaded[path]


def few_texts(parts: Iterator[pa.Array]) -> Iterator[list[str | None]]:
    """The texts of larger parts, few at a time, as lists of ids take several times their room while they are handed on."""
    for part in parts:
        for at in range(0, len(part), TEXTS_AT_ONCE):
            yield part.slice(at, TEXTS_AT_ONCE).to_pylist()


def encode_parts(parts: Iterator[pa.Array], path: str) -> Iterator[pa.Array]:
    """The ids of texts, in order, in parts of few texts."""
    for texts in few_texts(parts):
        yield pa.array([pieces(path).encode(text) for text in texts], pa.list_(pa.int32()))


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc`` (a struct of all columns) and ``ids`` (array of int, empty for a NULL text)."""

    def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_parts(parts, path)

    return docs.select(F.struct("*").alias("doc"), F.arrow_udf(encode, "array<int>")("text").alias("ids"))


def decode_ids(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with the ``text`` of their column ``ids``; NULL ids give NULL."""

    @F.pandas_udf("string")
    def decode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in parts:
            yield pd.Series([None if x is None else pieces(path).decode(x) for x in ids], dtype=object)

    return rows.withColumn("text", decode("ids"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its ids, their number, and whether decoding them gives the text back."""
    path = tokenizer_file("piece_bpe_32k.model")

    # Both ways in one function, as two would keep the vocabulary in two processes.
    def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in few_texts(parts):
            ids = [pieces(path).encode(text) for text in texts]
            restored = [pieces(path).decode(own) == (text or "") for own, text in zip(ids, texts)]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(restored)], ["ids", "restored"])

    encode = F.arrow_udf(encode, "struct<ids: array<int>, restored: boolean>")
    found = read_table(spark, folder, "documents").select("doc_id", encode("text").alias("found"))
    return found.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"), "found.ids", "found.restored")
