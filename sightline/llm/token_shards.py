"""Write a corpus as token ids in shards, in the order of document ids, and read it.

A shard is one row group of a compressed Parquet file: a wavelet matrix of the ids
and the ids and lengths of its documents.  Spark's writer commits the files, so a
task that is run again replaces its own.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sightline.llm.text import read_table, tokenizer_file
from sightline.llm.wavelet import WaveletMatrix
from sightline.session import fresh_folder

END_TOKEN = 2
#: A shard is closed after the document that takes it to this many tokens.
SHARD_TOKENS = 1_000_000
#: Distinct words whose ids a process remembers before it begins anew.  It keeps as many earlier ones, to take up those that return.
REMEMBERED = 150_000
#: New words are learnt together once there are this many, as that is faster than text by text.
LEARNT_AT_ONCE = 50_000
SHARD = "part int, place int, size long, bits int, doc_ids array<long>, lengths array<long>, planes array<binary>, ones array<binary>"
#: Signs that are split off if they follow a letter or digit at the end of a word.
#: Some letters normalize to one with a mark, which belongs to the signs.
CLOSING = b".,;:!?"
#: What the vocabulary splits words in small letters into: endings, letters, single digits and signs.
#: ASCII and the small letters of Latin-1 need no normalizing; "<" is left out, as special tokens begin with it.
RUN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)|(?:[a-z]++|\xc3[\x9f-\xb6\xb8-\xbf])++|[0-9]|[!-/:;=-@\[-`{-~]++")
#: Bytes that byte-level vocabularies write as other characters, which follow those of one byte in order.
BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


class WordTokenizer:
    """A tokenizer that drops white space, so that words can be encoded one by one and remembered.

    Such a vocabulary has small letters only and splits words into runs of letters or signs.
    In most words these are found here, and new ones go straight to the library's model.
    Others are normalized and split by the library.
    """

    def __init__(self, path: str):
        self.model = Tokenizer.from_file(path)
        self.bits = max(self.model.get_vocab_size() - 1, END_TOKEN).bit_length()
        self.bpe = self.model.model
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}
        self.last = np.zeros(self.model.get_vocab_size(), bool)
        self.last[[i for name, i in self.model.get_vocab().items() if name.endswith("</w>")]] = True

    def _run_ids(self, run: bytes) -> bytes:
        """The ids of a run, which are remembered."""
        ids = self.known.get(run) or self.earlier.get(run)
        if ids is None:
            signs = run.decode() if run.isascii() else run.decode("latin-1").translate(BYTE_SIGNS)
            ids = array("I", [token.id for token in self.bpe.tokenize(signs)]).tobytes()
        self.known[run] = ids
        return ids

    def _learn(self, words: set[bytes]) -> None:
        """Remember the ids of new words, in UTF-8."""
        others, known, earlier, run_ids = set(), self.known, self.earlier, self._run_ids
        again = [word for word in words if word in earlier]
        known.update(zip(again, map(earlier.get, again)))
        for word in words.difference(again):
            small = word.lower()
            if small.isalpha():
                known[word] = run_ids(small)
                continue
            runs = RUN.findall(small)
            if b"".join(runs) == small:
                known[word] = b"".join(map(run_ids, runs))
            else:
                others.add(word)
        if others:
            self._learn_others(others)

    def _learn_others(self, words: set[bytes]) -> None:
        """Remember the ids of words that the library normalizes; signs that close a word are learnt apart from it.

        Words of letters only are encoded together, and told apart by the tokens that end a word.
        """
        closed, new = {}, set()
        for word in words:
            stem = word.rstrip(CLOSING)
            if len(stem) < len(word) and normalize("NFC", stem.decode()).lower()[-1:].isalnum():
                closed[word] = stem, word[len(stem) :]
                new.update(part for part in closed[word] if part not in self.known)
            else:
                new.add(word)
        new = b" ".join(new).decode().split(" ") if new else []
        plain = [word for word in new if word.lower().isalpha()]
        ids = np.array(self.model.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) == len(plain):
            raw, start = ids.tobytes(), 0
            for word, end in zip(plain, (ends * ids.itemsize).tolist()):
                self.known[word.encode()] = raw[start:end]
                start = end
            new = [word for word in new if not word.lower().isalpha()]
        for word, found in zip(new, self.model.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word.encode()] = np.array(found.ids, np.uint32).tobytes()
        for word, (stem, signs) in closed.items():
            self.known[word] = self.known[stem] + self.known[signs]

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        first, new = 0, set()
        for i, text in enumerate(texts, 1):
            new.update({*_words(text)}.difference(self.known))
            if len(new) >= LEARNT_AT_ONCE or i == len(texts):
                self._learn(new)
                for known_text in texts[first:i]:
                    yield np.frombuffer(b"".join(map(self.known.get, _words(known_text))), np.uint32)
                first, new = i, set()
                if len(self.known) > REMEMBERED:
                    self.earlier, self.known = self.known, {}


def _words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8.  Bytes split at ASCII white space, as words do."""
    return (text or "").encode("utf-8", "replace").split()


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, read once in each Python process; tasks share the words it remembers."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


def write_shards(docs: DataFrame, path: str, tokenizer: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``doc_id, text`` into shards under ``path``, with an end token after each document.

    Documents without an id come first; texts that are NULL or empty are only
    the end token; repeated rows are written as often as they occur.
    """

    def shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_tokenizer(tokenizer)
        part, place, names, ids, size = TaskContext.get().partitionId(), 0, [], [], 0

        def shard() -> pd.DataFrame:
            matrix = WaveletMatrix.build(np.concatenate(ids), words.bits)
            return pd.DataFrame([(part, place, matrix.size, words.bits, names, [len(x) for x in ids],
                                  [x.tobytes() for x in matrix.planes], [x.tobytes() for x in matrix.ones])],
                                columns=[x.split()[0] for x in SHARD.split(", ")])

        for frame in frames:
            for name, found in zip(frame["doc_id"].astype("Int64"), words.encode(frame["text"].tolist())):
                names.append(None if name is pd.NA else int(name))
                ids.append(np.append(found, np.uint32(END_TOKEN)))
                size += len(ids[-1])
                if size >= shard_tokens:
                    yield shard()
                    place, names, ids, size = place + 1, [], [], 0
        if ids:
            yield shard()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInPandas(shards, SHARD).write.option("compression", "zstd").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the shards: ``doc_id``, ``start`` (ids of all documents before it) and its ``ids``."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, lengths, names, planes, ones, before in zip(*batch.columns):
                ends = np.concatenate([[0], np.cumsum(lengths.values.to_numpy())])
                tokens = WaveletMatrix(size.as_py(), planes.as_py(), ones.as_py()).tokens().astype(np.int32)
                for at in range(0, len(names), 500):
                    some = ends[at : at + 501]
                    ids = pa.ListArray.from_arrays((some - some[0]).astype(np.int32), tokens[some[0] : some[-1]])
                    yield pa.RecordBatch.from_arrays(
                        [names.values.slice(at, 500), pa.array(before.as_py() + some[:-1]), ids], ["doc_id", "start", "ids"])

    shards = spark.read.schema(SHARD).parquet(path)
    order = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("part", "place", F.coalesce(F.sum("size").over(order), F.lit(0)).alias("before"))
    placed = shards.join(F.broadcast(before), ["part", "place"])
    return placed.select("size", "lengths", "doc_ids", "planes", "ones", "before").mapInArrow(
        documents, "doc_id long, start long, ids array<int>")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, from the written files: its place, its number of ids and their checksum."""
    path = fresh_folder(spark, "token-shards")
    write_shards(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))

    def checksum(ids: pa.Array) -> pa.Array:
        raw, ends = memoryview(ids.values.to_numpy().astype("<u4")).cast("B"), (ids.offsets.to_numpy() * 4).tolist()
        return pa.array([zlib.crc32(raw[start:end]) for start, end in zip(ends, ends[1:])], pa.int64())

    return read_shards(spark, path).select(
        "doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), F.arrow_udf(checksum, "long")("ids").alias("ids_crc32"))
