"""Score documents with a byte model and a word model learnt from the same corpus.

The corpus is cut into blocks of about ``BLOCK_DOCS`` documents.  Each block counts
its words and its runs of six bytes, in arrays cut by hash.  The arrays of equal hash meet
in one task, which adds them up over all blocks and sends each block the totals of its own
words only.  So neither a vocabulary nor a text is ever held whole by one task.

The byte model uses the counts of all contexts.  A byte's probability depends only on its
run, so each distinct run is scored once, from the shorter contexts to the longer ones, and
each block gets the scores of its own runs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.partial_matching import ORDER, plain_bytes, runs
from sightline.llm.text import read_table, word_hashes
from sightline.session import materialize

BLOCK_DOCS = 4000
#: Texts are scored together up to about this many bytes.
GROUP_BYTES = 1 << 20
#: The token after each text's last word.
END = np.uint64(0x5E17)
PART = "kind string, bucket long, block long, codes binary, counts binary"


def _planes(codes: np.ndarray) -> bytes:
    """Codes with their first bytes together, then their second ones, and so on, which compresses better."""
    return codes.view(np.uint8).reshape(-1, 8).T.tobytes()


def _codes(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _packed(counts: np.ndarray) -> bytes:
    """Counts in as few bytes as the largest needs."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def _counts(raw: bytes, size: int) -> np.ndarray:
    """The packed counts of so many codes."""
    return np.frombuffer(raw, f"u{len(raw) // size}" if size else np.uint8).astype(np.int64)


def _words(texts: list[str | None]) -> list[np.ndarray]:
    return [np.append(words, END) for words in word_hashes(texts, lower=True)]


def _groups(texts: list[str | None]) -> list[list[bytes]]:
    groups, size = [[]], 0
    for text in map(plain_bytes, texts):
        if size > GROUP_BYTES:
            groups.append([])
            size = 0
        groups[-1].append(text)
        size += len(text) + ORDER + 1
    return groups


def _added(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes, sorted, and the sums of their counts."""
    if not codes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    distinct, where = np.unique(np.concatenate(codes), return_inverse=True)
    return distinct, np.bincount(where, np.concatenate(counts), len(distinct)).astype(np.int64)


def _count_block(buckets: int):
    def count(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        """The block's words and runs, with their counts in its training texts."""
        training = frame["training"].to_numpy(bool)
        words = _words(frame["text"].tolist())
        found = {"word": _added(words, [np.full(len(x), use, np.int64) for x, use in zip(words, training)])}
        pieces = [(use, *np.unique(runs(group)[0], return_counts=True))
                  for use in (True, False) for group in _groups(frame["text"][training == use].tolist()) if group]
        found["run"] = _added([x for _, x, _ in pieces], [n * use for use, _, n in pieces])
        rows = []
        for kind, (codes, counts) in found.items():
            bucket = (codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(1, buckets + 1, dtype=np.uint64))
            for at, own in enumerate(np.split(order, ends[:-1])):
                if len(own):
                    rows.append((kind, at, key[0], _planes(codes[own]), _packed(counts[own])))
        return pd.DataFrame(rows, columns=["kind", "bucket", "block", "codes", "counts"])

    return count


def _add_bucket(frame: pd.DataFrame) -> pd.DataFrame:
    """Totals over all blocks: of words for each block that has them, of runs once, beside each block's runs."""
    codes = [_codes(x) for x in frame["codes"]]
    distinct, totals = _added(codes, [_counts(x, len(own)) for x, own in zip(frame["counts"], codes)])
    kind, bucket = frame["kind"][0], frame["bucket"][0]
    if kind == "word":
        rows = [("total", bucket, int((totals > 0).sum()), b"", totals.sum().tobytes())]
        rows += [(kind, bucket, block, _planes(own), _packed(totals[np.searchsorted(distinct, own)]))
                 for block, own in zip(frame["block"], codes)]
    else:
        rows = [("all runs", bucket, -1, _planes(distinct), _packed(totals))]
        rows += [(kind, bucket, block, _planes(own), b"") for block, own in zip(frame["block"], codes)]
    return pd.DataFrame(rows, columns=["kind", "bucket", "block", "codes", "counts"])


def _shorter_runs(frames):
    """The counts of runs and of their ends.  Only whole runs keep their bucket."""
    for frame in frames:
        for bucket, codes, counts in zip(frame["bucket"], frame["codes"], frame["counts"]):
            codes = _codes(codes)
            counts = _counts(counts, len(codes))
            for k in range(ORDER + 1):
                own, n = _added([codes & np.uint64((1 << 8 * (k + 1)) - 1)], [counts])
                yield pd.DataFrame({"level": k, "bucket": bucket if k == ORDER else -1, "code": own.view(np.int64), "n": n})


def _run_scores(all_runs: DataFrame) -> DataFrame:
    """``bucket, code, score``: the log10 probability of each run's last byte after the others.

    Level k has the bytes after contexts of k bytes.  Each is joined to the same byte after the
    context without its first byte, which at most 256 longer ones share.  ``lower`` is the
    byte's score by the shorter contexts, without the bytes that this context rules out there.
    """
    levels = materialize(all_runs.mapInPandas(_shorter_runs, "level int, bucket long, code long, n long").groupBy(
        "level", "bucket", "code").agg(F.sum("n").alias("n")), "context-counts")
    context = Window.partitionBy(F.shiftrightunsigned("code", 8))
    counted = [F.sum("n").over(context).alias("total"), F.count_if(F.col("n") > 0).over(context).alias("kinds")]
    table = levels.where("level = 0").select("bucket", "code", "n", *counted).withColumn("lower", -F.log10(F.greatest(F.lit(1), 256 - F.col("kinds"))))
    for k in range(1, ORDER + 1):
        shorter = table.select(F.col("code").alias("end"), *[F.col(x).alias(f"{x}_1") for x in ("n", "total", "kinds", "lower")])
        joined = levels.where(F.col("level") == k).join(shorter, F.col("code").bitwiseAND(F.lit((1 << 8 * k) - 1)) == F.col("end"))
        ruled_out = F.sum(F.when(F.col("n") > 0, F.col("n_1")).otherwise(0)).over(context)
        table = joined.select("*", *counted, ruled_out.alias("ruled_out")).select(
            "bucket", "code", "n", "total", "kinds", _score("n_1", F.col("total_1") - F.col("ruled_out"), F.col("kinds_1") - F.col("kinds"), "lower_1").alias("lower"))
    return table.select("bucket", "code", _score("n", F.col("total"), F.col("kinds"), "lower").alias("score"))


def _score(n: str, total: Column, kinds: Column, lower: str) -> Column:
    """A byte's log10 probability after a context that has it ``n`` times, or after an escape from it."""
    whole = F.log10(total + kinds)
    return F.when(F.col(n) > 0, F.log10(n) - whole).when(kinds > 0, F.log10(kinds) - whole + F.col(lower)).otherwise(F.col(lower))


def _answer(own: pd.DataFrame, scored: pd.DataFrame) -> pd.DataFrame:
    """For each block the scores of its runs in this bucket."""
    order = np.argsort(scored["code"].to_numpy())
    codes, scores = scored["code"].to_numpy()[order].view(np.uint64), scored["score"].to_numpy()[order]
    return own.assign(counts=[scores[np.searchsorted(codes, _codes(x))].tobytes() for x in own["codes"]])


def _by_code(rows: pd.DataFrame, read: Callable[[bytes, int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All codes of a block, sorted, and what is known of each."""
    parts = [_codes(x) for x in rows["codes"]]
    codes = np.concatenate([np.zeros(0, np.uint64), *parts])
    known = np.concatenate([read(b"", 0), *[read(x, len(own)) for x, own in zip(rows["counts"], parts)]])
    order = np.argsort(codes)
    return codes[order], known[order]


def score_documents(docs: DataFrame, training: Column, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Per document: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    Both models learn from the rows where ``training`` is true.  ``score`` is the byte
    model's log10 probability of the text's words, ``base_score`` that of
    their frequencies: each word's count plus 0.1 over all.  A NULL text is an empty one, which
    has only its end to predict.  Repeated rows count as often as they occur.
    """
    blocks = max(1, -(-docs.count() // block_docs))
    texts = docs.select(
        "doc_id", "text", training.alias("training"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    parts = texts.groupBy("block").applyInPandas(_count_block(blocks), PART)
    totals = materialize(parts.groupBy("kind", "bucket").applyInPandas(_add_bucket, PART), "corpus-counts")
    scored = _run_scores(totals.where("kind = 'all runs'"))
    chances = totals.where("kind = 'run'").groupBy("bucket").cogroup(scored.groupBy("bucket")).applyInPandas(_answer, PART)
    sums = totals.where("kind = 'total'").select("block", "counts").mapInPandas(
        lambda frames: (pd.DataFrame({"v": x["block"], "n": [int(np.frombuffer(c, np.int64)[0]) for c in x["counts"]]}) for x in frames),
        "v long, n long").agg(F.coalesce(F.sum("v"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    distinct, size = int(sums[0]), int(sums[1])

    def score(frame: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        codes, known = _by_code(counts[counts["kind"] == "word"], _counts)
        run_codes, chance = _by_code(counts[counts["kind"] == "run"], lambda raw, _: np.frombuffer(raw, np.float64))
        rows = []
        for words in _words(frame["text"].tolist()):
            found = known[np.searchsorted(codes, words)]
            rows.append((len(words), int((found > 0).sum()), float(np.log10((found + 0.1) / (size + 0.1 * (distinct + 1))).sum())))
        scores = []
        for group in _groups(frame["text"].tolist()):
            if group:
                code, sizes = runs(group)
                scores.append(np.add.reduceat(chance[np.searchsorted(run_codes, code)], np.cumsum(sizes) - sizes))
        result = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score"])
        return result.assign(doc_id=frame["doc_id"], train_tokens=size, score=np.concatenate([np.zeros(0), *scores]))[
            ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]]

    known = totals.where("kind = 'word'").unionAll(chances).select("kind", "block", "codes", "counts")
    return texts.select("doc_id", "text", "block").groupBy("block").cogroup(known.groupBy("block")).applyInPandas(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a tenth of all, by a hash of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 10 == 0, F.lit(False))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was held out of training, and its scores by both models."""
    scores = score_documents(read_table(spark, folder, "documents").select("doc_id", "text"), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
