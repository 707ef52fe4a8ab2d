"""Keep documents by counting rules and by the share of content among their lines.

A linear-chain conditional random field labels the lines of a document as content or
boilerplate: each line's features speak for a label, and neighbours tend to have
the same one.  Viterbi decoding finds the best labels of the whole sequence.  A
document stays if lines with at least half of its words are content.

The field is trained on a bounded sample of documents marked good or bad.  Lines take
their document's mark, and runs of good and bad lines are joined in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.line_features import FEATURES, describe
from sightline.llm.text import read_table

#: Marked documents of each kind used for training, at most.
SAMPLE = 600
#: Lines that training looks at together, and the average length of a run of content or boilerplate among them.
SEQUENCE, RUN = 64, 8
LEAST_WORDS, MOST_REPEATED, LEAST_CONTENT = 10, 20, 0.5


class LineField:
    """``weights``: of each feature for each label (0 boilerplate, 1 content); ``moves``: of a label after another."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    def labels(self, features: np.ndarray) -> np.ndarray:
        """The likeliest labels of a document's lines, by Viterbi decoding."""
        scores = (features @ self.weights).tolist()
        (a, b), (c, d) = self.moves.tolist()
        back, (low, high) = [], scores[0] if scores else (0, 0)
        for next_low, next_high in scores[1:]:
            back.append((low + a < high + c, low + b < high + d))
            low, high = max(low + a, high + c) + next_low, max(low + b, high + d) + next_high
        found = [high >= low] if scores else []
        for step in reversed(back):
            found.append(step[found[-1]])
        return np.array(found[::-1], bool)


def alternating_lines(documents: list[np.ndarray], good: list[int], seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of ``SEQUENCE`` lines that change between good and bad documents' lines, and each line's mark.

    Lines keep their order.  Runs of either kind are ``RUN`` lines long on average.
    Every line is used; those of the scarcer kind repeat until both are even.
    """
    kinds = [np.concatenate([lines for lines, mark in zip(documents, good) if mark == kind]) for kind in (0, 1)]
    half = SEQUENCE // 2
    n = -(-max(map(len, kinds)) // half) * half
    ends = np.cumsum(np.random.default_rng(seed).geometric(1 / RUN, n))
    runs = [np.split(np.resize(lines, (n, lines.shape[1])), ends[ends < n]) for lines in kinds]
    joined = np.concatenate([run for pair in zip(*runs) for run in pair])
    marks = np.concatenate([np.full(len(run), kind) for pair in zip(*runs) for kind, run in enumerate(pair)])
    return joined.reshape(-1, SEQUENCE, joined.shape[1]), marks.reshape(-1, SEQUENCE)


def train_field(documents: list[np.ndarray], good: list[int], epochs: int = 150, rate: float = 0.1) -> LineField:
    """Fit a field to the features of documents' lines by maximum likelihood (Adam, with a small ridge).

    The field learns from lines of both kinds in turn, so that it can tell the parts
    of a mixed document apart.  Without lines of both kinds every line is content.
    """
    weights, moves = np.zeros((len(FEATURES), 2)), np.zeros((2, 2))
    if len({mark for lines, mark in zip(documents, good) if len(lines)}) < 2:
        weights[0, 1] = 1.0
        return LineField(weights, moves)
    lines, marks = alternating_lines(documents, good)
    truth = np.eye(2)[marks]
    seen = np.einsum("sti,stj->ij", truth[:, :-1], truth[:, 1:]) / marks.size
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, moves)]
    for step in range(1, epochs + 1):
        scores = lines @ weights
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, SEQUENCE):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1)
        for t in range(SEQUENCE - 1, 0, -1):
            behind[:, t - 1] = np.logaddexp.reduce(moves + (scores[:, t] + behind[:, t])[:, None, :], axis=2)
        whole = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        chance = np.exp(ahead + behind - whole)
        joint = np.exp(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - whole[..., None])
        slopes = [np.tensordot(lines, chance - truth, ((0, 1), (0, 1))) / marks.size + 1e-4 * weights,
                  joint.sum((0, 1)) / marks.size - seen + 1e-4 * moves]
        for value, slope, (mean, square) in zip((weights, moves), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineField(weights, moves)


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int, content: str = "text") -> pd.DataFrame:
    """At most ``sample`` documents of each quality mark, chosen by a hash of their id, with all columns.

    Rows whose ``content`` is NULL are not used.
    """
    usable = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality").distinct()
    order = F.xxhash64("doc_id")
    chosen = [usable.where(F.col("quality") == kind).orderBy(order, "doc_id").limit(sample) for kind in (0, 1)]
    found = docs.where(F.col(content).isNotNull()).join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
    return found.orderBy(order, "doc_id", "quality", F.xxhash64(content)).limit(3 * sample).toPandas()


def apply_rules(docs: DataFrame, field: LineField) -> DataFrame:
    """Per document: ``doc_id``, its counts, ``base_failed``, ``content`` (share of its words) and ``kept``.

    A NULL text has no words, so it fails.  Repeated rows are judged alike.
    """

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in describe(frame["text"].tolist()):
                failed = text.n_words < LEAST_WORDS or 100 * text.n_repeat_words > MOST_REPEATED * text.n_words
                content = float(text.line_words[field.labels(text.features)].sum() / max(1, text.n_words))
                rows.append((*text[:5], failed, content, not failed and content >= LEAST_CONTENT))
            columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "content", "kept"]
            yield pd.DataFrame(rows, columns=columns).assign(doc_id=frame["doc_id"].to_numpy())[["doc_id", *columns]]

    return docs.select("doc_id", "text").mapInPandas(
        judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "base_failed boolean, content double, kept boolean")


def rule_results(spark: SparkSession, folder: str) -> DataFrame:
    """The rules' counts and decision for each document, with a field trained on the folder's labels."""
    docs = read_table(spark, folder, "documents")
    marked = labelled_sample(docs.select("doc_id", "text"), read_table(spark, folder, "labels"), SAMPLE)
    field = train_field([text.features for text in describe(marked["text"].tolist())], marked["quality"].tolist())
    return apply_rules(docs, field)
