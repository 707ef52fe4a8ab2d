"""Score texts for toxicity with averaged subword embeddings and a softmax.

A text is the bag of its words' subwords: runs of 4 to 6 bytes inside a word, with
white space or punctuation at either end as a sign of its own.  Each subword has a
row in an embedding matrix; the text's vector is their average, and a linear
softmax on top gives the two classes.  Both layers are trained together.  A
misspelt insult shares most of its subwords with the known one.

The model is fitted on a bounded sample of labelled rows.  Scoring needs only one
number per row, its vector's effect on the decision, so tasks receive ``ROWS``
floats (16 MB).
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.text import read_table

ROW_BITS, WIDTH = 22, 8
ROWS = 1 << ROW_BITS
#: Labelled documents of each class used for fitting, at most.
SAMPLE = 1500
#: Strengths of the penalty that are tried, each by this factor weaker than the one before.
STRENGTHS, WEAKER = 7, 0.7
#: Subwords that pass the penalty are then trained with this share of it.
RELAXED = 0.05
FOLDS = 4

_GAPS = np.array([i <= 47 or 58 <= i <= 64 or 91 <= i <= 96 or 123 <= i <= 127 for i in range(256)])
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def subwords(text: str | None) -> np.ndarray:
    """The row of each subword of a whole text, in small letters, repeats included."""
    raw = np.frombuffer(f" {(text or '').lower()}      ".encode("utf-8", "replace"), np.uint8)
    gap = _GAPS[raw]
    signs = np.where(gap, 32, raw).astype(np.uint64)
    gaps = np.concatenate([[0], np.cumsum(gap)])
    found = []
    run = signs[:-2] << np.uint64(16) | signs[1:-1] << np.uint64(8) | signs[2:]
    for n in (4, 5, 6):
        run = run[:-1] << np.uint64(8) | signs[n - 1 :]
        inside = gaps[n - 1 : len(gaps) - 1] == gaps[1 : len(gaps) - n + 1]
        found.append((run[inside] + np.uint64(n)) * _SPREAD >> np.uint64(64 - ROW_BITS))
    return np.concatenate(found).astype(np.int64)


class ToxicityModel:
    """``effects``: what each subword row adds to the log odds of toxic; ``bias``: the odds without any."""

    def __init__(self, effects: np.ndarray, bias: float):
        self.effects, self.bias = effects, bias

    def score(self, text: str | None) -> float:
        """Probability that the whole text is toxic."""
        rows = subwords(text)
        odds = self.bias + (float(self.effects[rows].sum()) / len(rows) if len(rows) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -40, 40))))


class _Bags:
    """The subwords of labelled texts: for each text and subword in it, its share of the text's subwords, scaled."""

    def __init__(self, texts: list[str | None]):
        bags = [tuple(x.astype(np.int32) for x in np.unique(subwords(text), return_counts=True)) for text in texts]
        self.n = len(texts)
        # Near copies mostly share their lowest hash.  They are held out together.
        self.fold = np.array([int((rows.astype(np.int64) * 0x9E3779B1 % 0x7FFFFFFF).min(initial=0x7FFFFFFF)) % FOLDS for rows, _ in bags])
        self.text = np.repeat(np.arange(self.n, dtype=np.int32), [len(rows) for rows, _ in bags])
        self.value = np.concatenate([(counts / max(1, counts.sum())).astype(np.float32) for _, counts in bags])
        self.place = np.concatenate([rows for rows, _ in bags])
        del bags
        where = np.zeros(ROWS, np.int32)
        where[self.place] = 1
        self.rows = np.flatnonzero(where)
        where[self.rows] = np.arange(len(self.rows))
        self.place = where[self.place]
        # Every subword varies alike, so that rare and common ones meet the same penalty.
        self.size = np.sqrt(np.bincount(self.place, self.value**2) / max(1, self.n)).astype(np.float32)
        self.value /= self.size[self.place]

    def pull(self, error: np.ndarray) -> np.ndarray:
        """How much each subword could lower the errors."""
        total, error = np.zeros(len(self.rows)), error.astype(np.float32)
        for start in range(0, len(self.text), 1 << 20):
            part = slice(start, start + (1 << 20))
            total += np.bincount(self.place[part], self.value[part] * error[self.text[part]], len(total))
        return np.abs(total)

    def columns(self, chosen: np.ndarray) -> np.ndarray:
        """The values of some subwords, a row for each text."""
        where = np.full(len(self.rows), -1, np.int32)
        where[chosen] = np.arange(len(chosen))
        used = np.flatnonzero(where[self.place] >= 0)
        found = np.zeros((self.n, len(chosen)), np.float32)
        found[self.text[used], where[self.place[used]]] = self.value[used]
        return found


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


class _Layers:
    """An embedding for each subword, nearly all of them zero, and a softmax of two classes over their average."""

    def __init__(self, bags: _Bags, seed: int):
        self.bags, self.bias = bags, 0.0
        self.chosen, self.embeddings = np.zeros(0, int), np.zeros((0, WIDTH))
        self.softmax = np.random.default_rng(seed).normal(0, 1, (WIDTH, 2))
        self.odds = np.zeros(bags.n)

    def train(self, labels: np.ndarray, importance: np.ndarray, strength: float, grow: bool = True) -> None:
        """Train both layers by gradient descent, with a penalty on the length of each embedding.

        An embedding leaves zero only if its subword lowers the errors by more than the penalty's ``strength``,
        and only if the layers may ``grow``.
        """
        for _ in range(2 if grow else 1):
            chosen = self.chosen
            if grow:
                pull = self.bags.pull(importance * (_chance(self.odds) - labels))
                chosen = np.union1d(chosen, np.flatnonzero(pull > strength))
            if not len(chosen):
                return
            known = np.zeros((len(chosen), WIDTH))
            known[np.searchsorted(chosen, self.chosen)] = self.embeddings
            inputs = self.bags.columns(chosen)
            weights = importance.astype(np.float32)
            probe = np.ones(len(chosen), np.float32)
            for _ in range(12):
                probe = inputs.T @ (weights * (inputs @ (probe / np.linalg.norm(probe))))
            rate = 3 / max(1e-9, np.linalg.norm(probe))
            ahead, pace = known, 1.0
            for _ in range(60):
                self.softmax /= np.linalg.norm(self.softmax[:, 1] - self.softmax[:, 0])
                apart = self.softmax[:, 1] - self.softmax[:, 0]
                error = weights * (_chance(inputs @ (ahead @ apart).astype(np.float32) + self.bias) - labels).astype(np.float32)
                slope = inputs.T @ error
                self.softmax -= 0.1 * np.outer(ahead.T @ slope, [-1, 1])
                self.bias -= float(error.sum())
                moved = ahead - rate * np.outer(slope, apart)
                moved *= np.maximum(0, 1 - rate * strength / np.maximum(1e-12, np.linalg.norm(moved, axis=1)))[:, None]
                faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
                ahead, known, pace = moved + (pace - 1) / faster * (moved - known), moved, faster
            used = known.any(1)
            self.chosen, self.embeddings = chosen[used], known[used]
            self.odds = inputs[:, used] @ self.effects() + self.bias

    def relaxed(self, labels: np.ndarray, importance: np.ndarray, strength: float) -> _Layers:
        """The same subwords with hardly any penalty, which would leave clear insults too weak."""
        found = copy(self)
        found.softmax = self.softmax.copy()
        found.train(labels, importance, RELAXED * strength, grow=False)
        return found

    def effects(self) -> np.ndarray:
        """What the chosen subwords add to the log odds."""
        return self.embeddings @ (self.softmax[:, 1] - self.softmax[:, 0])


def fit(texts: list[str | None], toxic: list[int], seed: int = 1) -> ToxicityModel:
    """Train embeddings and softmax together on all subwords of the texts.

    Most subwords differ between the classes by chance only.  A penalty holds them
    down; its strength is the one that does best on texts kept apart, a part of all at
    a time.  The bias is set where the two classes are told apart best.  With one
    class only, or no subwords, every score is the smoothed share of toxic texts.
    """
    labels = np.array(toxic, float)
    n = np.array([(labels == kind).sum() for kind in (0, 1)])
    share = (labels.sum() + 0.01) / (len(labels) + 1)
    flat = ToxicityModel(np.zeros(ROWS, np.float32), float(np.log(share / (1 - share))))
    if not n.all():
        return flat
    bags = _Bags(texts)
    if not len(bags.rows):
        return flat

    def importance(part: np.ndarray) -> np.ndarray:
        return sum(0.5 * (part & (labels == kind)) / max(1, (part & (labels == kind)).sum()) for kind in (0, 1))

    def descend(learnt: np.ndarray, count: int) -> Iterator[_Layers]:
        layers = _Layers(bags, seed)
        strength = float(bags.pull(learnt * (0.5 - labels)).max())
        for _ in range(count):
            strength *= WEAKER
            layers.train(labels, learnt, strength)
            yield layers.relaxed(labels, learnt, strength)

    losses = np.zeros(STRENGTHS)
    for fold in range(FOLDS):
        apart = bags.fold == fold
        for at, layers in enumerate(descend(importance(~apart), STRENGTHS)):
            losses[at] += importance(labels >= 0)[apart] @ np.logaddexp(0, np.where(labels == 1, -layers.odds, layers.odds))[apart]
    *_, layers = descend(importance(labels >= 0), int(np.argmin(losses)) + 1)
    effects = np.zeros(ROWS, np.float32)
    effects[bags.rows[layers.chosen]] = layers.effects() / bags.size[layers.chosen]
    return ToxicityModel(effects, -_best_cut(layers.odds - layers.bias, labels))


def _best_cut(odds: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the gap that leaves the fewest errors, each class weighing the same."""
    order = np.argsort(odds, kind="stable")
    ordered, toxic = odds[order], labels[order]
    errors = np.cumsum(toxic) / toxic.sum() - np.cumsum(1 - toxic) / (1 - toxic).sum()
    errors[:-1][ordered[1:] == ordered[:-1]] = np.inf
    at = int(np.argmin(errors))
    return float((ordered[at] + ordered[min(at + 1, len(ordered) - 1)]) / 2)


def fit_on_sample(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents of each class, chosen by a hash of their id.

    Rows without an id, text or label are not used.
    """
    usable = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id")
    chosen = [usable.where(F.col("toxic") == kind).orderBy(order, "doc_id").limit(sample) for kind in (0, 1)]
    rows = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
    found = rows.orderBy(order, "doc_id", "toxic", F.xxhash64("text")).limit(3 * sample).toPandas()
    return fit(found["text"].tolist(), found["toxic"].tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` as a struct column ``doc`` (whatever its columns are called) and its ``score``.

    Texts that are NULL or have no words get the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        for texts in parts:
            yield pd.Series([known.score(text) for text in texts], dtype="float64")

    return docs.select(F.struct("*").alias("doc"), score("text").alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of fitting: a fifth of all, by a hash of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was held out, its toxicity from 0 to 1, and the decision at 0.5."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_on_sample(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc.doc_id", held_out("doc.doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
