"""Classify documents by quality with two views that teach each other.

One classifier sees only the text's content: its words, and the signs between them.
The other sees only what is known about the document: language, source, length and
layout.  Both start from marked documents.  In each round, either one marks unmarked
documents that it is sure of, and the other learns from them.  In the end both views'
log odds are calibrated on marked documents that neither learnt from, and added up.

Each text is read once: a table holds what the views see of every document.  Marked
documents are a bounded sample of it; unmarked ones are looked for in all of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from sightline.llm.line_features import Described, describe
from sightline.llm.quality_rules import labelled_sample
from sightline.llm.text import read_table, word_hashes
from sightline.session import materialize, materialize_for_now

#: Marked documents of each kind used for fitting, at most.
SAMPLE = 1000
#: Rounds of teaching; in each, either view marks up to ``TAUGHT`` documents of each kind whose log odds are beyond ``SURE``.
ROUNDS, TAUGHT, SURE = 5, 60, 3.0
#: The hashed words of a text are counted in so many places.
WORD_PLACES = 512

#: The place of each known language, and of each known source.
Places = list[dict[str | None, int]]
#: Finds documents that views are sure of: per view and kind, what both views see of them.
Search = Callable[[list[np.ndarray], int], dict[tuple[int, int], list[np.ndarray]]]


def content_view(text: Described, words: np.ndarray) -> np.ndarray:
    """A text's words, hashed, and what its signs look like: averages over its words, and their squares.

    Half of the words count negatively in their place, so that words which share one
    cancel out on average.
    """
    n = max(1, text.n_words)
    average = text.line_words @ text.features[:, 1:7] / n if len(text.line_words) else np.zeros(6)
    shares = np.array([*average, text.n_repeat_words / n, text.n_dup_lines / max(1, len(text.line_words)), float(text.n_words < 10)])
    signs = 1.0 - 2.0 * (words >> np.uint64(63)).astype(float)
    counts = np.bincount((words % np.uint64(WORD_PLACES)).astype(int), signs, WORD_PLACES)
    return np.concatenate([[1.0], shares, shares**2, counts / max(1.0, np.sqrt((counts**2).sum()))])


def _named(value: object) -> str | None:
    """A language or source; pandas may write a NULL as NaN."""
    return value if isinstance(value, str) else None


def known_places(marked: pd.DataFrame) -> Places:
    """A place for each language and source of the marked documents."""
    return [{value: at for at, value in enumerate(dict.fromkeys(map(_named, marked[name])))} for name in ("lang", "source")]


def metadata_view(seen: pd.DataFrame, places: Places) -> np.ndarray:
    """Language and source as indicators, and the layout: length, lines and words per line.

    Languages that have no place share an indicator, and so do sources.
    """
    words, lines = seen["n_words"].to_numpy(float), seen["n_lines"].to_numpy(float)
    layout = [np.ones(len(seen)), np.log1p(words) / 5, np.log1p(lines) / 3, np.log1p(words / np.maximum(1, lines)) / 5]
    known = [np.eye(len(own) + 1)[[own.get(_named(value), len(own)) for value in seen[name]]]
             for own, name in zip(places, ("lang", "source"))]
    return np.column_stack([*layout, *known])


def fit_logistic(inputs: np.ndarray, good: np.ndarray, ridge: float = 1e-3, steps: int = 25) -> np.ndarray:
    """Weights of a ridge-regularized logistic regression, both kinds weighing the same (Newton's method)."""
    share = np.where(good == 1, 0.5 / max(1, good.sum()), 0.5 / max(1, (1 - good).sum()))
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (share * (chance - good)) + ridge * weights
        curve = (inputs * (share * np.maximum(chance * (1 - chance), 1e-4))[:, None]).T @ inputs + ridge * np.eye(len(weights))
        move = np.linalg.solve(curve, slope)
        weights -= move * min(1, 5 / max(1e-9, np.abs(move).max()))
    return weights


class TwoViews:
    """The weights of both views, ``blend``: a constant and each view's factor for its log odds, and the ``places`` of known values."""

    def __init__(self, views: list[np.ndarray], blend: np.ndarray, places: Places):
        self.views, self.blend, self.places = views, blend, places

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Chances of good quality, in columns: by content, by metadata, and by both."""
        odds = np.stack([np.clip(x @ w, -30, 30) for x, w in zip((content, metadata), self.views)], 1)
        both = self.blend[0] + odds @ self.blend[1:]
        return 1 / (1 + np.exp(-np.clip(np.column_stack([odds, both]), -30, 30)))


def cotrain(marked: list[np.ndarray], good: np.ndarray, search: Search, places: Places) -> TwoViews:
    """Train on both views (a matrix each) of marked documents, and of unmarked ones that ``search`` finds.

    With fewer than four documents of either kind, everything is judged good.
    """
    if min((good == 1).sum(), (good == 0).sum()) < 4:
        return TwoViews([np.zeros(x.shape[1]) for x in marked], np.array([5.0, 0.0, 0.0]), places)
    rank = np.where(good == 1, np.cumsum(good == 1), np.cumsum(good == 0))
    apart = rank % 4 == 0
    known = [[x[~apart], good[~apart]] for x in marked]
    for turn in range(ROUNDS):
        views = [fit_logistic(*x) for x in known]
        for (teacher, mark), found in search(views, turn).items():
            learner = known[1 - teacher]
            learner[:] = np.vstack([learner[0], found[1 - teacher]]), np.append(learner[1], np.full(len(found[0]), mark))
    views = [fit_logistic(*x) for x in known]
    odds = np.stack([np.clip(x[apart] @ w, -30, 30) for x, w in zip(marked, views)], 1)
    return TwoViews(views, fit_logistic(np.column_stack([np.ones(len(odds)), odds]), good[apart], ridge=1e-2), places)


def describe_documents(docs: DataFrame) -> DataFrame:
    """What the views see of each document: ``doc_id, lang, source, n_words, n_lines``, and ``content`` in half precision.

    NULL texts count as empty ones.
    """

    def look(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame.pop("text").tolist()
            rows = [(text.n_words, len(text.line_words), content_view(text, words).astype(np.float16).tobytes())
                    for text, words in zip(describe(texts), word_hashes(texts, lower=True))]
            yield pd.concat([frame, pd.DataFrame(rows, frame.index, ["n_words", "n_lines", "content"])], axis=1)

    return docs.select("doc_id", "lang", "source", "text").mapInPandas(
        look, "doc_id long, lang string, source string, n_words long, n_lines long, content binary")


def _views(seen: pd.DataFrame, places: Places) -> list[np.ndarray]:
    """Both views of described documents, a row each."""
    content = np.frombuffer(b"".join(seen["content"]), np.float16).astype(float)
    return [content.reshape(len(seen), 19 + WORD_PLACES), metadata_view(seen, places)]


def _search(pool: DataFrame, places: Places) -> Search:
    """Look through a whole table of unmarked documents, each task for a few of its own.

    Of all documents that a view is sure of, those with the lowest hashes are taken,
    other ones in each round.  This tells more than the very surest, which are alike.
    """

    def search(views: list[np.ndarray], turn: int) -> dict[tuple[int, int], list[np.ndarray]]:
        def sure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            best: dict[tuple[int, int], pd.DataFrame] = {}
            for frame in frames:
                for teacher, (seen, weights) in enumerate(zip(_views(frame, places), views)):
                    odds = seen @ weights
                    for mark, found in enumerate((odds < -SURE, odds > SURE)):
                        rows = frame[found].assign(teacher=teacher, mark=mark)
                        best[teacher, mark] = pd.concat([best.get((teacher, mark), rows[:0]), rows]).nsmallest(TAUGHT, "place")
            yield from best.values()

        placed = pool.withColumn("place", F.xxhash64(F.lit(turn), "doc_id", "content"))
        found = placed.mapInPandas(sure, StructType([*placed.schema, StructField("teacher", IntegerType()), StructField("mark", IntegerType())]))
        order = Window.partitionBy("teacher", "mark").orderBy("place")
        rows = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TAUGHT).toPandas()
        return {kind: _views(own, places) for kind, own in rows.groupby(["teacher", "mark"])}

    return search


def fit_described(seen: DataFrame, labels: DataFrame) -> TwoViews:
    """Fit both views on described documents: a bounded sample of marked ones, and any that have no mark."""
    marked = labelled_sample(seen, labels, SAMPLE, "content")
    places = known_places(marked)
    # Stored, as the join may move all documents, and each round looks through them again.
    pool, remove = materialize_for_now(seen.where("n_words > 0").join(labels.select("doc_id").distinct(), "doc_id", "left_anti"), "unmarked")
    model = cotrain(_views(marked, places), marked["quality"].to_numpy(), _search(pool, places), places)
    remove()
    return model


def score_described(seen: DataFrame, model: TwoViews) -> DataFrame:
    """Per described document: ``doc_id`` and its chances of good quality: ``by_content``, ``by_metadata``, ``score``."""

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = model.scores(*_views(frame, model.places))
            yield pd.DataFrame(found, frame.index, ["by_content", "by_metadata", "score"]).assign(doc_id=frame["doc_id"])[
                ["doc_id", "by_content", "by_metadata", "score"]]

    return seen.mapInPandas(score, "doc_id long, by_content double, by_metadata double, score double")


def fit_quality(docs: DataFrame, labels: DataFrame) -> TwoViews:
    """Fit both views on documents, as ``fit_described`` does."""
    return fit_described(materialize(describe_documents(docs), "described"), labels)


def score_quality(docs: DataFrame, model: TwoViews) -> DataFrame:
    """Score documents, as ``score_described`` does.  NULL texts count as empty ones; a NULL language or source is a value of its own."""
    return score_described(describe_documents(docs), model)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's mark is kept out of fitting: a fifth of all, by a hash of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its chances of good quality by either view and by both, and whether it is kept."""
    seen = materialize(describe_documents(read_table(spark, folder, "documents")), "described")
    model = fit_described(seen.where(~held_out()), read_table(spark, folder, "labels").where(~held_out()))
    return score_described(seen, model).select("*", held_out().alias("held_out"), (F.col("score") >= 0.5).alias("kept"))
