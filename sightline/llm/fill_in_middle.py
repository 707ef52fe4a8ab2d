"""Fill-in-the-middle transformation: cut texts in three and put the middle last.

The cuts fall between units (a word with the white space before it, or white space at the
end of a text), so a cut is a rank among a text's unit boundaries.  ``RankIndex`` turns
ranks into positions: straight lines predict them and a stored byte corrects each
prediction exactly, which takes a byte for each unit instead of eight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.text import is_space, read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Texts are indexed together in groups of about this many bytes, to bound memory.
GROUP_BYTES = 4 << 20


class RankIndex:
    """Ascending numbers by rank, stored as line segments and the distance of each number from its line.

    A segment goes on as long as some line through its first number stays within
    ``ERROR`` of all the others, so that the rounded distances fit one byte.
    """

    ERROR = 126

    def __init__(self, values: np.ndarray):
        firsts, slopes = [], []
        start, span = 0, 256
        while start < len(values):
            steps = np.arange(1, min(span, len(values) - start))
            rise = values[start + 1 : start + 1 + len(steps)] - values[start]
            least = np.maximum.accumulate((rise - self.ERROR) / steps)
            most = np.minimum.accumulate((rise + self.ERROR) / steps)
            fits = int(np.searchsorted(least > most, True))
            if fits == len(steps) and start + span < len(values):
                span *= 4
                continue
            firsts.append(start)
            slopes.append((least[fits - 1] + most[fits - 1]) / 2 if fits else 0.0)
            start, span = start + fits + 1, max(256, 2 * fits)
        self.firsts, self.slopes = np.array(firsts, np.int64), np.array(slopes)
        self.heights = values[self.firsts] if len(values) else values
        self.residuals = np.zeros(len(values), np.int8)
        self.residuals = (values - self.find(np.arange(len(values)))).astype(np.int8)

    def find(self, ranks: np.ndarray) -> np.ndarray:
        """The numbers with these ranks, counted from 0."""
        segment = np.searchsorted(self.firsts, ranks, "right") - 1
        predicted = self.heights[segment] + np.rint(self.slopes[segment] * (ranks - self.firsts[segment])).astype(np.int64)
        return predicted + self.residuals[ranks]


def unit_boundaries(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries of the units of texts that lie one behind the other in UTF-8, in code points.

    ``ends`` are the texts' ends in bytes.  Also returns the number of units up to each end.
    """
    space = is_space(raw)
    last = ~space
    last[:-1] &= space[1:]
    last[ends[ends > np.concatenate([[0], ends[:-1]])] - 1] = True
    behind = np.flatnonzero(last) + 1
    if not len(behind):
        return np.zeros(1, np.int64), np.zeros(len(ends), np.int64)
    lengths = np.add.reduceat((raw & 0xC0) != 0x80, np.concatenate([[0], behind[:-1]]), dtype=np.int64)
    return np.concatenate([[0], np.cumsum(lengths)]), np.searchsorted(behind, ends, "right")


def _cuts_of_group(raw: np.ndarray, ends: np.ndarray, draws: list[np.ndarray]) -> list[np.ndarray]:
    boundaries, units = unit_boundaries(raw, ends)
    index = RankIndex(boundaries)
    before = np.concatenate([[0], units[:-1]])
    count = units - before
    start = index.find(before)
    cuts = [index.find(before + draw % (count + 1)) - start for draw in draws]
    return [count, np.minimum(*cuts), np.maximum(*cuts)]


def find_cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Number of units, and where the middle starts and stops in code points."""
    text = text.cast(pa.large_binary())
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    raw = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    draws = [x.to_numpy(zero_copy_only=False) for x in (first, second)]
    found, at = [], 0
    while at < len(text):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + GROUP_BYTES, "right")) - 1)
        found.append(_cuts_of_group(raw[offsets[at] : offsets[to]], offsets[at + 1 : to + 1] - offsets[at], [x[at:to] for x in draws]))
        at = to
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.StructArray.from_arrays([pa.array(x) for x in columns], ["n", "start", "stop"])


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """``doc, n, form, prefix_chars, middle_chars, output`` of each document.

    ``rate`` percent of the texts are transformed, ``suffix_first`` percent of these with the
    suffix before the prefix (form ``spm``), the others in the usual order (``psm``).  Draws
    depend on ``seed`` and ``doc_id`` only, so repeated rows get equal results and reruns agree.
    A text stays as it is (form ``plain``, lengths NULL) if it is not drawn, is empty or NULL, or
    contains one of the markers.  A NULL ``doc_id`` draws like an empty one.  ``doc`` holds
    the document's own columns, whatever their names; an empty table gives an empty result.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
    draws = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    find = F.arrow_udf(find_cuts, "struct<n: long, start: long, stop: long>")
    cut = rows.select("doc", "text", find("text", draws[0], draws[1]).alias("cut"), *[draws[k].alias(f"draw_{k}") for k in (2, 3)])
    plain = (F.col("text") == "") | F.col("text").rlike("<[PSM]>") | (F.col("draw_2") % 100 >= rate)
    form = F.when(plain, "plain").when(F.col("draw_3") % 100 < suffix_first, "spm").otherwise("psm")
    prefix = F.substring("text", F.lit(1), F.col("cut.start").cast("int"))
    middle = F.substring("text", (F.col("cut.start") + 1).cast("int"), (F.col("cut.stop") - F.col("cut.start")).cast("int"))
    suffix = F.substring("text", (F.col("cut.stop") + 1).cast("int"), F.length("text"))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)))
    moved = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc", F.col("cut.n").alias("n"), "form", F.when(moved, F.col("cut.start")).alias("prefix_chars"),
        F.when(moved, F.col("cut.stop") - F.col("cut.start")).alias("middle_chars"), output.alias("output"))


def restore(output: str, form: str) -> Column:
    """The original text of a transformed one."""
    parts = F.split(output, "<[PSM]>", -1)
    first, second, middle = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    return (F.when(F.col(form) == "plain", F.col(output)).when(F.col(form) == "spm", F.concat(second, middle, first))
            .otherwise(F.concat(first, middle, second)))


def transformed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents after the transformation, and of the texts restored from them."""
    return fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restore("output", "form").cast("binary"), 256).alias("restored_sha256"))
