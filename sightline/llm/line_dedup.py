"""Remove lines that repeat an earlier line, or nearly do, with DataFrame functions only.

Two lines are nearly equal when one edit of a word (replace, insert or delete)
turns one into the other.  The deletion neighbourhood of a line is the line
without one of its words, for each of them.  Lines that differ in one word have
such a variant in common, so equal hashes of variants bring them together:

* replaced word: both lines without the word at the same place are equal;
* inserted word: the longer line without it equals the shorter line.

Most lines have no near copy.  A word edit leaves one half of the line as it was,
so only lines that share a half with another line emit their variants.

Equal lines are found at any length.  Blank lines are no text of their own: they part
paragraphs and stay.

Lines count as earlier by document id, then by place.  A line goes if any earlier
line is nearly equal, also one that goes itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.text import WORD, read_table
from sightline.operators.numbering import number_in_order
from sightline.session import materialize, materialize_for_now

#: Shorter lines go only if all their words are equal: one word is too much of them.
LEAST_WORDS = 8


def _hash(*parts: Column, seed: int = 0) -> Column:
    return F.xxhash64(F.lit(seed), *parts)


def _line_table(docs: DataFrame, least_words: int) -> DataFrame:
    """Each line with words: its place, two hashes of its words, and hashes of its halves if it has enough words.

    Two lines whose shorter one has n words are compared by their first n // 2
    and their last n - n // 2 words.  A line takes part with n as its own number of
    words and, as the longer one, with one less.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("line", "value"))
    words = lines.select("doc_id", "text_key", "line", F.regexp_extract_all("value", F.lit(WORD), F.lit(0)).alias("words"))
    words = words.where(F.size("words") > 0).withColumn("n", F.size("words"))

    def halves(n: Column) -> list[Column]:
        half = F.floor(n / 2).cast("int")
        return [_hash(n, F.slice("words", F.lit(1), half), seed=1), _hash(n, F.slice("words", half - n, n - half), seed=2)]

    return words.select(
        "doc_id", "text_key", "line", "n", _hash("words").alias("name"), _hash("words", seed=3).alias("check"),
        F.when(F.col("n") >= least_words, F.array(*halves(F.col("n")), *halves(F.col("n") - 1))).alias("halves"))


def _around(words: str, place: str) -> list[Column]:
    """A line's words before a place and after it.  Hashed one after the other they give the hash of all of them."""
    return [F.slice(words, F.lit(1), F.col(place)), F.slice(words, F.col(place) + 2, F.size(words))]


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The lines to remove: ``doc_id, text_key`` (hash of the text) and their numbers ``lines``, from 0.

    Documents without an id come last.  Rows that agree in id and text count as
    one document, so they keep the same lines.
    """
    lines = materialize(_line_table(docs, least_words), "lines")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key", "line")
    same = ["name", "check", "n"]
    firsts = materialize(lines.groupBy(*same).agg(F.min(place).alias("first")), "first-lines")

    halves = lines.select(F.explode("halves").alias("half"), "name")
    shared = halves.groupBy("half").agg(F.min("name").alias("low"), F.max("name").alias("high")).where("low != high")
    close = firsts.join(halves.join(shared.select("half"), "half").select("name").distinct(), "name").select("name", "first")
    # Numbered by their first places, lines compare by number from here on.
    close = number_in_order(close, ["first", "name"], "number")
    homes = close.groupBy("first.doc_id", "first.text_key").agg(F.collect_list(F.struct("first.line", "name", "number")).alias("own"))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).join(
        homes.withColumnRenamed("doc_id", "home"), "text_key").where(F.col("doc_id").eqNullSafe(F.col("home")))
    words = F.regexp_extract_all(F.element_at(F.split("text", "\n"), F.col("own.line") + 1), F.lit(WORD), F.lit(0))
    close = materialize(
        texts.select("text", F.explode("own").alias("own")).select("own.name", "own.number", words.alias("words"))
        .dropDuplicates(["number"]), "close-lines")

    variants = close.select("number", "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("gone")).select(
        "number", "gone", _hash(*_around("words", "gone")).alias("rest"))
    variants, remove_variants = materialize_for_now(variants, "line-variants")
    earliest = variants.groupBy("rest", "gone").agg(F.min("number").alias("other"), F.max("number").alias("last")).where("other != last")
    replaced = variants.join(earliest.drop("last"), ["rest", "gone"]).select("number", "gone", "other", F.lit(True).alias("both"))
    inserted = variants.join(close.select(F.col("name").alias("rest"), F.col("number").alias("other")), "rest").select(
        "number", "gone", "other", F.lit(False).alias("both"))
    pairs = replaced.unionAll(inserted).where("number != other").dropDuplicates(["number", "other"])
    others = close.select(F.col("number").alias("other"), F.col("words").alias("other_words"))
    one_edit = F.concat(*_around("words", "gone")) == F.when(
        F.col("both"), F.concat(*_around("other_words", "gone"))).otherwise(F.col("other_words"))
    later = pairs.join(close, "number").join(others, "other").where(one_edit).select(F.greatest("number", "other").alias("number"))
    later = materialize(close.join(later.distinct(), "number").select("name"), "later-lines")
    remove_variants()

    kept = firsts.join(later, "name", "left_anti").select(*same, "first")
    gone = lines.join(kept, same, "left").where(F.col("first").isNull() | (F.col("first") != place))
    return gone.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines"))


def remove_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc`` (a struct of all columns), its cleaned ``text``, and ``removed``, the number of its lines that went.

    Every document stays, if with an empty text.  NULL texts stay NULL.
    """
    gone = repeated_lines(docs, least_words).select(
        F.col("doc_id").alias("home"), F.col("text_key").alias("key"), F.col("lines").alias("gone"))
    keyed = docs.select(F.struct("*").alias("doc"), "doc_id", "text", F.xxhash64("text").alias("text_key"))
    joined = keyed.join(gone, F.col("doc_id").eqNullSafe(F.col("home")) & (F.col("text_key") == F.col("key")), "left")
    left = F.filter(F.split("text", "\n"), lambda line, place: ~F.array_contains("gone", place))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return joined.select("doc", text.alias("text"), F.coalesce(F.size("gone"), F.lit(0)).alias("removed"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its remaining text and the number of lines removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc.doc_id", "text", "removed")
