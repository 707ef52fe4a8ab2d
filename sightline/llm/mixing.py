"""Mix the sources of a corpus to target weights by systematic sampling.

Every source gets a target number of words.  All documents of a source have the
same expected number of copies, target over size.  The documents are put in a
fixed order, by size, and their expected copies are summed along it, starting
at one random offset per source; a document is taken once for each whole number
that the sum crosses.  So a document's copies differ from the expectation by less than
one, and because neighbours in the order are of similar size, so does the
source's word count by little more than one document.

A source may hold most of the corpus, so no task sorts a whole source: the order
runs over strata (size class, then a hash), whose counts are summed first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.text import read_table, word_count

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of the corpus, and of a source at most.
SHARE, MOST = 1.5, 2
#: Strata of one size class; a source of n documents is ordered in pieces of about n / 5000.
SPLITS = 256


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Target words of each source, from one row per source: ``source, size``.

    Targets share ``share`` times all words by weight.  None exceeds ``most``
    times its source's size; what is cut off goes to the others by weight.  The
    sources fill up in the order of limit over weight, so one pass finds the
    level at which the rest share.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ranked = sizes.withColumns({"weight": weight, "limit": F.col("size") * F.lit(float(most))})
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) \
        / F.sum("weight").over(later)
    levelled = ranked.withColumn("level", level)
    full = F.col("limit") <= F.col("level") * F.col("weight")
    shared = F.max(F.when(~full, F.col("level"))).over(everything)
    return levelled.select("source", "size", F.when(full, F.col("limit")).otherwise(shared * F.col("weight")).alias("target"))


def plan_mix(docs: DataFrame, words: Column | None = None, key: Column | None = None, *, weights: tuple = WEIGHTS,
             share: float = SHARE, most: float = MOST, seed: int = 17, splits: int = SPLITS) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per document: ``doc`` (a struct of all its columns, whatever
    their names), ``size`` (words), ``source_size``, ``target`` and ``copies``.
    Equal inputs give equal results in every run.  Null texts have size 0, null
    sources form one source, and repeated rows count as documents of their own.
    A source without words has target 0 and no copies.  ``words`` and ``key``
    (which orders documents of equal size) may be given if ``docs`` has no text.
    """
    sized = docs.select(
        F.struct("*").alias("doc"),
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("group"),
        (word_count("text") if words is None else words).alias("size"),
        (F.xxhash64("doc_id", "text") if key is None else key).alias("key"),
    ).withColumns({
        "level": F.floor(F.log2(F.col("size") + F.lit(1.0)) * 8).cast("int"),
        "split": F.pmod(F.col("key"), F.lit(splits)).cast("int"),
    })
    strata = sized.groupBy("group", "level", "split").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    totals = strata.groupBy("group").agg(F.sum("size").alias("size")).select(
        F.when(F.col("group") != "", F.substring("group", 2, 2**31 - 1)).alias("source"), "size")
    targets = source_targets(totals, weights, share, most).select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("group"), F.col("size").alias("source_size"), "target")
    before = Window.partitionBy("group").orderBy("level", "split").rowsBetween(Window.unboundedPreceding, -1)
    starts = strata.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n", "size").join(targets, "group")

    inside = Window.partitionBy("group", "level", "split").orderBy("size", "key")
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("group")), F.lit(2**31)) / F.lit(float(2**31))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    place = F.col("before") + F.row_number().over(inside)
    crossed = F.floor(offset + place * rate) - F.floor(offset + (place - 1) * rate)
    return sized.join(starts, ["group", "level", "split"]).select("doc", "size", "source_size", "target", crossed.alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as :func:`plan_mix` takes it."""
    taken = plan_mix(docs, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes of it."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count("text").alias("size"), F.xxhash64("doc_id", "text").alias("key"))
    plan = plan_mix(docs, F.col("size"), F.col("key"))
    return plan.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
