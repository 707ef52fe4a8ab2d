"""Fingerprints of documents that add up, with DataFrame functions only.

A text is the multiset of its paragraphs' sentences.  Each has a hash of 128 bits; the
fingerprint counts, for every bit, the parts whose hash has it set, modulo
2 ** 31, which no text reaches, along with the number of parts.  So it doesn't depend on the order of the
parts, and the fingerprint of a text to which a part is added (or from which one is
taken) is the sum (or difference) of both.  Unrelated parts agree in half of
the bits, so the counts also tell how much two texts have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.text import read_table
from sightline.operators.numbering import number_in_order

#: Two counters share a 64-bit number; each leaves room for a carry that the next sum removes.
_COUNTERS = 0x7FFFFFFF7FFFFFFF
#: So many parts are first counted four bits at a time, in 16 bits each, which they can't exceed.
_GROUP, _FIRST_BITS, _EVEN = 0x7FFF, 0x0001000100010001, 0x0000FFFF0000FFFF
#: Width of the ranges of ids that one task orders.
RANGE = 1000


def add_up(a: str, b: str) -> str:
    """SQL for the sum of two packed counters modulo 2 ** 31."""
    return f"(({a}) & {_COUNTERS}L) + (({b}) & {_COUNTERS}L) & {_COUNTERS}L"


def fingerprint(text: str) -> Column:
    """The fingerprint of a text column: the number of parts, then 64 numbers of two counters.

    A part is a line or a sentence of it.  NULL and empty texts have none.
    """
    parts = rf"filter(split(coalesce({text}, ''), '\\n|(?<=[.!?]) '), part -> part != '')"
    # The hashes are bound to a name, as an array of one, so that each part is hashed only once.
    hashes = f"array(transform({parts}, part -> array(xxhash64(1, part), xxhash64(2, part))))"
    groups = f"transform(sequence(0, size(own) div {_GROUP}), at -> slice(own, at * {_GROUP} + 1, {_GROUP}))"
    fours = f"""transform(sequence(0, 31), bit -> transform(groups, few -> aggregate(few, 0L,
        (sum, hash) -> sum + (shiftrightunsigned(hash[bit div 16], cast(bit % 16 AS INT)) & {_FIRST_BITS}L))))"""
    twos = ", ".join(f"aggregate(fours, 0L, (sum, four) -> sum + (shiftrightunsigned(four, {lane}) & {_EVEN}L))" for lane in (0, 16))
    counts = f"flatten(transform(array({groups}), groups -> flatten(transform({fours}, fours -> array({twos})))))"
    return F.expr(f"transform({hashes}, own -> concat(array(cast(size(own) AS BIGINT)), {counts}))[0]")


def likeness(a: str, b: str) -> Column:
    """How much two fingerprints have in common, from 0 to 1.

    The signed sums of two texts (ones less zeros) correlate as far as they share
    parts; the correlation is taken against the larger text.  It is exact for equal
    texts, and off by about 0.09 otherwise.
    """
    def sums(x: str) -> str:
        return f"""flatten(transform(slice({x}, 2, 64), packed -> transform(array(0, 32),
            lane -> cast(2 * (shiftright(packed, lane) & {_COUNTERS & 0xFFFFFFFF}L) - {x}[0] AS DOUBLE))))"""

    def product(x: str, y: str) -> str:
        return f"aggregate(zip_with({sums(x)}, {sums(y)}, (p, q) -> p * q), 0D, (sum, next) -> sum + next)"

    larger = f"greatest({product(a, a)}, {product(b, b)})"
    return F.expr(f"CASE WHEN {a} = {b} THEN 1D WHEN {larger} = 0 THEN 0D ELSE least(1D, greatest(0D, {product(a, b)} / {larger})) END")


def with_next_text(docs: DataFrame, width: int = RANGE) -> DataFrame:
    """``doc_id, text, own`` (fingerprint) and those of the next document by id; the first follows the last.

    Ids are ordered within ranges of ``width``, so no task sorts the corpus; the last
    document of a range takes the first one of the next range that isn't empty.  The
    ranges are numbered in order, however many there are, so sparse ids do no harm.
    Documents without an id come first; equal ids are ordered by a hash of the text.
    """
    ranged = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                         F.coalesce(F.floor(F.col("doc_id") / width), F.lit(-(2**62))).cast("long").alias("range"))
    order = Window.partitionBy("range").orderBy("doc_id", F.xxhash64("text"))
    ranges = number_in_order(ranged.select("range").distinct(), ["range"], "number")
    last = ranges.agg(F.max("number")).first()[0] or 1
    before = ranges.select(F.col("range").alias("after"), ((F.col("number") + last - 2) % last + 1).alias("number")).join(ranges, "number")
    firsts = ranged.withColumn("place", F.row_number().over(order)).where("place = 1").select(F.col("range").alias("after"), "text")
    heads = firsts.join(before, "after").select("range", F.struct("text", fingerprint("text").alias("own")).alias("head"))
    placed = ranged.withColumn("own", fingerprint("text")).withColumn("following", F.lead(F.struct("text", "own")).over(order))
    return placed.join(heads, "range").select("doc_id", "text", "own", F.coalesce("following", "head").alias("next"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edit that takes its second half from the next one."""
    docs = with_next_text(read_table(spark, folder, "documents"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next.text", F.lit(1), half))
    prints = docs.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        "own", edited.alias("edited"), F.col("next.own").alias("next"))
    prints = prints.select("doc_id", "n_chars", "edited_sha256", "own", fingerprint("edited").alias("changed"), "next")
    written = {name: F.concat_ws("-", F.transform(column, lambda x: F.lower(F.hex(x))))
               for name, column in (("fingerprint", "own"), ("edited_fingerprint", "changed"))}
    return prints.select("doc_id", "n_chars", "edited_sha256", *[x.alias(name) for name, x in written.items()],
                         likeness("own", "changed").alias("near_edited"), likeness("own", "next").alias("near_next"))
