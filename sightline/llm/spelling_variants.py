"""Spelling variants: words of a corpus that are one edit apart, and the form each belongs to.

Comparing all words is out of reach, and so is generating every word one edit away over an
alphabet of a hundred letters.  Letters are therefore first reduced to eight symbols.  A
reduced word has about 120 neighbours; these are joined with the reduced words of
the vocabulary.  The pairs found are compared as they are spelt.  A true pair always meets, as
one edit of a word is at most one edit of its reduced form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.text import small_letters
from sightline.session import materialize

#: A letter, as a regular expression.
LETTERS = "[A-Za-z\u00C0-\u00FF]"
#: Letters are reduced to this many symbols, by code point; common letters spread evenly.
SYMBOLS = 8
#: Only this many symbols of a word meet others, so that very long words have no more neighbours.
HEAD = 32
#: A form must be at least this many times as frequent as its variant.
FORM_RATIO = 5


def letter_runs(docs: DataFrame, min_chars: int = 6) -> DataFrame:
    """``doc_id, run``: each run of at least ``min_chars`` letters in the texts, A-Z made small.

    NULL and empty texts have none; repeated rows count again.
    """
    pattern = F.lit(f"{LETTERS}{{{min_chars},}}")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(small_letters("text"), pattern, F.lit(0))).alias("run"))


def count_words(words: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: the words of at least ``min_chars`` code points that occur ``min_count`` times."""
    return words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def reduced(word: str) -> Column:
    """The symbols of the word's beginning, as a string of digits; one more than ``HEAD``, which an edit may move up."""
    return F.concat_ws("", F.transform(F.split(F.substring(word, 1, HEAD + 1), ""), lambda letter: (F.ascii(letter) % SYMBOLS).cast("string")))


def one_edit_away(word: str) -> Column:
    """A reduced word and all others that one inserted, deleted or replaced symbol makes of it."""
    symbols = f"transform(sequence(0, {SYMBOLS - 1}), x -> cast(x AS STRING))"
    return F.expr(f"""flatten(transform(sequence(0, length({word})), at -> concat(
        array(concat(substring({word}, 1, at), substring({word}, at + 2))),
        transform({symbols}, x -> concat(substring({word}, 1, at), x, substring({word}, at + 1))),
        transform({symbols}, x -> concat(substring({word}, 1, at), x, substring({word}, at + 2))))))""")


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for each pair of words that are exactly one edit apart, in both directions."""
    keyed = counts.withColumn("reduced", reduced("word"))
    key = lambda symbols: F.xxhash64(F.substring(symbols, 1, HEAD))
    keys = keyed.select("word", "n", F.explode(F.array_distinct(F.transform(one_edit_away("reduced"), key))).alias("key"))
    others = keyed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), key("reduced").alias("key"))
    return keys.join(others, "key").where(F.levenshtein("word", "near", 1) == 1).drop("key")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the links ``word, form`` lead in the end.

    Each pass doubles the steps taken.  Frequencies grow by ``FORM_RATIO`` with each
    link, so there are at most 27 links in a row and six passes.
    """
    links = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def group_spellings(counts: DataFrame) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for a table ``word, n`` of different words.

    Two words are near if one inserted, deleted or replaced code point makes one into
    the other.  ``form`` is the near word of largest ``n`` (ties: the first in code-point
    order) if that is at least ``FORM_RATIO`` times the word's own, else NULL, as is ``form_n``.  ``root``
    follows the forms to the last one; it is the word itself if it has no form.  Empty and NULL
    words must be left out before; an empty table gives an empty result.
    """
    counts = materialize(counts.select("word", "n"), "words")
    best = near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    found = materialize(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")), "near")
    strong = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = found.withColumns({"form": F.when(strong, F.col("form")), "form_n": F.when(strong, F.col("form_n"))})
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
