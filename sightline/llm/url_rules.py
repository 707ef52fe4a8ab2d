"""URL filter: allow or block pages by pattern rules, with DataFrame functions only.

Patterns follow the form that public filter lists use:

* ``||example.org/es/`` fits the host and its subdomains if the path starts with ``/es/``;
* any other pattern may fit anywhere behind the ``://``, in small or capital letters;
* ``^`` stands for one character that is no ASCII letter or digit, or for the end;
* ``*`` stands for any characters.

Running every pattern on every URL would cost the product of both.  Instead each rule is
filed under one word that every URL it fits must contain: the one that is rarest in the URLs.
A URL looks up its own words and only runs the regular expressions that it finds there.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.text import read_table, small_letters

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    pattern: str
    verdict: str


#: Rules of this corpus for hosts and paths.
HOST_RULES = (
    Rule("||org/", ALLOW), Rule("||example.org/es/", BLOCK), Rule("||example.org/en/1", BLOCK),
    Rule("||com/fr/", ALLOW), Rule("||com/de/", BLOCK),
)
#: Adult, gambling and spam sites, pages behind a login, and files that aren't pages.
CONTENT_RULES = tuple(Rule(pattern, BLOCK) for pattern in (
    "^adult^", "^porn^", "^xxx^", "^sex^", "^escort^",
    "^casino^", "^bet^", "^bets^", "^betting^", "^poker^", "^slots^",
    "^spam^", "^cheap^pills^", "^free^download^", "^warez^", "^torrent^",
    "/login^", "/signin^", "/cart^", "/checkout^", "/wp-admin/", "^sessionid=", "^phpsessid=",
    ".jpg^", ".png^", ".gif^", ".mp4^", ".zip^", ".exe^",
))
#: Rules are filed in so many drawers for each rule.
_DRAWERS = 4
_ENTRY = "array<array<struct<word: string, expression: string, host: boolean, size: int, pattern: string, verdict: string>>>"


def regular_expression(pattern: str) -> str:
    """The Java regular expression of a pattern, for a URL without what comes before its host."""
    host = pattern.startswith("||")
    signs = {"*": ".*", "^": "(?:[^A-Za-z0-9]|$)"}
    body = "".join(signs.get(sign) or (sign if sign.isalnum() else "\\" + sign) for sign in pattern[2 * host :])
    if host:
        return r"(?s)^(?:[^/?#]*\.)?" + body
    return "(?si)" + (r"(?:^|[^A-Za-z0-9])" + body.removeprefix(signs["^"]) if pattern.startswith("^") else body)


def required_words(pattern: str) -> list[str]:
    """Whole words that each URL fitting the pattern contains, in small letters."""
    host = pattern.startswith("||")
    # A word next to * or to an open end of the pattern may be part of a longer one.
    text = (" " if host else "*") + pattern[2 * host :] + "*"
    return [word.lower() for word in re.findall(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])", text)]


def with_address(pages: DataFrame) -> DataFrame:
    """``page, host, path, address``: the parts of each URL, empty without ``://``; the address goes on to its end."""
    part = lambda k: F.coalesce(F.regexp_extract("url", r"(?s)://([^/?#]*)([^?#]*)(.*)", k), F.lit(""))
    parts = pages.select(F.struct("*").alias("page"), small_letters(part(1)).alias("host"), part(2).alias("path"), part(3).alias("rest"))
    return parts.select("page", "host", "path", F.concat("host", "path", "rest").alias("address"))


def words_of(address: str) -> Column:
    return F.array_distinct(F.split(small_letters(address), "[^a-z0-9]+"))


def word_counts(addresses: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many addresses each of these words occurs."""
    found = addresses.select(F.explode(words_of("address")).alias("word")).where(F.col("word").isin(words))
    return {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}


def rule_index(rules: Sequence[Rule], counts: dict[str, int]) -> Column:
    """The rules as one constant: drawers by the checksum of a rule's rarest word.

    A rule that requires no word is filed under the empty one, which every URL looks up.
    """
    drawers: list[list[dict]] = [[] for _ in range(_DRAWERS * len(rules) + 1)]
    for rule in dict.fromkeys(rules):
        word = min(required_words(rule.pattern), key=lambda x: (counts.get(x, 0), x), default="")
        drawers[zlib.crc32(word.encode()) % len(drawers)].append({
            "word": word, "expression": regular_expression(rule.pattern), "host": rule.pattern.startswith("||"),
            "size": len(rule.pattern), "pattern": rule.pattern, "verdict": rule.verdict})
    return F.from_json(F.lit(json.dumps(drawers)), _ENTRY)


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = HOST_RULES + CONTENT_RULES) -> DataFrame:
    """``page, host, path, pattern, verdict`` for each row of ``pages``, by its ``url``.

    The longest fitting rule for a host decides, else the longest other one; of equal ones
    the last in alphabetical order.  Without any, ``pattern`` is NULL and the page is allowed,
    also if its URL is NULL, empty or has no ``://``.  ``page`` holds the row's own columns,
    whatever their names.  Repeated rows get equal results; an empty table gives an empty one.

    The rules travel with the plan, so there is neither a join nor a shuffle.  That suits
    written rules, some thousands of them; the driver only learns how often their words occur.
    """
    addresses = with_address(pages)
    index = rule_index(rules, word_counts(addresses, sorted({word for rule in rules for word in required_words(rule.pattern)})))
    drawers = _DRAWERS * len(rules) + 1

    def found(word: Column) -> Column:
        drawer = F.get(index, F.crc32(word.cast("binary")) % drawers)
        return F.filter(drawer, lambda rule: (rule["word"] == word) & F.rlike(F.col("address"), rule["expression"]))

    words = F.array_union(words_of("address"), F.array(F.lit("")))
    order = lambda rule: F.struct(rule["host"], rule["size"], rule["pattern"], rule["verdict"])
    best = F.array_max(F.transform(F.flatten(F.transform(words, found)), order))
    return addresses.withColumn("best", best).select(
        "page", "host", "path", F.col("best.pattern").alias("pattern"), F.coalesce("best.verdict", F.lit(ALLOW)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on each page, with the host rule that gave it, if one did."""
    judged = judge_urls(read_table(spark, folder, "pages").select("page_id", "url"))
    rule = F.when(F.col("pattern").startswith("||"), F.substring("pattern", F.lit(3), F.length("pattern")))
    return judged.select("page.page_id", "host", "path", rule.alias("rule"), "verdict", "pattern")
