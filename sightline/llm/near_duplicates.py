"""Join documents whose sets of 5-word shingles overlap, and group them.

1. Each document becomes its set of shingle hashes.  Documents with equal sets
   are one node from here on, so copies never multiply.
2. Sets that may be similar get a common key: 50 keys of 5 minimum hashes each.
   Two sets at the least similarity of 0.8 have no key in common in 3 of 10^9
   cases, and rarer above.  Passages that many documents share make no common
   keys, and no pairs are listed: each set is only linked to one set of its key.
3. Sets connected by keys form a block.  Within a block a signature tree finds
   the links, comparing whole sets.  Large blocks are split over tasks, and
   their sets compared by key.
4. Connected links are components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.components import connected_components
from sightline.llm.signature_tree import SignatureTree
from sightline.llm.text import mixed, read_table, word_hashes
from sightline.session import materialize

WORDS, PERCENT = 5, 80
KEYS, ROWS = 50, 5
#: Shingles that one task compares at once; a block with more is split.
TASK_SHINGLES = 4_000_000
#: What a set costs besides its shingles: its bitmap.
SET_COST = 256
#: Sets that every part of a split block compares with.
ANCHORS = 16

_random = np.random.default_rng(5)
_FACTORS = _random.integers(1, 2**63, KEYS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(1, 2**63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(words: np.ndarray) -> np.ndarray:
    """The sorted distinct shingles of a text's word hashes.

    A text of fewer words is one shingle; a text without words has none.
    """
    n = min(len(words), WORDS)
    if not n:
        return words
    windows = len(words) - n + 1
    total = np.full(windows, n, np.uint64)
    for place in range(n):
        total = total + words[place : place + windows] * _PLACES[place]
    return np.unique(mixed(total))


def minimum_keys(shingles: np.ndarray) -> np.ndarray:
    least = np.full(KEYS * ROWS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1024):
        least = np.minimum(least, (shingles[at : at + 1024, None] * _FACTORS).min(axis=0))
    rows = mixed(least).reshape(KEYS, ROWS)
    return mixed((rows * _PLACES[:ROWS]).sum(axis=1) + np.arange(KEYS, dtype=np.uint64)).view(np.int64)


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name of a set; equal sets have equal names."""
    return int(mixed(np.array([mixed(shingles ^ np.uint64(len(shingles))).sum()], np.uint64)).view(np.int64)[0])


def _profiles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for words in word_hashes(frame["text"].tolist(), lower=True):
            shingles = shingle_set(words)
            rows.append((len(shingles), set_name(shingles), minimum_keys(shingles)) if len(shingles) else (0, None, None))
        columns = pd.DataFrame(rows, columns=["n_shingles", "set_id", "keys"])
        columns["set_id"] = columns["set_id"].astype("Int64")
        yield pd.concat([frame[["doc_id", "text_key"]].reset_index(drop=True), columns], axis=1)


def _sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        sets = [shingle_set(words) for words in word_hashes(frame["text"].tolist(), lower=True)]
        yield pd.DataFrame({"set_id": frame["set_id"], "block": frame["block"], "n": [len(x) for x in sets], "shingles": [x.tobytes() for x in sets]})


def _tree_links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each group of rows of equal ``task``, which follow each other."""
    task, names, roots, sets = None, [], [], []

    def links() -> pd.DataFrame:
        found = SignatureTree(sets, PERCENT, roots).join()
        return pd.DataFrame([(names[a], names[b]) for a, b in found], columns=["a", "b"], dtype="int64")

    for frame in frames:
        for now, name, root, shingles in zip(frame["task"], frame["set_id"], frame["root"], frame["shingles"]):
            if now != task:
                if len(names) > 1:
                    yield links()
                task, names, roots, sets = now, [], [], []
            names.append(name)
            roots.append(root)
            sets.append(np.frombuffer(shingles, np.uint64))
    if len(names) > 1:
        yield links()


def _links(tasks: DataFrame) -> DataFrame:
    """Run a signature tree over each task: ``task, set_id, root, shingles``."""
    together = tasks.repartition("task").sortWithinPartitions("task", "set_id")
    return together.select("task", "set_id", "root", "shingles").mapInPandas(_tree_links, "a long, b long")


def sets_left_to_compare(members: DataFrame, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """Tasks ``task, set_id, root`` that bring together all sets of a key that aren't connected yet.

    ``members`` has distinct rows ``key, set_id, root, n``.  Keys of the same sets count
    once.  Sets outside a key's largest component meet all its sets; a key with
    more sets than one task takes is split into parts, each of which they meet.
    """
    members = members.select("key", "set_id", "root", "n")
    sizes = members.groupBy("key", "root").agg(
        F.count("*").alias("sets"), F.sum(F.col("n") + F.lit(SET_COST)).alias("work"), F.expr("bit_xor(xxhash64(set_id))").alias("name"))
    keys = sizes.groupBy("key").agg(
        F.max_by("root", F.struct("sets", "root")).alias("main"), F.count("*").alias("roots"), F.sum("sets").alias("sets"),
        F.ceil(F.sum("work") / F.lit(task_shingles)).cast("long").alias("parts"), F.expr("bit_xor(name)").alias("name"))
    keys = keys.where("roots > 1").groupBy("name", "sets").agg(F.min(F.struct("key", "main", "parts")).alias("one")).select("one.*")

    shared = members.join(keys, "key").withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")))
    rest = shared.where("root != main")
    hosts = shared.join(rest.select("key", F.col("part").alias("probe")).distinct(), "key")
    guests = rest.withColumn("probe", F.col("part")).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    pairs = hosts.unionByName(guests).dropDuplicates(["key", "probe", "part", "set_id"])
    return pairs.select(F.xxhash64("key", "probe", "part").alias("task"), "set_id", "root")


def link_blocks(sets: DataFrame, keyed: DataFrame, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """Links ``a, b`` between the similar sets of each block: ``block, set_id, n, shingles``.

    A block that fits one task is joined there.  A larger one is split into parts.
    Each part is first joined along with the same few anchors, which connects the
    copies of one text in work that grows with the block.  Then sets that are
    still apart are compared where they have a key in common (``keyed``: ``key,
    set_id``), as chance keys can chain most of a large collection into one block.
    """
    work = F.sum(F.col("n") + F.lit(SET_COST))
    blocks = sets.groupBy("block").agg(F.ceil(work / F.lit(task_shingles)).cast("long").alias("parts"))
    split = materialize(blocks.where("parts > 1"), "split-blocks")
    small = sets.join(split, "block", "left_anti")
    whole = small.select(F.col("block").alias("task"), "set_id", F.col("set_id").alias("root"), "shingles")
    links = _links(whole)
    if split.isEmpty():
        return links

    parted = materialize(
        sets.join(split, "block").withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts"))), "split-sets")
    every_part = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    rank = F.row_number().over(Window.partitionBy("block").orderBy("set_id"))
    anchors = parted.select("block", "set_id", rank.alias("rank")).where(F.col("rank") <= ANCHORS).drop("rank")
    anchored = parted.join(anchors, ["block", "set_id"]).withColumn("part", F.explode(every_part))
    first = parted.unionByName(anchored).dropDuplicates(["block", "part", "set_id"])
    found = materialize(
        _links(first.withColumns({"task": F.xxhash64("block", "part"), "root": F.col("set_id")})), "part-links")

    roots = connected_components(found)
    rooted = parted.select("set_id", "n").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    members = materialize(keyed.join(rooted, "set_id").select("key", "set_id", "root", "n").distinct(), "key-members")
    later = _links(sets_left_to_compare(members, task_shingles).join(parted.select("set_id", "shingles"), "set_id"))
    return links.unionAll(found).unionAll(later)


def group_near_duplicates(docs: DataFrame, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """The group of each document: ``doc_id, text_key, n_shingles, set_id, group``.

    ``text_key`` is the 64-bit hash of the text.  Documents of one ``group`` are
    connected by links of at least 80 % common shingles, however many steps
    apart.  ``group`` is NULL for texts without words (NULL ones included),
    which link with nothing.  Repeated rows and NULL ids are kept as they are.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    profiles = materialize(texts.mapInPandas(
        _profiles, "doc_id long, text_key long, n_shingles long, set_id long, keys array<long>"), "shingle-profiles")

    keyed = profiles.where("n_shingles > 0").select(F.explode("keys").alias("key"), "set_id")
    common = keyed.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a != b")
    near = keyed.join(common.select("key", "a"), "key").where("a != set_id").select("a", F.col("set_id").alias("b"))
    blocks = connected_components(near)

    members = profiles.join(blocks.select(F.col("node").alias("set_id"), F.col("root").alias("block")), "set_id")
    chosen = members.groupBy("set_id", "block").agg(F.min(F.struct("text_key", "doc_id")).alias("one")).select(
        "set_id", "block", F.col("one.text_key").alias("key"), F.col("one.doc_id").alias("id"))
    one_each = texts.join(chosen, F.col("text_key").eqNullSafe(F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")))
    sets = one_each.select("set_id", "block", "text").mapInPandas(_sets, "set_id long, block long, n long, shingles binary")
    sets = materialize(sets.dropDuplicates(["set_id"]), "block-sets")
    roots = connected_components(link_blocks(sets, keyed, task_shingles))
    return profiles.drop("keys").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "group", F.coalesce("root", "set_id")).drop("root")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of distinct shingles and the smallest id its links reach."""
    groups = group_near_duplicates(read_table(spark, folder, "documents"))
    least = groups.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least"))
    return groups.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: the smallest id of each group stays, once.

    Texts without words are in no group, so they all stay.
    """
    names = docs.columns
    groups = group_near_duplicates(docs).where("group IS NOT NULL")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    chosen = groups.groupBy("group").agg(F.min(order).alias("first"))
    first = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    kept = groups.join(chosen, "group").groupBy("doc_id", "text_key").agg(
        F.max(F.col("first") == first).alias("stays"), F.count("*").alias("rows"))
    kept = kept.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "stays", "rows")
    keyed = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    marked = keyed.join(kept, same, "left").where("stays IS NULL OR stays")
    single = marked.where("rows IS NULL OR rows = 1").select("doc")
    repeated = marked.where("rows > 1").groupBy("id", "key").agg(F.first("doc").alias("doc")).select("doc")
    return single.unionAll(repeated).select("doc.*").select(*names)
