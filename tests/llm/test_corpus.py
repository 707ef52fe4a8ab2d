"""The operators on Spark: small made-up tables with odd rows, and empty ones."""

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sightline.llm import (
    cotraining, fingerprints, line_dedup, lm_scoring, mixing, near_duplicates, pieces, quality_rules, token_shards, toxicity,
)
from sightline.llm import partial_matching as ppm
from sightline.llm.text import tokenizer_file

STORY = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty"
LINE = "this line of made-up words comes back in other documents again"
# Extra columns have names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, key string, name string"
ROWS = [
    (1, STORY + "\n" + LINE), (2, STORY + "\n" + LINE.replace("back", "up")), (3, STORY + " more\nother"), (3, STORY + " more\nother"),
    (4, ""), (5, None), (None, "a text without an id, long enough to be looked at as a line"), (None, None), (6, LINE), (7, "short"), (8, "short"),
    (9, "word " * 3000), (2**62, "the last one"), (10, " \n "),
]


def table(spark, rows):
    return spark.createDataFrame([(i, t, None if i == 7 else "en", f"s{i % 3}" if i else None, len(t or ""), "x", "y", "z") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd"))
    table(spark, ROWS).write.parquet(f"{path}/documents.parquet")
    marks = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (3, None, None), (None, 1, 1), (3, 1, 0), (3, 1, 0)], "doc_id long, quality int, toxic int")
    marks.write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    table(spark, ROWS).limit(0).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


QUERIES = [
    cotraining.quality_scores, fingerprints.edited_fingerprints, line_dedup.documents_without_repeated_lines,
    lm_scoring.language_model_scores, mixing.mixed_words, near_duplicates.near_duplicate_components, pieces.encoded_documents,
    quality_rules.rule_results, token_shards.token_file_digests, toxicity.toxicity_scores,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_each_document_has_a_row(spark, folder, empty, query):
    ids = [row.doc_id for row in query(spark, folder).collect()]
    assert sorted(ids, key=str) == sorted((i for i, _ in ROWS), key=str)
    assert query(spark, empty).count() == 0


def test_near_duplicates_link_and_split_blocks(spark):
    words = [f"w{i}" for i in range(200)]
    # Copies with one made-up word each, a chain of links, and texts that share less.
    rows = [(i, " ".join([*words[:i], f"x{i}", *words[i + 1 :]])) for i in range(1, 60)]
    rows += [(100, " ".join(words[:150] + [f"y{i}" for i in range(50)])), (101, "few words"), (102, "Few  WORDS"), (103, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for task_shingles in (near_duplicates.TASK_SHINGLES, 5000):
        groups = {r.doc_id: r.group for r in near_duplicates.group_near_duplicates(docs, task_shingles).collect()}
        assert len({groups[i] for i in range(1, 60)}) == 1
        assert groups[101] == groups[102] is not None and groups[103] is None
        assert len(set(groups.values())) == 4
    kept = [r.doc_id for r in near_duplicates.keep_one_of_each_group(docs.unionAll(docs)).collect()]
    assert sorted(kept) == [1, 100, 101, 103, 103]


def test_large_blocks_compare_sets_by_key(spark):
    # A chain: each set has two keys in common with the next one only.
    rows = [(key, i, i, 10) for i in range(40) for key in (2 * i, 2 * i + 1, 2 * i + 2, 2 * i + 3)]
    members = spark.createDataFrame(rows, "key long, set_id long, root long, n long")
    tasks = {}
    for row in near_duplicates.sets_left_to_compare(members).collect():
        tasks.setdefault(row.task, []).append(row.set_id)
    assert sorted(map(sorted, tasks.values())) == [[i, i + 1] for i in range(39)]
    # Too many for one task: sets apart still meet each other and all sets of the largest component.
    one_key = spark.createDataFrame([(1, i, min(i, 20), 10) for i in range(40)], "key long, set_id long, root long, n long")
    met = {}
    for row in near_duplicates.sets_left_to_compare(one_key, 2000).collect():
        met.setdefault(row.task, set()).add(row.set_id)
    assert len(met) > 1
    assert all(any({a, b} <= task for task in met.values()) for a in range(20) for b in range(40))


def test_line_dedup_keeps_the_earliest(spark):
    extra = LINE + " once"
    rows = [(2, f"first\n{LINE}\nshort line"), (1, f"{extra}\nshort line"), (3, f"{LINE.replace('words', 'signs')}\nlast"), (4, LINE.replace("made-up words", "real news"))]
    found = {r.doc_id: (r.text, r.removed) for r in line_dedup.remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).select("doc.doc_id", "text", "removed").collect()}
    assert found == {1: (rows[1][1], 0), 2: ("first", 2), 3: ("last", 1), 4: (rows[3][1], 0)}


def test_line_dedup_finds_equal_lines_of_any_length(spark):
    license = "Licensed under the Apache License, Version 2.0."
    rows = [(1, f"{license}\n\none\ntwo words"), (2, f"one\n\n{license}\ntwo signs\n one "), (3, license)]
    found = {r.doc_id: (r.text, r.removed) for r in line_dedup.remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).select("doc.doc_id", "text", "removed").collect()}
    assert found == {1: (rows[0][1], 0), 2: ("\ntwo signs", 3), 3: ("", 1)}


def test_byte_model_uses_every_context(spark):
    # Random letters: over a million contexts, nearly all of them seen once.
    letters = np.random.default_rng(5).integers(97, 123, (60, 20000), np.uint8)
    texts = [row.tobytes().decode() for row in letters] + ["an unseen text", letters[0].tobytes().decode()[:500] + " é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in lm_scoring.score_documents(docs, F.col("doc_id") < 60, block_docs=20).collect()}
    code, _ = ppm.runs([ppm.plain_bytes(text) for text in texts[:60]])
    levels = []
    for k in range(ppm.ORDER + 1):
        codes, n = np.unique(code & np.uint64((1 << 8 * (k + 1)) - 1), return_counts=True)
        context = np.unique(codes >> np.uint64(8), return_inverse=True)[1]
        levels.append((codes, n, np.bincount(context, n).astype(int)[context], np.bincount(context)[context]))
    assert len(levels[-1][0]) > 1 << 20
    trie = ppm.ContextTrie(levels)
    for i in (0, 59, 60, 61):
        assert found[i] == pytest.approx(trie.log10(ppm.runs([ppm.plain_bytes(texts[i])])[0]).sum(), rel=1e-9)


def test_mix_meets_its_targets(spark):
    # One source holds most words, one has only texts without words.
    rows = [(i, "a", 5 + i % 7) for i in range(3000)] + [(i, "b", 9) for i in range(3000, 3300)] + [(5000, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    plan = mixing.plan_mix(docs, F.col("words"), F.xxhash64("doc_id"), splits=4)
    sums = {r.source: r for r in plan.groupBy("doc.source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most"),
        F.first("source_size").alias("size")).collect()}
    total = sum(r["size"] for r in sums.values())
    assert sums["b"].target == 2 * 2700 and abs(sum(r.target for r in sums.values()) - 1.5 * total) < 1e-6
    assert all(abs(r.taken - r.target) <= 20 and r.most <= 2 for r in sums.values()) and sums[None].taken == 0


def test_fingerprints_add_up_and_ignore_order(spark):
    rows = [("One. Two.\nThree.", "Three.\nTwo.\nOne."), ("Four.", "One. Two.\nThree.\nFour.")]
    found = spark.createDataFrame(rows, "a string, b string").select(fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b")).collect()
    assert found[0].a == found[0].b != found[1].b
    for x, y, both in zip(found[0].a[1:], found[1].a[1:], found[1].b[1:]):
        assert spark.sql(f"SELECT {fingerprints.add_up(f'{x}L', f'{y}L')}").first()[0] == both if x is found[0].a[1] else True


def test_each_source_has_its_own_weight(spark):
    # Made-up documents that differ in their source only; every third source is junk.
    rows = [(i, "the same few words", "en", f"source {i % 90}") for i in range(1080)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    found = cotraining.score_quality(docs, cotraining.fit_quality(docs, labels)).collect()
    assert len(found) == 1080 and all((r.by_metadata > 0.5) == (r.doc_id % 3 != 0) == (r.score > 0.5) for r in found)


def test_both_views_together_beat_either_alone(spark):
    # Made-up documents: half of them tell their quality by their words only, half by their source only.
    words = ["".join(x) for x in itertools.product("bdfg", "aeiou", "lmnr")]
    draw, rows, marks = random.Random(8), [], {}
    for i in range(3000):
        mark, by_words = draw.randrange(2), draw.randrange(2)
        tell = words[:20] if mark else words[20:40]
        text = " ".join(draw.choices(words[40:], k=30) + draw.choices(tell if by_words else words[:40], k=10))
        rows.append((i, text, "en", "mixed" if by_words else f"source {mark}"))
        marks[i] = mark
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, mark) for i, mark in marks.items() if i < 600], "doc_id long, quality int")
    found = [r for r in cotraining.score_quality(docs, cotraining.fit_quality(docs, labels)).collect() if r.doc_id >= 600]
    right = {name: sum((r[name] > 0.5) == marks[r.doc_id] for r in found) / len(found) for name in ("by_content", "by_metadata", "score")}
    assert right["score"] > 0.9 and right["score"] > max(right["by_content"], right["by_metadata"]) + 0.05


def test_teaching_joins_the_unmarked_documents_once(spark, monkeypatch):
    # Made-up documents, a third of them marked.
    rows = [(i, f"few words {i % 2}", "en", "any") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = docs.where("doc_id < 20").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    pools, search = [], cotraining._search
    monkeypatch.setattr(cotraining, "_search", lambda pool, places: pools.append((pool.count(), pool._jdf.queryExecution().toString())) or search(pool, places))
    cotraining.fit_quality(docs, labels)
    [(size, plan)] = pools
    assert size == 40 and "Join" not in plan


def test_likeness_of_very_long_texts(spark):
    # Made-up lines: different ones, half of them exchanged, none in common, and one line repeated.
    texts = ["".join(f"{name} {i}\n" for i in range(*span)) for name, span in (("a", (0, 45000)), ("a", (22500, 67500)), ("b", (0, 45000)))]
    row = spark.createDataFrame([(*texts, "same\n" * 45000, "same\n" * 44000)], "a string, half string, other string, same string, fewer string")
    prints = row.select(*[fingerprints.fingerprint(name).alias(name) for name in row.columns])
    half, other, same = prints.select(*[fingerprints.likeness(*x) for x in (("a", "half"), ("a", "other"), ("same", "fewer"))]).first()
    assert abs(half - 0.5) < 0.3 and other < 0.3 and abs(same - 44 / 45) < 1e-9


def test_edit_takes_the_next_text(spark, folder):
    texts = sorted({i: t or "" for i, t in ROWS if i}.items())
    found = {r.doc_id: r for r in fingerprints.edited_fingerprints(spark, folder).collect()}
    for (i, text), (_, following) in zip(texts[4:-1], texts[5:]):
        half = len(text) // 2
        assert found[i].edited_sha256 == hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()


@pytest.mark.parametrize("width", [1, 7, 10**6])
def test_next_text_with_dense_and_sparse_ids(spark, width):
    ids = [3, 4, 5, 900, 10**6, 10**12, 10**12 + 1, 2**62]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprints.with_next_text(docs, width).collect()}
    assert {i: r.next.text for i, r in found.items()} == {i: f"text {j}" for i, j in zip(ids, ids[1:] + ids[:1])}
    assert all(found[i].next.own == found[j].own for i, j in zip(ids, ids[1:] + ids[:1]))


def test_ids_are_handed_on_for_few_texts_at_a_time():
    texts = [None if i % 50 == 0 else f"text {i}" for i in range(1001)]
    path = tokenizer_file("piece_bpe_32k.model")
    parts = list(pieces.encode_parts(iter([pa.array(texts[:900]), pa.array(texts[900:])]), path))
    assert max(map(len, parts)) <= pieces.TEXTS_AT_ONCE
    assert [ids for part in parts for ids in part.to_pylist()] == [pieces.pieces(path).encode(text).tolist() for text in texts]


def test_shards_are_read_back_in_order(spark, scratch):
    texts = [(i, f"text {i} " * (i % 5)) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    token_shards.write_shards(docs, scratch, tokenizer_file("word_bpe_49k.json"), shard_tokens=50)
    start = 0
    for row in token_shards.read_shards(spark, scratch).orderBy("doc_id").collect():
        assert row.start == start and row.ids[-1] == token_shards.END_TOKEN
        start += len(row.ids)


def test_pipeline_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), name)
        assert docs.columns == [x.split()[0] for x in SCHEMA.split(", ")]
    assert corpus_pipeline.run(spark, folder).columns == ["doc_id", "source", "ids"]
