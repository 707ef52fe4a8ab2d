"""Fill-in-the-middle, the URL filter and spelling variants against plain Python versions."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from sightline.llm import fill_in_middle, spelling_variants, url_rules
from sightline.llm.url_rules import ALLOW, BLOCK, Rule

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made-up texts: white space of all kinds, letters of several bytes, markers, one very long word and one very long text.
TEXTS = [
    None, "", " ", "word", "  two words", "ends with space \n", "ärger 漢字 😀 text\u00a0stays", "a <P> marker", "half <M", "x" * 50000 + " y",
    " ".join("ab" * (i % 40) for i in range(60000)), "\t\n\x0b\x0c\r", "same text", "same text",
]


def expected_cut(doc_id, text):
    text = text or ""
    ends = [0, *(found.end() for found in UNIT.finditer(text))]
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    first, second = sorted(draw % len(ends) for draw in draws[:2])
    prefix, middle, suffix = text[: ends[first]], text[ends[first] : ends[second]], text[ends[second] :]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(ends) - 1, "plain", None, None, text
    if draws[3] % 100 < 80:
        return len(ends) - 1, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(ends) - 1, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored(spark):
    rows = [(i * len(TEXTS) + k, text, "x", 1) for i in range(20) for k, text in enumerate(TEXTS)] + [(None, "no id", "x", 1), (None, "no id", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n long")
    found = fill_in_middle.fill_in_middle(docs)
    results = found.select("doc.doc_id", "doc.text", "n", "form", "prefix_chars", "middle_chars", "output", fill_in_middle.restore("output", "form").alias("restored")).collect()
    assert len(results) == len(rows) and {row.form for row in results} == {"plain", "spm", "psm"}
    for row in results:
        assert tuple(row)[2:7] == expected_cut(row.doc_id, row.text) and row.restored == (row.text or "")
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("steps", [[1], [0], [5, 6, 7], [1, 1, 1, 100000], [0, 0, 300]], ids=str)
def test_rank_index_is_exact(steps):
    values = np.cumsum(np.random.default_rng(1).choice(steps, 20000))
    index = fill_in_middle.RankIndex(values)
    assert (index.find(np.arange(20000)) == values).all()
    assert index.residuals.nbytes == 20000 and (len(index.firsts) < 50 or max(steps) > 126)


# Made-up addresses.
URLS = [
    None, "", "no scheme.example.org/es/", "http://example.org/es/x", "HTTP://WWW.Example.ORG/en/123?q=/es/", "https://a.b.com/fr/", "https://com/fr/", "https://notcom/fr/",
    "https://shop.com/FR/", "https://org", "https://org/", "https://x.org?y=/", "ftp://x.net/a/Casino", "http://casinos.net/", "http://x.net/casino-royal", "http://x.net/#casino",
    "http://x.net/a://b.org/", "http://user@example.org:80/es/", "http://x.net/12345", "http://x.net/a12345b", "http://x.net/pre/any/post.html", "http://x.net/pre/any/posts",
]
RULES = [*url_rules.HOST_RULES, Rule("^casino^", BLOCK), Rule("12345", BLOCK), Rule("/pre/*/post.", BLOCK), Rule("^royal^", ALLOW), Rule("x.net/casino-royal", ALLOW), Rule("^casino^", BLOCK)]


def expected_verdict(url):
    """Every rule tried on the whole address."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    fitting = []
    for rule in RULES:
        if rule.pattern.startswith("||"):
            name, slash, start = rule.pattern[2:].partition("/")
            fits = f".{host.lower()}".endswith(f".{name}") and path.startswith(slash + start)
        else:
            words = "".join({"^": "([^a-z0-9]|^|$)", "*": ".*"}.get(x, re.escape(x)) for x in rule.pattern)
            fits = re.search(words, rest.lower()) is not None
        if fits:
            fitting.append((rule.pattern.startswith("||"), len(rule.pattern), rule.pattern, rule.verdict))
    return (host.lower(), path, *(max(fitting)[2:] if fitting else (None, ALLOW)))


def test_urls_are_judged_as_by_trying_every_rule(spark):
    pages = spark.createDataFrame([(i, url, "x", "y") for i, url in enumerate(URLS * 2)], "page_id long, url string, host string, word string")
    found = url_rules.judge_urls(pages, RULES)
    assert {row.page.page_id: tuple(row)[1:] for row in found.collect()} == {i: expected_verdict(url) for i, url in enumerate(URLS * 2)}
    assert found.where("page.host = 'x'").count() == 2 * len(URLS)
    assert url_rules.judge_urls(pages.limit(0), RULES).count() == 0
    assert {row.verdict for row in url_rules.judge_urls(pages, []).collect()} == {ALLOW}


def test_url_filter_neither_shuffles_nor_reads_the_pages(spark, small):
    plan = url_rules.page_verdicts(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "html" not in plan


def test_rules_are_filed_under_words_that_every_fitting_url_has():
    assert url_rules.required_words("||example.org/en/1") == ["example", "org", "en"]
    assert url_rules.required_words("^a*b^c") == ["a"][:0]
    assert url_rules.required_words("/login^") == ["login"]


def test_spelling_groups_equal_brute_force(spark):
    random = np.random.default_rng(3)
    stems = ["".join(random.choice(list("abcdeäéÿ"), 6)) for _ in range(60)]
    words = {stem: int(random.integers(5, 4000)) for stem in stems}
    for word in list(words) * 12:
        at, letter = int(random.integers(0, len(word) + 1)), str(random.choice(list("abcdeäéÿz")))
        edited = str(random.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]]))
        words.setdefault(edited, int(random.integers(1, 60)))
    words |= {"ties": 5, "tiesa": 25, "tiesb": 25, "tiesab": 200, "tiesabc": 1000, "tiesabcd": 5000, "alone in its group": 7, "a" * 5000: 5, "a" * 5001: 50}
    # At the length of which only the beginning is compared first.
    words |= {"abcd" * 8: 5, "b" + "abcd" * 8: 25, "abcd" * 8 + "e": 30, "abcd" * 7 + "abce": 40, "abcd" * 4 + "bcd" + "abcd" * 4: 9}

    patterns = defaultdict(set)
    for word in words:
        for at in range(len(word) if len(word) < 99 else 1):
            patterns[word[:at] + "*" + word[at + 1 :]].add(word)
    near = {word: set() for word in words}
    for group in patterns.values():
        for word in group:
            near[word] |= group - {word}
    for word in words:
        for shorter in {word[:at] + word[at + 1 :] for at in range(len(word) if len(word) < 99 else 1)} & set(words):
            near[word].add(shorter), near[shorter].add(word)
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        if best and words[best] >= 5 * words[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    table = spark.createDataFrame(list(words.items()), "word string, n long")
    found = {row.word: (row.n, row.n_near, row.form, row.form_n, row.root) for row in spelling_variants.group_spellings(table).collect()}
    assert found == {word: (n, len(near[word]), forms.get(word), words.get(forms.get(word)), root(word)) for word, n in words.items()}
    assert len(forms) > 50 and found["ties"][2:] == ("tiesa", 25, "tiesabcd")
    assert spelling_variants.group_spellings(table.limit(0)).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Großes ÄÖÜäöü short abcdef9ghijkl\nABCDEF×÷"), (None, "abcdef"), (2, None), (3, "")], "doc_id long, text string")
    runs = [row.run for row in spelling_variants.letter_runs(docs).collect()]
    assert sorted(runs) == sorted(["großes", "ÄÖÜäöü", "abcdef", "ghijkl", "abcdef×÷", "abcdef"])
    counted = spelling_variants.count_words(spelling_variants.letter_runs(docs).withColumnRenamed("run", "word"), min_count=2)
    assert [tuple(row) for row in counted.collect()] == [("abcdef", 2)]
