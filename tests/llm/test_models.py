"""The parts that work without Spark, against brute force, other libraries and held-out texts."""

import itertools
import random
import re

import numpy as np
import pytest
import sentencepiece

from sightline.llm import partial_matching as ppm
from sightline.llm import token_shards
from sightline.llm.line_features import describe
from sightline.llm.near_duplicates import shingle_set
from sightline.llm.pieces import Pieces
from sightline.llm.quality_rules import LineField, alternating_lines, train_field
from sightline.llm.signature_tree import SignatureTree, similar
from sightline.llm.text import WORD, tokenizer_file, word_hashes
from sightline.llm.token_shards import WordTokenizer
from sightline.llm.toxicity import fit
from sightline.llm.wavelet import WaveletMatrix

ODD_TEXTS = ["", " ", "\n\n", "a", "  two   spaces ", "tab\tand\nline", "é́ ﬁ ① 梦 🙂", "<|endoftext|>", "don't stop...", "x" * 5000, "1234 56.7%", "==== ##$. !?"]


def made_up_texts(n, seed=1):
    """Invented sentences, with rare signs in between."""
    draw = random.Random(seed)
    words = ["the", "cat", "sat", "on", "a", "mat", "Über", "naïve", "x9", "(so)", "end.", "▁", "🙂", "\n", "  "]
    return [" ".join(draw.choices(words, k=draw.randint(0, 40))) for _ in range(n)]


def test_pieces_equal_the_library():
    path = tokenizer_file("piece_bpe_32k.model")
    own, library = Pieces(path), sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(2)
    noise = ["".join(draw.choices("aest hing=*.\n0é▁", k=25)) for _ in range(2000)]
    for text in [*ODD_TEXTS, *made_up_texts(300), *noise]:
        ids = own.encode(text)
        assert ids.tolist() == library.encode(text), text
        assert own.decode(ids) == text.replace("▁", " ")


def test_words_encode_as_whole_texts_do():
    words = WordTokenizer(tokenizer_file("word_bpe_49k.json"))
    # The last ones end in letters that normalize to a letter and a mark.
    texts = [*ODD_TEXTS, *made_up_texts(300), "a.. b?! c_. d,", "\u0130. \u0958, \u09dc!"]
    whole = words.model.encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in words.encode(texts)] == [x.ids for x in whole]


def test_words_learnt_together_encode_as_whole_texts_do(monkeypatch):
    monkeypatch.setattr(token_shards, "LEARNT_AT_ONCE", 50)
    monkeypatch.setattr(token_shards, "REMEMBERED", 200)
    words = WordTokenizer(tokenizer_file("word_bpe_49k.json"))
    draw = random.Random(5)
    noise = ["".join(draw.choices("aesTH'stréÀßÿµª×÷²\u0301\u0130\u03a3\xa0\x85\x1c\x7f<|>$-.,09  \n", k=60)) for _ in range(3000)]
    whole = words.model.encode_batch(noise, add_special_tokens=False)
    assert [x.tolist() for x in words.encode(noise)] == [x.ids for x in whole]


def test_a_word_is_encoded_once_whatever_its_signs_and_capitals():
    words, asked = WordTokenizer(tokenizer_file("word_bpe_49k.json")), []

    class Model:
        def tokenize(self, run):
            asked.append(run)
            return words.model.model.tokenize(run)

    words.bpe = Model()
    assert len(list(words.encode(["Mat (mat) mat$$$", None, "MAT, mat-mat 'mat'"]))) == 3
    assert asked.count("mat") == 1


@pytest.mark.parametrize("size", [0, 1, 7, 512, 3000])
def test_wavelet_matrix(size):
    tokens = np.random.default_rng(size).integers(0, 300, size, np.uint32)
    matrix = WaveletMatrix.build(tokens, 9)
    matrix = WaveletMatrix(matrix.size, [x.tobytes() for x in matrix.planes], [x.tobytes() for x in matrix.ones])
    assert matrix.tokens().tolist() == tokens.tolist()
    for place in range(0, size, 97):
        token = int(tokens[place])
        assert matrix.access(place) == token
        assert matrix.count(token, place) == (tokens[:place] == token).sum()
        assert matrix.find(token, matrix.count(token, place)) == place
    assert matrix.count(301) == 0 and matrix.find(301, 0) == -1


def test_signature_tree_finds_the_components_of_all_pairs():
    draw = np.random.default_rng(3)
    base = [draw.integers(1, 2**63, 60, np.uint64) for _ in range(6)]
    sets = []
    for _ in range(120):
        tokens = base[draw.integers(6)].copy()
        edits = draw.integers(0, 14)
        tokens[draw.choice(60, edits, replace=False)] = draw.integers(1, 2**63, edits, np.uint64)
        sets.append(np.unique(tokens[: draw.integers(45, 61)]))

    def groups(links):
        root = list(range(len(sets)))
        for a, b in links:
            low, high = sorted((root[a], root[b]))
            root = [low if x == high else x for x in root]
        return root

    pairs = [(i, j) for i in range(120) for j in range(i) if similar(sets[i], sets[j], 80)]
    assert groups(SignatureTree(sets, 80).join()) == groups(pairs) and len(set(groups(pairs))) > 6


def test_word_hashes_and_shingles():
    texts = ["The cat  sat\ton the mat", None, "", "the cat sat on THE mat", "cat the sat on the mat"]
    hashes = list(word_hashes(texts, lower=True))
    assert [len(x) for x in hashes] == [6, 0, 0, 6, 6]
    assert hashes[0].tolist() == hashes[3].tolist() != hashes[4].tolist()
    assert len(shingle_set(hashes[0])) == 2 and len(shingle_set(hashes[0][:3])) == 1 and not len(shingle_set(hashes[1]))


def test_byte_model_is_a_distribution():
    code, sizes = ppm.runs([b"the cat sat on the mat", b"", b"a cat"])
    assert sizes.tolist() == [23, 1, 6] and len(code) == 30
    for least in (1, 2):  # 2: rare runs left out
        levels = []
        for k in range(ppm.ORDER + 1):
            codes, n = np.unique(code & np.uint64((1 << 8 * (k + 1)) - 1), return_counts=True)
            context = np.unique(codes >> np.uint64(8), return_inverse=True)[1]
            levels.append([x[n >= least] for x in (codes, n, np.bincount(context, n).astype(int)[context], np.bincount(context)[context])])
        trie = ppm.ContextTrie(levels)
        for context in (b"the c", b"zzzzz", b"zzthe", b"\n" * 5):
            every = np.arange(256, dtype=np.uint64) + np.uint64(int.from_bytes(context, "big") << 8)
            assert abs((10 ** trie.log10(every)).sum() - 1) < 1e-9


def test_toxicity_finds_misspelt_insults_in_unseen_texts():
    draw = random.Random(4)
    words = ["".join(draw.choices("aeinorst", k=draw.randint(2, 7))) for _ in range(400)]

    def text(*insults):
        found = draw.choices(words, k=60)
        for insult in insults:
            found.insert(draw.randrange(60), insult)
        return " ".join(found)

    # Invented texts, marked toxic if they hold either of two insults.
    marks = [i % 2 for i in range(200)]
    model = fit([text(*(["blockhead", "dimwitted"] if mark else [])) for mark in marks], marks)
    assert all(model.score(text("blockheads!", "dimwited")) > 0.5 for _ in range(20))
    assert all(model.score(text()) < 0.5 for _ in range(20))
    assert fit(["a"], [0]).score(None) < 0.5 and fit([], []).score("x") <= 0.5


def test_toxicity_finds_rare_insults():
    draw = random.Random(9)
    words = ["".join(draw.choices("aeinorst", k=draw.randint(2, 7))) for _ in range(400)]

    def text(insult=None):
        found = draw.choices(words, k=60)
        return " ".join(found if insult is None else [*found[:30], insult, *found[30:]])

    # Invented texts: one insult is in most toxic ones, another in a tenth of them.
    marks = [i % 2 for i in range(800)]
    model = fit([text(("dimwitted" if i % 20 == 1 else "blockhead") if mark else None) for i, mark in enumerate(marks)], marks)
    assert all(model.score(text(insult)) > 0.5 for insult in ("dimwitted", "blockhead") for _ in range(20))
    assert sum(model.score(text()) > 0.5 for _ in range(100)) <= 2


def test_line_counts_against_brute_force():
    texts = [*ODD_TEXTS, *made_up_texts(100), "a b c d e f a b c d e\nsame line\nsame line\n\n", None]
    for text, found in zip(texts, describe(texts)):
        text = text or ""
        words, seen, duplicates, repeated = re.findall(WORD, text), set(), 0, set()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        for i, window in enumerate(windows):
            repeated |= set(range(i, i + 5)) if windows.count(window) > 1 else set()
        for line in text.split("\n"):
            if re.search(WORD, line):
                duplicates += line in seen
                seen.add(line)
        assert found[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated))


def test_line_field_learns_runs_of_boilerplate():
    good = ["Plain words of a made-up story here.\nMore of the same story."] * 10
    bad = ["BUY!! NOW!! $$$ ***\nCLICK!! HERE!! %%%"] * 10
    field = train_field([x.features for x in describe(good + bad)], [1] * 10 + [0] * 10)
    mixed = next(describe([good[0] + "\n" + bad[0]]))
    assert field.labels(mixed.features).tolist() == [True, True, False, False]
    assert field.labels(mixed.features[:0]).tolist() == []


def test_line_field_labels_the_parts_of_mixed_documents():
    draw = random.Random(6)
    words = ["".join(draw.choices("aeinorst", k=draw.randint(2, 7))) for _ in range(200)]

    def content():
        return " ".join(draw.choices(words, k=draw.randint(4, 20))).capitalize() + "."

    def boilerplate():
        return " | ".join(draw.choices(words, k=draw.randint(2, 6))).title()

    # Made-up documents of one kind each; the field then sees both kinds in one text.
    kinds = [boilerplate, content]
    marks = [i % 2 for i in range(80)]
    field = train_field([x.features for x in describe(["\n".join(kinds[mark]() for _ in range(draw.randint(1, 9))) for mark in marks])], marks)
    right = total = 0
    for _ in range(50):
        truth = [mark for mark in draw.choices((0, 1), k=4) for _ in range(draw.randint(2, 6))]
        found = field.labels(next(describe(["\n".join(kinds[mark]() for mark in truth)])).features)
        right, total = right + (found == np.array(truth, bool)).sum(), total + len(truth)
    assert right > 0.95 * total


def test_line_labels_are_the_best_of_all_labellings():
    draw = np.random.default_rng(7)
    for n in range(1, 9):
        field = LineField(draw.normal(0, 1, (9, 2)), draw.normal(0, 2, (2, 2)))
        features = draw.normal(0, 1, (n, 9))
        scores = features @ field.weights

        def value(labels):
            return sum(scores[i, x] for i, x in enumerate(labels)) + sum(field.moves[x, y] for x, y in itertools.pairwise(labels))

        assert field.labels(features).tolist() == list(map(bool, max(itertools.product((0, 1), repeat=n), key=value)))


def test_alternating_lines_use_every_line():
    documents = [np.arange(n * 2, dtype=float).reshape(n, 2) + 1000 * i for i, n in enumerate((70, 3, 0, 11))]
    lines, marks = alternating_lines(documents, [1, 0, 1, 0])
    for kind in (0, 1):
        assert set(lines[marks == kind][:, 0]) == {x for i in (0, 1, 2, 3) if (i + 1) % 2 == kind for x in documents[i][:, 0]}
    assert (marks == 1).sum() == (marks == 0).sum()
