"""Spelling variants against brute force; all words are made up for the tests."""

import collections
import random
import re

import pytest

from tabular_insights.llm import queries
from tabular_insights.llm.spelling import near_pairs, spelling_variants

LETTERS = "abé"


def edits(word: str, alphabet: str) -> set[str]:
    """All words one edit away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet}
            | {a + c + b[1:] for a, b in cuts if b for c in alphabet}) - {word}


def plain_variants(texts: list) -> set[tuple]:
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    n = collections.Counter(w for t in lower for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= 7)
    n = {w: k for w, k in n.items() if k >= 2}
    alphabet = "".join(sorted({c for w in n for c in w}))
    near = {w: [v for v in edits(w, alphabet) if v in n] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 10 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("length", [2, 3, 6])
def test_bit_sets_find_all_words_one_edit_away(length):
    rng = random.Random(length)
    word = lambda k: "".join(rng.choice(LETTERS) for _ in range(k))
    words = sorted({word(length) for _ in range(150)})
    others = sorted({word(length + rng.randrange(2)) for _ in range(300)})
    found = {(words[i], others[j]) for i, j in zip(*near_pairs(words, others, length))}
    assert found == {(w, v) for w in words for v in others if v in edits(w, LETTERS)}


@pytest.mark.parametrize("block_rows", [1024, 5])
def test_variants_match_brute_force_on_made_up_words(spark, block_rows):
    rng = random.Random(7)
    texts = []
    for _ in range(60):
        word = "".join(rng.choice("abcdefghiéß") for _ in range(rng.randrange(6, 14)))
        near = word
        for times in (2_000, 150, 9, 2):
            texts.append(f"{near}-" * rng.randrange(1, times + 1))
            near = rng.choice(sorted(edits(near, "abcé")))
    found = spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"), block_rows=block_rows).collect()
    assert {tuple(r) for r in found} == plain_variants(texts) and len(found) == len(set(found))
    assert any(r["form"] not in (None, r["root"]) for r in found)


def test_variants_match_brute_force_on_documents(spark, sf01):
    docs = queries.table(spark, sf01, "documents")
    found = {tuple(r) for r in spelling_variants(docs).collect()}
    assert found == plain_variants([r["text"] for r in docs.select("text").collect()])


def test_odd_texts(spark):
    texts = [None, "", " 12 ", "Zürich÷Zürich ZÜRICHS zÜrichs", "x" * 100_000, "x" * 100_000 + " " + "x" * 99_999, "x" * 99_999, "abcdefg abcdefg"]
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    assert {tuple(r)[:1] + tuple(r)[3:] for r in spelling_variants(docs).collect()} == {
        ("zÜrichs", 2, 0, None), ("x" * 100_000, 2, 1, None), ("x" * 99_999, 2, 1, None), ("abcdefg", 2, 0, None)}
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
