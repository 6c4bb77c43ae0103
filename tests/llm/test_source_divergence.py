"""Divergence of sources against brute force; all texts are made up for the tests."""

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tabular_insights.llm import queries
from tabular_insights.llm.source_divergence import perfect_hash, scaled, slots_of, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, lang string, source string"


def plain_divergence(rows: list[tuple]) -> set[tuple]:
    """The same result by plain counting."""
    docs = [(lang or "", source or "", TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for text, lang, source in rows]
    out = set()
    for lang in {d[0] for d in docs}:
        own = [(source, terms) for each, source, terms in docs if each == lang]
        in_documents = collections.Counter(t for _, terms in own for t in set(terms))
        kept = [t for t, n in in_documents.items() if n >= 3]
        groups = {s: collections.Counter() for s, _ in own}
        for source, terms in own:
            groups[source].update(t for t in terms if in_documents[t] >= 3)
        whole = sum(groups.values(), collections.Counter())
        p = lambda c: (lambda n: {t: 1 + 10 ** 9 * (c[t] + 1) // n for t in kept})(sum(c.values()) + len(kept))
        shares, average = {s: p(c) for s, c in groups.items()}, p(whole)
        distance = lambda a, b, t: (a[t] - b[t]) ** 2 // b[t]
        for s in groups:
            pairs = [(o, sum(distance(shares[s], shares[o], t) for t in kept)) for o in groups if o != s]
            terms = [(t, distance(shares[s], average, t)) for t in kept if groups[s][t] and shares[s][t] > average[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked) if part == "pair" or i < 200}
    return out


def test_perfect_hash_is_minimal():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 5_000).astype(np.uint64)
    levels = perfect_hash(hashes)
    assert sorted(slots_of(hashes, levels)) == list(range(5_000))
    assert perfect_hash(hashes[:0]) == []


def test_shares_are_exact_beyond_64_bits():
    rng = random.Random(1)
    pairs = [(n, n + rng.randrange(10 ** 15)) for n in (rng.randrange(1, 10 ** 15) for _ in range(500))] + [(7, 7)]
    n, total = np.array(pairs).T
    assert scaled(n, total).tolist() == [1 + 10 ** 9 * a // b for a, b in pairs]


@pytest.mark.parametrize("most_hashed", [1 << 20, 300, 0])
def test_divergence_matches_brute_force_on_documents(spark, sf01, most_hashed):
    docs = queries.table(spark, sf01, "documents")
    found = source_divergence(docs, most_hashed=most_hashed).collect()
    assert {tuple(r) for r in found} == plain_divergence([(r["text"], r["lang"], r["source"]) for r in docs.collect()])
    assert len(found) == len(set(found))


def test_odd_rows(spark):
    texts = ["Été ÉTÉ naïve a1b\x00c 词语", None, "", "  12 ", "b b B c", "été b-c", "x" * 200_000, "x" * 200_000, "x" * 200_000 + " b"]
    rows = [(t, lang, source) for i, t in enumerate(texts) for lang, source in (("en", "s"), (None, None), ("en", None if i % 2 else "t"))]
    rows += rows[:5] + [(None, "zz", "only"), ("q", "yy", "one"), ("r", "yy", "two")]
    docs = spark.createDataFrame([(i, *r, 1, "y") for i, r in enumerate(rows)], SCHEMA + ", n bigint, term string")
    found = source_divergence(docs).collect()
    assert {tuple(r) for r in found} == plain_divergence(rows)
    assert ("yy", "one", "pair", "two", 0, 1) in {tuple(r) for r in found}
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
