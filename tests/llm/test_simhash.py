"""SimHash near duplicates and the component search against brute force; all rows are made up for the tests."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from tabular_insights.llm import queries, simhash
from tabular_insights.llm.components import connected_components

SCHEMA = "doc_id bigint, text string"


def plain_fingerprint(text: str | None, shingle: int) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    k = min(shingle, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]), 42) for i in range(len(words) - k + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(pairs: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    root = {n: n for n in nodes}

    def find(n: int) -> int:
        while root[n] != n:
            n = root[n]
        return n
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("edges_per_task", [1_000_000, 50])
def test_components_of_random_graphs_paths_and_stars(spark, edges_per_task):
    rng = random.Random(2)
    path = list(range(5_000, 5_300))
    rng.shuffle(path)
    pairs = ([(rng.randrange(1_500), rng.randrange(1_500)) for _ in range(900)] + list(zip(path, path[1:]))
             + [(9_000, i) for i in range(9_001, 9_400)] + [(7, 7)])
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(pairs + [(None, 3)], "a bigint, b bigint").repartition(7), edges_per_task).collect()}
    nodes = sorted({n for a, b in pairs if a != b for n in (a, b)})
    assert found == plain_components(pairs, nodes)
    words = connected_components(spark.createDataFrame([("b", "c"), ("c", "a"), ("x", "y")], "a string, b string")).collect()
    assert {r["node"]: r["component"] for r in words} == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 4, 5])
def test_linked_fingerprints_share_a_key(bits):
    rng = np.random.default_rng(bits)
    for _ in range(300):
        one = int(rng.integers(0, 1 << 63))
        other = one
        for b in rng.choice(64, rng.integers(0, bits + 1), replace=False):
            other ^= 1 << int(b)
        keys = simhash.variant_keys(np.array([one, other], np.uint64), bits)
        assert set(keys[0]) & set(keys[1])


@pytest.mark.parametrize("crowd", [simhash.CROWD, 40])
def test_links_of_a_crowd_connect_all_near_fingerprints(crowd, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 3).astype(np.uint64)
    prints = np.unique([c ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, 4, replace=False))) for c in centres for _ in range(60)])
    found = [(int(x), int(y)) for a, b in simhash.links_of_crowd(prints, 4) for x, y in zip(a, b)]
    near = [(int(a), int(b)) for a, b in itertools.combinations(prints, 2) if (int(a) ^ int(b)).bit_count() <= 4]
    nodes = list(map(int, prints))
    assert plain_components(found, nodes) == plain_components(near, nodes)
    assert all((a ^ b).bit_count() <= 4 for a, b in found)


def test_components_match_brute_force_on_documents(spark, sf01):
    texts = {r["doc_id"]: r["text"] for r in queries.table(spark, sf01, "documents").collect()}
    prints = {i: plain_fingerprint(t, 4) for i, t in texts.items()}
    wanted = plain_components([(a, b) for a, b in itertools.combinations(sorted(prints), 2)
                               if (prints[a] ^ prints[b]).bit_count() <= 4], list(prints))
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.fingerprint_groups(spark, sf01).collect()}
    assert found == {i: (f"{prints[i]:016x}", wanted[i]) for i in prints}
    assert len(set(wanted.values())) < len(wanted)


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "One two"), (5, "one\x0btwo"), (6, "É é " * 60_000), (6, "É é " * 60_000)]
    docs = spark.createDataFrame([(i, t, "x", 0, 0) for i, t in rows], SCHEMA + ", print string, key int, n int")
    found = sorted((r["doc_id"], r["fingerprint"], r["component_id"]) for r in simhash.simhash_components(docs, 4).collect())
    assert [(i, c) for i, _, c in found] == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6), (6, 6)]
    assert found[0][1] == "0" * 16 and found[3][1] == found[4][1] == f"{plain_fingerprint('one two', 4):016x}"
    assert simhash.simhash_components(spark.createDataFrame([], SCHEMA)).count() == 0
