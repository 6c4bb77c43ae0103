"""Exact n-gram Jaccard join over all documents.

Jaccard distance is a metric, so triangle inequalities tell which documents
can't be close.  Unrelated texts, though, are all at the largest distance
from each other, where no pivot tells them apart.  So the join has two steps:

1. Documents meet by parts.  A document's shingles fall by hash into more
   parts than a linked pair can have differing shingles, so two linked
   documents agree on some whole parts.  Those that agree on as many as a
   linked pair must, directly or through others, form a region.
2. Within a region, pivots create Voronoi cells.  A document also enters every
   cell whose pivot is at most twice the largest distance of a link farther
   than its own, so each linked pair shares a cell.  Cells join recursively,
   and small or dense ones compare sets.

Equal sets are joined once, through the smallest doc_id among them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm.components import connected_components
from tabular_insights.llm.sparing_joins import may_be_named
from tabular_insights.workspace import cut_lineage

TEXTS_AT_ONCE = 500
BLOCK = 3000
CELL = 200
PIVOTS = 4
REMEMBERED = 500_000
CROWD = 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Numbers whose bits all depend on all bits of the given ones."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; A-Z count as lower case.

    A text with fewer words than a shingle has its whole sequence as one.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat = lists.flatten().dictionary_encode()
    known = flat.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(known.astype(object), categorize=False)[flat.indices.to_numpy()] if len(known) else np.empty(0, np.uint64)
    is_word = pc.not_equal(flat.dictionary, "").to_numpy(zero_copy_only=False)[flat.indices.to_numpy()] if len(known) else np.empty(0, bool)
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    for a, b in zip(offsets[:-1], offsets[1:]):
        words = hashes[a:b][is_word[a:b]]
        if not len(words):
            yield np.empty(0, np.uint64)
            continue
        width = min(size, len(words))
        total = np.full(len(words) - width + 1, width, np.uint64)
        for k in range(width):
            total = mixed(total + words[k:len(words) - width + 1 + k])
        yield np.unique(total)


def part_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """Keys of which two linked documents share at least one, whatever their sizes.

    Linked sizes differ by the factor ``percent`` / 100 at most, so they lie in
    the same size class or in neighbouring ones, and every document is cut up
    for its own class and the next.  A pair meets in the larger one's class; a
    key's last bit tells even classes from odd ones.  Spare parts make up for
    empty ones; only a set with more empty parts than that needs keys for them too.

    The numbers beside the keys are the size class, the filled parts in it and
    in the next, and for both how many parts any linked document shares.
    """
    n, least = len(shingles), percent / 100
    if n * 100 < percent * (n + 1) and (n - 1) * 100 < percent * n:
        return np.empty(0, np.uint64), []  # only an equal set is close enough
    own = math.floor(math.log(n) / -math.log(least) + 1e-9)
    keys, filled, shared = [], [], []
    for size_class in (own, own + 1):
        largest = math.ceil(least ** -(size_class + 1)) + 1
        needed = math.floor(2 * (1 - least) / (1 + least) * largest) + 1
        # As many spare parts as the smallest set of this class is likely to leave empty.
        empty_parts = needed * math.exp(-least ** (1 - size_class) / needed)
        spare = math.ceil(empty_parts + 4 * math.sqrt(empty_parts)) + 1
        parts = needed + spare
        part = (mixed(shingles) >> np.uint64(20)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        found, starts = np.unique(part[order], return_index=True)
        sums = np.add.reduceat(mixed(shingles[order] + np.uint64(1)), starts)
        filled.append(len(found))
        most_differing = (n + min(n * 100 // percent, largest)) * (100 - percent) // (100 + percent)
        shared.append(max(1, len(found) - most_differing))
        if parts - len(found) > spare:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), found)
            found, sums = np.concatenate([found, empty]), np.concatenate([sums, np.zeros(len(empty), np.uint64)])
        key = mixed(sums + mixed(found + np.uint64(size_class << 32)))
        # 48 bits hardly ever clash, and take less room than 64 where keys are shuffled.
        keys.append(key >> np.uint64(17) << np.uint64(1) | np.uint64(size_class % 2))
    return np.concatenate(keys), [own, *filled, *shared]


def meetings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often sets meet under the same key; rows (key, mark) arrive in order.

    Sets under a key shared by up to CROWD of them meet in pairs.  Under any
    other key each set, the first included, meets the first one (``crowded``).
    """
    key, mark, last, crowd = np.empty(0, np.int64), np.empty(0, np.int64), None, None
    for batch in chain(batches, [None]):
        if batch is not None and batch.num_rows:
            new_key, new_mark = batch.column("key").to_numpy(), batch.column("mark").to_numpy()
            fresh = np.concatenate([[last != (new_key[0], new_mark[0])], (new_key[1:] != new_key[:-1]) | (new_mark[1:] != new_mark[:-1])])
            last = new_key[-1], new_mark[-1]
            key, mark = np.concatenate([key, new_key[fresh]]), np.concatenate([mark, new_mark[fresh]])
        if not len(key):
            continue
        begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.append(begins, len(key)))
        first, crowded = mark[begins], sizes > CROWD
        if crowd and crowd[0] == key[0]:
            first[0], crowded[0] = crowd[1], True
        if crowded[-1]:
            crowd = key[-1], first[-1]
        # The last key's sets wait for the next batch, unless they are a crowd already.
        end = len(key) if batch is None or crowded[-1] else begins[-1]
        group = np.repeat(np.arange(len(begins)), sizes)[:end]
        odd = (key[:end] & 1).astype(bool)
        alone = np.flatnonzero(crowded[group])
        met = [(mark[alone], first[group[alone]], odd[alone], np.ones(len(alone), bool))]
        few = np.flatnonzero(~crowded[group] & (sizes[group] > 1))
        for step in range(1, CROWD):
            one, other = few[:-step], few[step:]
            same = group[one] == group[other]
            if not same.any():
                break
            one, other = one[same], other[same]
            met.append((mark[one], mark[other], odd[one], np.zeros(len(one), bool)))
        key, mark = key[end:], mark[end:]
        pairs = pd.DataFrame(dict(zip(("a", "b", "odd", "crowded"), map(np.concatenate, zip(*met)))))
        yield pa.RecordBatch.from_pandas(pairs.value_counts(sort=False).rename("times").reset_index(), preserve_index=False)


def region_edges(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets that share as many parts as linked ones must.

    ``met`` counts meetings, ``sets`` has mark, n and the numbers of ``part_keys``
    as ``parts``.  Crowded keys only matter to sets with so many of them that a
    linked pair may share no others.
    """
    crowds = met.where("crowded").groupBy(F.col("a").alias("mark"), "odd").agg(F.sum("times").alias("in_crowds"))
    in_class = "if(({0}.parts[0] % 2 = 1) = odd, {0}.parts[{1}], {0}.parts[{1} + 1])"
    crowds = crowds.join(sets.alias("s"), "mark").select("mark", "odd", "in_crowds", F.expr(f"in_crowds >= {in_class.format('s', 3)}").alias("bound"))
    pairs = (met.where("not crowded").groupBy("a", "b", "odd").agg(F.sum("times").alias("times"))
             .join(sets.select(F.col("mark").alias("a"), F.struct("n", "parts").alias("x")), "a")
             .join(sets.select(F.col("mark").alias("b"), F.struct("n", "parts").alias("y")), "b")
             .where(f"(greatest(x.parts[0], y.parts[0]) % 2 = 1) = odd and 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)")
             .join(crowds.select(F.col("mark").alias("a"), "odd", "in_crowds"), ["a", "odd"], "left")
             .where(f"times + coalesce(in_crowds, 0) >= greatest({in_class.format('x', 1)}, {in_class.format('y', 1)})"
                    f" - floor((x.n + y.n) * {100 - percent} / {100 + percent})"))
    bound = met.where("crowded and a != b").join(crowds.where("bound").select(F.col("mark").alias("a"), "odd"), ["a", "odd"])
    return pairs.select("a", "b").union(bound.select("a", "b"))


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first set of its component, linked by Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    kinds, flat = np.unique(np.concatenate(sets), return_inverse=True)
    reach = 2 * (1 - percent / 100) + 1e-9
    root = np.arange(len(sets))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def shared(members: np.ndarray):
        """A function that gives how many shingles a set shares with each member."""
        ends = np.cumsum(sizes[members])
        content = np.concatenate([flat[starts[m]:starts[m + 1]] for m in members])
        marked = np.zeros(len(kinds), np.int32)

        def count(i: int) -> np.ndarray:
            own = flat[starts[i]:starts[i + 1]]
            marked[own] = 1
            out = np.add.reduceat(marked[content], ends - sizes[members])
            marked[own] = 0
            return out
        return count

    def compare(members: np.ndarray) -> None:
        """Follow links from set to set; each set is held against those not yet reached."""
        while len(members) > 1:
            count, left, queue = shared(members), np.ones(len(members), bool), [0]
            left[0] = False
            steps = 0
            while True:
                while queue:
                    i = members[queue.pop()]
                    both = count(i)
                    near = left & (100 * both >= percent * (sizes[members] + sizes[i] - both))
                    for k in np.flatnonzero(near):
                        a, b = sorted((find(i), find(members[k])))
                        root[b] = a
                    queue += np.flatnonzero(near).tolist()
                    left &= ~near
                    steps += 1
                if not left.any() or left.sum() * 2 < len(members) and steps > 50:
                    break
                queue = [int(np.argmax(left))]
                left[queue[0]] = False
            members = members[left]

    def join(members: np.ndarray) -> None:
        if len(members) > CELL:
            count = shared(members)
            pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]
            distance = np.stack([1 - (c := count(p)) / (sizes[members] + sizes[p] - c) for p in pivots])
            cells = [members[near] for near in distance <= distance.min(axis=0) + reach]
            if sum(len(c) ** 2 for c in cells) < len(members) ** 2 / 2:
                for cell in cells:
                    join(cell)
                return
        compare(members)

    join(np.arange(len(sets)))
    return np.array([find(i) for i in range(len(sets))])


def jaccard_components(docs: DataFrame, shingle: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents link when their sets of word shingles share at least
    ``percent`` in a hundred of their union.  NULL, empty and blank texts have
    no shingles and link with nothing.  Rows that share a doc_id count as one
    document with several texts.  Columns other than doc_id and text are left out.

    A region of more than ``block`` different sets is dealt out in pairs of
    blocks, so a task never holds more than two blocks.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                counts, marks, keys, parts = [], [], [], []
                for s in shingle_sets(part.column("text"), shingle):
                    mark = int(np.add.reduce(mixed(s ^ np.uint64(len(s))))) if len(s) else 0
                    # A copy is found by its mark; only the first in this task needs keys.
                    own_keys, own_parts = (np.empty(0, np.uint64), []) if mark in seen or not len(s) else part_keys(s, percent)
                    keys.append(own_keys.view(np.int64))
                    parts.append(own_parts)
                    counts.append(len(s))
                    marks.append(mark)
                    if len(seen) >= REMEMBERED:
                        seen.clear()
                    seen.add(mark)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(np.array(marks, np.uint64).view(np.int64)),
                     pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32), np.concatenate(keys)),
                     pa.array(parts, pa.list_(pa.int32()))],
                    names=["doc_id", "n_shingles", "mark", "keys", "parts"])

    text = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    described = cut_lineage(text.mapInArrow(describe, f"doc_id {id_type}, n_shingles bigint, mark bigint, keys array<bigint>, parts array<int>"), "shingle_parts")

    with_keys = described.where("size(keys) > 0")
    met = with_keys.select("mark", F.explode("keys").alias("key")).repartition("key").sortWithinPartitions("key", "mark").mapInArrow(
        meetings, "a bigint, b bigint, odd boolean, crowded boolean, times bigint")
    sets = with_keys.groupBy("mark").agg(F.first("n_shingles").alias("n"), F.first("parts").alias("parts"))
    regions = connected_components(region_edges(cut_lineage(met, "shingle_meetings"), sets, percent))

    firsts = described.where("n_shingles > 0").groupBy("mark").agg(F.min("doc_id").alias("first"))
    blocks = regions.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    members = (regions.join(blocks, "component").join(firsts, regions["node"] == firsts["mark"])
               .withColumn("own", F.pmod(F.xxhash64("mark"), F.col("blocks")).cast("int"))
               .select("first", "component", "blocks", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
               .where("other != own or blocks = 1")
               .select("first", "component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")))
    members = cut_lineage(members, "region_members")
    member_texts = text.where(may_be_named(text, members.select(F.col("first").alias("doc_id"))))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("first", kind="stable")
        sets = list(shingle_sets(pa.array(group["text"], pa.large_string()).cast(pa.string()), shingle))
        ids = group["first"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[link_sets(sets, percent)]})[lambda e: e["a"] != e["b"]]

    links = (members.join(member_texts.withColumnRenamed("doc_id", "first"), "first").groupBy("component", "x", "y")
             .applyInPandas(link, f"a {id_type}, b {id_type}"))
    joined = connected_components(links)
    classes = firsts.join(joined, firsts["first"] == joined["node"], "left").select("mark", F.coalesce("component", "first").alias("component_id"))
    return described.select("doc_id", "n_shingles", "mark").join(classes, "mark", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
