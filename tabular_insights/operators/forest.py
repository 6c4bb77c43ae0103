"""Forests of unlimited trees, grown as Spark jobs over binned rows.

Feature values become one-byte bin codes, packed in blocks of rows.  While a
node holds more rows than one task should, its split is found from class
counts summed over the blocks.  Smaller nodes get their rows by one shuffle
and grow to the end there, all nodes of a level at a time.  The grown parts
stay in a table, and rows are scored by sending them to the parts that they
reach, so neither a tree nor a table has to fit in one task or on the driver.

Every draw is seeded by tree, block and node, and rows are dealt to blocks by
their values, so the result depends neither on partitions nor on row order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import cut_lineage

BINS = 256
BLOCK_ROWS = 1 << 15
NODE_ROWS = 1 << 18
PART_SCHEMA = ("tree int, node int, rows bigint, positives bigint, feature binary, cut binary, child binary, total binary, "
               "positive binary, gains array<double>")


@dataclass(frozen=True)
class Growth:
    """How trees grow: features tried per split (more only while none of them parts the node) and size limits.

    ``leaf_sizes`` gives each tree a minimum leaf size of its own.
    """

    tried: int
    seed: int = 1
    bootstrap: bool = True
    min_leaf: int = 1
    min_split: int = 2
    max_depth: int | None = None
    leaf_sizes: tuple[int, ...] = ()

    def of_tree(self, tree: int) -> Growth:
        return replace(self, min_leaf=self.leaf_sizes[tree]) if self.leaf_sizes else self


@dataclass
class Crown:
    """The top of a tree, down to nodes that one task can finish; a split's right child follows its left one."""

    feature: list[int] = field(default_factory=lambda: [-1])
    cut: list[int] = field(default_factory=lambda: [0])
    child: list[int] = field(default_factory=lambda: [0])
    depth: list[int] = field(default_factory=lambda: [0])
    total: list[int] = field(default_factory=lambda: [0])
    uniform: list[bool] = field(default_factory=lambda: [False])

    def split(self, node: int, feature: int, cut: int, totals: Sequence[int], pure: Sequence[bool]) -> int:
        left = len(self.feature)
        self.feature[node], self.cut[node], self.child[node] = feature, cut, left
        for total, is_pure in zip(totals, pure):
            for column, value in ((self.feature, -1), (self.cut, 0), (self.child, 0), (self.depth, self.depth[node] + 1),
                                  (self.total, total), (self.uniform, is_pure)):
                column.append(value)
        return left


def reached(codes: np.ndarray, feature, cut, child) -> np.ndarray:
    """The leaf of each row of codes."""
    feature, cut, child = np.asarray(feature), np.asarray(cut), np.asarray(child)
    at = np.zeros(len(codes), dtype=np.int64)
    moving = np.arange(len(codes)) if feature[0] >= 0 else np.arange(0)
    while len(moving):
        here = at[moving]
        here = child[here] + (codes[moving, feature[here]] > cut[here])
        at[moving] = here
        moving = moving[feature[here] >= 0]
    return at


def bin_cuts(train: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """Thresholds per feature: between all its values where they are few, else at quantiles."""
    values = [F.col(c).cast("double").alias(c) for c in features]
    rows = train.select(*values)
    sizes = rows.agg(*[F.approx_count_distinct(c).alias(c) for c in features]).first()
    few = [c for c in features if sizes[c] <= BINS * 3 // 4]
    many = [c for c in features if c not in few]
    levels = rows.agg(*[F.collect_set(c).alias(c) for c in few]).first() if few else {}
    probs = [i / BINS for i in range(1, BINS)]
    quantiles = dict(zip(many, rows.approxQuantile(many, probs, 1 / (8 * BINS)))) if many else {}
    cuts = []
    for c in features:
        found = np.unique(levels[c] if c in few else quantiles[c]).astype(float)
        cuts.append((found[1:] + found[:-1]) / 2 if c in few else found)
    return cuts


def encode(columns: Sequence[np.ndarray], cuts: Sequence[np.ndarray]) -> np.ndarray:
    """One byte per row and feature: the number of thresholds below the value."""
    out = np.empty((len(columns[0]), len(cuts)), dtype=np.uint8)
    for i, (column, cut) in enumerate(zip(columns, cuts)):
        column = np.asarray(column, dtype=float)
        if np.isnan(column).any():
            raise ValueError("a feature value is missing")
        out[:, i] = np.searchsorted(cut, column)
    return out


def best_splits(codes, rows, node, y, w, total, positive, how: Growth, rng):
    """Feature (-1: none), cut and impurity decrease of the best split of each node of a level."""
    m, d = len(total), codes.shape[1]
    order = rng.random((m, d), dtype=np.float32).argsort(axis=1)
    before, positive_before = np.cumsum(total) - total, np.cumsum(positive) - positive
    parent = (positive ** 2.0 + (total - positive) ** 2.0) / total
    best, feature, cut = np.full(m, -np.inf), np.full(m, -1), np.zeros(m, dtype=np.int64)
    # All but the feature's code of the numbers to sort, and each row's place in the codes.
    rest, place, flat = (node << 40) | (w << 1) | y, rows * d, codes.reshape(-1)
    for j in range(d):
        if j >= how.tried:
            missing = feature < 0
            if not missing.any():
                break
            kept = missing[node]
            rest, place, node = rest[kept], place[kept], node[kept]
            sizes, positives = np.where(missing, total, 0), np.where(missing, positive, 0)
            before, positive_before = np.cumsum(sizes) - sizes, np.cumsum(positives) - positives
        # Sorting one number per row puts nodes, and the codes in them, in order with their weights and classes.
        key = flat.take(place + order[:, j].take(node)).astype(np.int64)
        key <<= 32
        key |= rest
        key.sort()
        weight = (key & 0xFFFFFFFF) >> 1
        left, left_positive = np.cumsum(weight), np.cumsum(weight * (key & 1))
        group = key >> 32
        ends = np.flatnonzero(group[1:] != group[:-1])
        ends = ends[(group[ends] >> 8) == (group[ends + 1] >> 8)]
        at = group[ends] >> 8
        ln, lp = left[ends] - before[at], left_positive[ends] - positive_before[at]
        rn, rp = total[at] - ln, positive[at] - lp
        fits = (ln >= how.min_leaf) & (rn >= how.min_leaf)
        if not fits.all():
            ends, at, ln, lp, rn, rp = (x[fits] for x in (ends, at, ln, lp, rn, rp))
        if not len(ends):
            continue
        score = (lp ** 2.0 + (ln - lp) ** 2.0) / ln + (rp ** 2.0 + (rn - rp) ** 2.0) / rn
        starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        top = np.repeat(np.maximum.reduceat(score, starts), np.diff(np.r_[starts, len(at)]))
        won = np.flatnonzero((score == top) & (score > best[at]))[::-1]
        best[at[won]], feature[at[won]], cut[at[won]] = score[won], order[at[won], j], group[ends[won]] & 0xFF
    return feature, cut, np.where(feature >= 0, best - parent, 0.0)


def grow(codes: np.ndarray, y: np.ndarray, w: np.ndarray, how: Growth, rng, depth: int = 0) -> dict:
    """Grow a node over its rows until no leaf can be split: its nodes level by level, and each feature's gain."""
    rows, node = np.arange(len(codes)), np.zeros(len(codes), dtype=np.int64)
    y, w = y.astype(np.int64), w.astype(np.int64)
    levels, gains, m, first = [], np.zeros(codes.shape[1]), 1, 0
    while m:
        total = np.bincount(node, w, m).astype(np.int64)
        positive = np.bincount(node, w * y, m).astype(np.int64)
        feature, cut, child = np.full(m, -1, np.int16), np.zeros(m, np.uint8), np.zeros(m, np.int32)
        first += m
        levels.append((feature, cut, child, total.astype(np.int32), positive.astype(np.int32)))
        live = (positive > 0) & (positive < total) & (total >= how.min_split)
        if not live.any() or (how.max_depth is not None and depth >= how.max_depth):
            break
        kept = live[node]
        rows, y, w, node = rows[kept], y[kept], w[kept], (np.cumsum(live) - 1)[node[kept]]
        f, c, gain = best_splits(codes, rows, node, y, w, total[live], positive[live], how, rng)
        split = f >= 0
        place = np.flatnonzero(live)[split]
        feature[place], cut[place], child[place] = f[split], c[split], first + 2 * np.arange(len(place))
        np.add.at(gains, f[split], gain[split])
        kept = split[node]
        rows, y, w, node = rows[kept], y[kept], w[kept], node[kept]
        node = 2 * (np.cumsum(split) - 1)[node] + (codes[rows, f[node]] > c[node])
        m, depth = 2 * len(place), depth + 1
    names = ("feature", "cut", "child", "total", "positive")
    return {k: np.concatenate(v) for k, v in zip(names, zip(*levels))} | {"gains": gains}


class _Rows:
    """The training rows in blocks, and each tree's draw from them."""

    def __init__(self, train: DataFrame, features: Sequence[str], label: str, cuts, how: Growth):
        rows = train.count()
        blocks = max(1, math.ceil(rows / BLOCK_ROWS))
        feats = list(features)

        def pack(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
            codes = encode([found[c] for c in feats], cuts)
            if found["_y"].isna().any():
                raise ValueError("a label is missing")
            y = found["_y"].to_numpy(dtype=np.uint8)
            order = np.lexsort((y, *codes.T))
            return pd.DataFrame({"block": [key[0]], "rows": [len(y)], "codes": [codes[order].tobytes()], "y": [y[order].tobytes()]})

        dealt = train.select(F.pmod(F.xxhash64(*train.columns), F.lit(blocks)).cast("int").alias("block"),
                             *[F.col(c).cast("double").alias(c) for c in feats], F.col(label).cast("int").alias("_y"))
        self.table = cut_lineage(dealt.groupBy("block").applyInPandas(pack, "block int, rows int, codes binary, y binary"),
                                 "forest_blocks")
        self.sizes = np.zeros(blocks, dtype=np.int64)
        for r in self.table.select("block", "rows").collect():
            self.sizes[r["block"]] = r["rows"]
        self.d, self.how = len(feats), how

    def reader(self):
        """A function that gives a block's codes and classes, and one that draws a tree's rows from a block."""
        sizes, d, how = self.sizes, self.d, self.how

        def read(r) -> tuple[np.ndarray, np.ndarray]:
            return np.frombuffer(r.codes, np.uint8).reshape(-1, d), np.frombuffer(r.y, np.uint8)

        def draw(tree: int, block: int) -> np.ndarray:
            """How often each row of a block is among a tree's rows, drawn with replacement from all rows."""
            if not how.bootstrap:
                return np.ones(sizes[block], dtype=np.int32)
            n = sizes.sum()
            here = np.random.default_rng([how.seed, tree]).multinomial(n, sizes / n)[block]
            picks = np.random.default_rng([how.seed, tree, block + 1]).integers(sizes[block], size=here)
            return np.bincount(picks, minlength=sizes[block]).astype(np.int32)

        return read, draw


def _crowns(rows: _Rows, cuts, trees: int, node_rows: int) -> tuple[list[Crown], np.ndarray]:
    """Split every node of more than ``node_rows`` rows from counts over all blocks, one level of all trees a pass."""
    how, d, n = rows.how, rows.d, int(rows.sizes.sum())
    crowns, gains = [Crown(total=[n]) for _ in range(trees)], np.zeros((trees, d))
    bins = [len(c) + 1 for c in cuts]
    read, draw = rows.reader()
    # Number of features tried so far, per open node.
    waiting = {(t, 0): 0 for t in range(trees)} if n > node_rows and how.max_depth != 0 else {}

    def to_try(tree: int, node: int, tried: int) -> np.ndarray:
        return np.random.default_rng([how.seed, tree, node, 0]).permutation(d)[tried:tried + how.tried]

    while waiting:
        asked: dict[int, list[tuple[int, np.ndarray]]] = {}
        for (t, node), tried in waiting.items():
            asked.setdefault(t, []).append((node, to_try(t, node, tried)))
        shared = rows.table.sparkSession.sparkContext.broadcast(({t: crowns[t] for t in asked}, asked))

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            tops, nodes = shared.value
            for r in (r for b in batches for r in b.itertuples()):
                codes, y = read(r)
                for t, wanted in nodes.items():
                    w, at, out = draw(t, r.block), reached(codes, tops[t].feature, tops[t].cut, tops[t].child), []
                    for node, feats in wanted:
                        here = np.flatnonzero((at == node) & (w > 0))
                        found = [np.bincount(codes[here, f].astype(np.int64) * 2 + y[here], w[here], 2 * bins[f]) for f in feats]
                        out.append((t, node, np.concatenate(found).astype(np.int64).tobytes()))
                    yield pd.DataFrame(out, columns=["tree", "node", "counts"])

        def choose(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
            t, node = key
            counts, least = sum(np.frombuffer(x, np.int64) for x in found["counts"]), how.of_tree(t).min_leaf
            best, first = (-np.inf, -1, 0, 0, 0, 0, 0), 0
            for f in next(feats for at, feats in shared.value[1][t] if at == node):
                table = counts[first:first + 2 * bins[f]].reshape(-1, 2)
                first += 2 * bins[f]
                left, everything = table.cumsum(axis=0)[:-1], table.sum(axis=0)
                right = everything - left
                ln, rn = left.sum(axis=1), right.sum(axis=1)
                fits = np.flatnonzero((ln >= least) & (rn >= least))
                if len(fits):
                    score = (left[fits] ** 2.0).sum(axis=1) / ln[fits] + (right[fits] ** 2.0).sum(axis=1) / rn[fits]
                    i = int(score.argmax())
                    gain = score[i] - (everything ** 2.0).sum() / everything.sum()
                    if gain > best[0]:
                        c = fits[i]
                        best = (gain, int(f), int(c), int(ln[c]), int(left[c, 1]), int(rn[c]), int(right[c, 1]))
            return pd.DataFrame([(t, node, *best)], columns=["tree", "node", "gain", "feature", "cut", "ln", "lp", "rn", "rp"])

        chosen = rows.table.mapInPandas(count, "tree int, node int, counts binary").groupBy("tree", "node").applyInPandas(
            choose, "tree int, node int, gain double, feature int, cut int, ln bigint, lp bigint, rn bigint, rp bigint")
        for r in chosen.collect():
            t, node = r["tree"], r["node"]
            tried = waiting.pop((t, node)) + how.tried
            if r["feature"] < 0:
                if tried < d:
                    waiting[t, node] = tried
                else:
                    crowns[t].uniform[node] = how.of_tree(t).min_leaf == 1
                continue
            gains[t, r["feature"]] += r["gain"]
            pure = [r["lp"] in (0, r["ln"]), r["rp"] in (0, r["rn"])]
            left = crowns[t].split(node, r["feature"], r["cut"], (r["ln"], r["rn"]), pure)
            for i, total in enumerate((r["ln"], r["rn"])):
                if total > node_rows and not pure[i] and crowns[t].depth[left] != how.max_depth:
                    waiting[t, left + i] = 0
    return crowns, gains


class Forest:
    """Grown trees: their crowns, and a table of the parts below them."""

    def __init__(self, features: Sequence[str], cuts, crowns: list[Crown], gains: np.ndarray, parts: DataFrame):
        self.features, self.cuts, self.crowns, self.gains, self.parts = list(features), cuts, crowns, gains, parts

    def tree_importances(self) -> np.ndarray:
        """Each feature's share of every tree's impurity decrease (a row of zeros for a tree without splits)."""
        below = self.parts.select("tree", F.posexplode("gains").alias("f", "gain")).groupBy("tree", "f").agg(F.sum("gain").alias("gain"))
        total = self.gains.copy()
        for r in below.collect():
            total[r["tree"], r["f"]] += r["gain"]
        total = np.maximum(total, 0.0)
        sums = total.sum(axis=1, keepdims=True)
        return np.divide(total, sums, out=np.zeros_like(total), where=sums > 0)

    def importances(self) -> np.ndarray:
        """Mean share of impurity decrease over the trees, summing to 1."""
        mean = self.tree_importances().mean(axis=0)
        return mean / mean.sum() if mean.sum() > 0 else mean

    def base_value(self) -> float:
        """Expected share of class 1: the mean over the trees of the share among their training rows."""
        share = self.parts.groupBy("tree").agg((F.sum("positives") / F.sum("rows")).alias("share"))
        return share.agg(F.avg("share")).first()[0]

    def flat_trees(self) -> list[dict[str, np.ndarray]]:
        """Every tree whole, as arrays over its nodes, root first: children (-1: none), feature, threshold, class-1 share, rows.

        They come to the driver, so this is for a few trees of limited depth.
        """
        below: dict[int, list] = {t: [] for t in range(len(self.crowns))}
        for r in self.parts.drop("gains").collect():
            below[r["tree"]].append(r)
        return [self._flat_tree(crown, below[t]) for t, crown in enumerate(self.crowns)]

    def _flat_tree(self, crown: Crown, parts: list) -> dict[str, np.ndarray]:
        top, names = len(crown.feature), ("feature", "cut", "child", "total", "positive")
        columns = {k: [np.array(getattr(crown, k, [0] * top), dtype=np.int64)] for k in names}
        size = top
        for r in parts:
            # The part's root takes the place of the crown's leaf, and its other nodes follow.
            part = {k: v.astype(np.int64) for k, v in read_part(r).items()}
            part["child"] += size - 1
            for k in names:
                columns[k][0][r["node"]] = part[k][0]
                columns[k].append(part[k][1:])
            size += len(part["feature"]) - 1
        tree = {k: np.concatenate(v) for k, v in columns.items()}
        for node in reversed(range(top)):
            if crown.feature[node] >= 0:
                for k in ("total", "positive"):
                    tree[k][node] = tree[k][crown.child[node]:crown.child[node] + 2].sum()
        inner = tree["feature"] >= 0
        threshold = np.zeros(size)
        threshold[inner] = [self.cuts[f][c] for f, c in zip(tree["feature"][inner], tree["cut"][inner])]
        return {"left": np.where(inner, tree["child"], -1), "right": np.where(inner, tree["child"] + 1, -1), "feature": tree["feature"],
                "threshold": threshold, "p1": tree["positive"] / tree["total"], "rows": tree["total"]}

    def chunks(self, df: DataFrame, id_col: str, label: str | None) -> DataFrame:
        """Rows to score, packed: chunk number, ids, labels (if any) and bin codes."""
        feats, cuts = self.features, self.cuts

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                if b.num_rows:
                    codes = encode([b.column(i + 2).to_numpy(zero_copy_only=False) for i in range(len(feats))], cuts)
                    one = lambda column: pa.ListArray.from_arrays(pa.array([0, b.num_rows], pa.int32()), column)
                    yield pa.RecordBatch.from_arrays([one(b.column(0)), one(b.column(1)), pa.array([codes.tobytes()], pa.binary())],
                                                     names=["ids", "actual", "codes"])

        id_type = df.schema[id_col].dataType.simpleString()
        values = [F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(feats)]
        packed = df.select(F.col(id_col), (F.col(label) if label else F.lit(None)).cast("int").alias("_actual"), *values) \
                   .mapInArrow(pack, f"ids array<{id_type}>, actual array<int>, codes binary")
        return cut_lineage(packed.withColumn("chunk", F.monotonically_increasing_id()), "forest_chunks")

    def score(self, df: DataFrame, id_col: str, label: str) -> DataFrame:
        """(id, actual, p_0, p_1, predicted): p_1 is the mean share of class 1 in the leaves that a row reaches."""
        crowns, d = self.crowns, len(self.features)
        tops = df.sparkSession.sparkContext.broadcast(crowns)
        chunks = self.chunks(df, id_col, label)

        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for r in (r for b in batches for r in b.itertuples()):
                codes = np.frombuffer(r.codes, np.uint8).reshape(-1, d)
                for t, top in enumerate(tops.value):
                    at = reached(codes, top.feature, top.cut, top.child)
                    out = []
                    for node in np.unique(at):
                        here = np.flatnonzero(at == node).astype(np.int32)
                        out.append((t, int(node), r.chunk, here.tobytes(), codes[here].tobytes()))
                    yield pd.DataFrame(out, columns=["tree", "node", "chunk", "place", "codes"])

        def look_up(part: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
            if not len(sent):
                return pd.DataFrame({"chunk": [], "place": [], "p": []})
            tree = read_part(next(part.itertuples()))
            share = tree["positive"] / tree["total"]
            found = [share[reached(np.frombuffer(x, np.uint8).reshape(-1, d), tree["feature"], tree["cut"], tree["child"])].tobytes()
                     for x in sent["codes"]]
            return pd.DataFrame({"chunk": sent["chunk"], "place": sent["place"], "p": found})

        def add_up(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
            places = [np.frombuffer(x, np.int32) for x in found["place"]]
            total = np.zeros(max(int(x.max()) for x in places) + 1)
            # The order of the trees can change the last digits of a sum, so these are dropped.
            for place, p in zip(places, found["p"]):
                total[place] += np.frombuffer(p)
            return pd.DataFrame({"chunk": [key[0]], "p": [np.round(total / len(crowns), 12)]})

        # A few chunks may lie in one partition, but each is sent to every tree.
        spread = chunks.select("chunk", "codes").repartition(4 * df.sparkSession.sparkContext.defaultParallelism, "chunk")
        sent = spread.mapInPandas(send, "tree int, node int, chunk bigint, place binary, codes binary")
        shares = self.parts.drop("gains", "rows", "positives").groupBy("tree", "node").cogroup(sent.groupBy("tree", "node")) \
                     .applyInPandas(look_up, "chunk bigint, place binary, p binary")
        means = shares.groupBy("chunk").applyInPandas(add_up, "chunk bigint, p array<double>")
        rows = chunks.drop("codes").join(means, "chunk").select(F.explode(F.arrays_zip("ids", "actual", "p")).alias("r"))
        p1 = F.col("r.p")
        return rows.select(F.col("r.ids").alias(id_col), F.col("r.actual").alias("actual"), (1 - p1).alias("p_0"), p1.alias("p_1"),
                           (p1 > 0.5).cast("int").alias("predicted"))


def read_part(r) -> dict[str, np.ndarray]:
    """The node arrays of a row of the parts table."""
    types = {"feature": np.int16, "cut": np.uint8, "child": np.int32, "total": np.int32, "positive": np.int32}
    return {name: np.frombuffer(getattr(r, name), kind) for name, kind in types.items()}


def grow_forest(train: DataFrame, features: Sequence[str], label: str, trees: int, how: Growth,
                node_rows: int = NODE_ROWS) -> Forest:
    """Grow ``trees`` trees, each on as many rows as ``train`` has, drawn with replacement."""
    cuts = bin_cuts(train, features)
    rows = _Rows(train, features, label, cuts, how)
    crowns, gains = _crowns(rows, cuts, trees, node_rows)
    read, draw = rows.reader()
    d = rows.d
    tops = train.sparkSession.sparkContext.broadcast(crowns)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for r in (r for b in batches for r in b.itertuples()):
            codes, y = read(r)
            for t, top in enumerate(tops.value):
                w, at, out = draw(t, r.block), reached(codes, top.feature, top.cut, top.child), []
                drawn = np.flatnonzero(w)
                for node in np.unique(at[drawn]):
                    here = drawn[at[drawn] == node]
                    weight = w[here]
                    if top.uniform[node]:
                        # Such a node is a leaf whatever its size: one row for each class stands for all.
                        classes, kept = np.unique(y[here], return_index=True)
                        weight = np.bincount(y[here], weight)[classes].astype(np.int32)
                        here = here[np.zeros(len(kept), dtype=np.int64)] if len(kept) > 1 else here[kept]
                        labels = classes.astype(np.uint8)
                    else:
                        labels = y[here]
                    out.append((t, int(node), codes[here].tobytes(), labels.tobytes(), weight.tobytes()))
                yield pd.DataFrame(out, columns=["tree", "node", "codes", "y", "w"])

    def finish(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        t, node = key
        codes = np.frombuffer(b"".join(found["codes"]), np.uint8).reshape(-1, d)
        y, w = np.frombuffer(b"".join(found["y"]), np.uint8), np.frombuffer(b"".join(found["w"]), np.int32)
        tree = grow(codes, y, w, how.of_tree(t), np.random.default_rng([how.seed, t, node, 1]), tops.value[t].depth[node])
        counts = {"tree": t, "node": node, "rows": int(tree["total"][0]), "positives": int(tree["positive"][0])}
        return pd.DataFrame([counts | {k: v if k == "gains" else v.tobytes() for k, v in tree.items()}])

    sent = rows.table.mapInPandas(send, "tree int, node int, codes binary, y binary, w binary")
    # Small nodes take long to grow, so they are spread by their number, not by their size.
    spread = sent.repartition(8 * train.sparkSession.sparkContext.defaultParallelism, "tree", "node")
    parts = cut_lineage(spread.groupBy("tree", "node").applyInPandas(finish, PART_SCHEMA), "forest_parts")
    return Forest(features, cuts, crowns, gains, parts)
