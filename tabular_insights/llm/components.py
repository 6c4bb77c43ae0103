"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.workspace import cut_lineage

EDGES_PER_TASK = 1_000_000
#: Keys with more than this share of all rows are joined by broadcast; there are fewer than 1,000 of them.
HOT_SHARE = 0.001


def join_keys(rows: DataFrame, keys: DataFrame, on: str, n_rows: int) -> DataFrame:
    """Inner join of ``rows`` to ``keys``, which has each key once with its number of rows as ``n``.

    A key that many rows share would gather them all in one task, so such
    keys are broadcast and their rows stay where they are.
    """
    hot = F.col("n") > n_rows * HOT_SHARE
    common = F.broadcast(keys.where(hot).drop("n"))
    rare = rows.join(common.select(on), on, "left_anti").join(keys.where(~hot).drop("n"), on)
    return rows.join(common, on).unionByName(rare)


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the given edges, and for each the smallest node that these edges connect it to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        one, other = root[a], root[b]
        if np.array_equal(one, other):
            return nodes, nodes[root]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(root, above := root[root]):
            root = above


def contract(batches: Iterable[pa.RecordBatch], at_once: int) -> Iterator[pa.RecordBatch]:
    """Edges (a, b) with the same components as the given ones, each from a node to a smaller one."""
    held, n = [], 0

    def contracted() -> pa.RecordBatch:
        a, b = (np.concatenate([x.column(k).to_numpy(zero_copy_only=False) for x in held]) for k in ("a", "b"))
        nodes, least = smallest_reachable(a, b)
        moved = nodes != least
        return pa.RecordBatch.from_arrays([pa.array(x[moved], held[0].schema.field("a").type) for x in (nodes, least)], names=["a", "b"])

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            n += batch.num_rows
        if n >= at_once:
            yield contracted()
            held, n = [], 0
    if held:
        yield contracted()


def connected_components(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """The smallest reachable node of every node: columns node and component.

    ``edges`` has comparable columns a and b of one type.  Each task first
    contracts the edges it holds, a bounded number.  Then, in turns,
    every node's larger neighbours and its smaller ones are pointed at the
    smallest of them, until each component is one star.  Nodes without an
    edge to another node are left out, and so are edges with a NULL.
    """
    kind = edges.schema["a"].dataType.simpleString()

    def contracted(pairs: DataFrame) -> DataFrame:
        pairs = cut_lineage(pairs.where("a != b"), "component_edges")
        # Edges that lie scattered over many tasks would hardly contract.
        tasks = max(1, -(-pairs.count() // edges_per_task))
        return cut_lineage(pairs.coalesce(tasks).mapInArrow(
            lambda batches: contract(batches, edges_per_task), f"a {kind}, b {kind}").distinct(), "components")

    def pointed(pairs: DataFrame, n_pairs: int, only_larger: bool) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("n")).withColumn("least", F.least("a", "least"))
        moved = join_keys(pairs, least, "a", n_pairs)
        out = (moved.where("b > a") if only_larger else moved).select(F.col("b").alias("a"), F.col("least").alias("b"))
        return out if only_larger else out.union(least.select("a", F.col("least").alias("b")))

    stars = contracted(edges.select("a", "b"))
    while True:
        # In a forest of stars each outer node has one edge, and no centre is an outer node.
        ends = stars.select(F.col("a").alias("node"), F.lit(1).alias("outer")).union(stars.select(F.col("b"), F.lit(0)))
        n_pairs, tangled = ends.groupBy("node").agg(F.sum("outer").alias("outer"), F.min("outer").alias("least")).agg(
            F.sum("outer"), F.count_if(F.expr("outer > 1 or (outer = 1 and least = 0)"))).first()
        if not tangled:
            break
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = pointed(both, 2 * n_pairs, True)
        stars = contracted(pointed(larger, n_pairs, False))
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
