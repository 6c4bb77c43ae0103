"""Exact k-nearest-neighbour search between two DataFrames.

Queries are taken in bounded chunks and broadcast; the reference rows stay
distributed.  Each task compares a chunk with its reference rows in NumPy, a
small tile at a time, and keeps only the best ``k`` so far per query, so no
pair table is ever materialised.  The candidates (at most ``k`` per query and
task) are merged by (distance, id) in Spark.

Distances:

* ``euclidean`` over numeric columns;
* ``nan_euclidean``: sqrt(d / m * sum of squared differences) over the m
  columns both rows have, with d the column count (rows sharing no column
  are never neighbours);
* ``mixed``: squared Euclidean over numeric columns plus ``penalty**2`` per
  categorical mismatch, as used by SMOTE-NC.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import cut_lineage
from .ranking import row_positions

QUERY_CHUNK = 1 << 15
TILE_QUERIES = 2048
TILE_REFS = 512


def _distances(q: np.ndarray, r: np.ndarray, metric: str, qc: np.ndarray | None, rc: np.ndarray | None,
               penalty: float) -> np.ndarray:
    if metric == "nan_euclidean":
        qm, rm = ~np.isnan(q), ~np.isnan(r)
        q0, r0 = np.where(qm, q, 0.0), np.where(rm, r, 0.0)
        shared = qm.astype(float) @ rm.T.astype(float)
        sq = (q0 ** 2) @ rm.T.astype(float) + qm.astype(float) @ (r0 ** 2).T - 2.0 * q0 @ r0.T
        sq = np.maximum(sq, 0.0)
        d = q.shape[1]
        with np.errstate(divide="ignore", invalid="ignore"):
            dist = np.sqrt(d / shared * sq)
        dist[shared == 0] = np.inf
        return dist
    sq = (q ** 2).sum(1)[:, None] + (r ** 2).sum(1)[None, :] - 2.0 * q @ r.T
    sq = np.maximum(sq, 0.0)
    if metric == "mixed" and qc is not None and qc.shape[1] > 0:
        mismatch = sum((a[:, None] != b[None, :]).astype(np.int16) for a, b in zip(qc.T, rc.T))
        sq = sq + mismatch * penalty ** 2
    return np.sqrt(sq)


class _Best:
    """The ``k`` nearest reference rows so far of each of ``n`` query rows, ties to the smaller id."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.distance, self.rid, self.value = np.full((n, k), np.inf), np.zeros((n, k), np.int64), np.zeros((n, k))

    def add(self, queries: np.ndarray, dist: np.ndarray, rids: np.ndarray, values: np.ndarray) -> None:
        """Take in the distances of some query rows to a few reference rows; infinite ones don't count."""
        limit = self.distance[queries, -1]
        unfilled = np.isinf(limit)
        if unfilled.any() and dist.shape[1] > self.k:
            limit[unfilled] = np.partition(dist[unfilled], self.k - 1, axis=1)[:, self.k - 1]
        at, ref = np.nonzero((dist <= limit[:, None]) & (dist < np.inf))
        if not len(at):
            return
        changed = np.unique(at)
        rows = queries[changed]
        query = np.concatenate([np.repeat(changed, self.k), at])
        found = [np.concatenate([old[rows].ravel(), new])
                 for old, new in ((self.distance, dist[at, ref]), (self.rid, rids[ref]), (self.value, values[ref]))]
        order = np.lexsort((found[1], found[0], query))
        starts = np.searchsorted(query[order], changed)
        kept = order[starts[:, None] + np.arange(self.k)]
        self.distance[rows], self.rid[rows], self.value[rows] = (x[kept] for x in found)

    def table(self, qids: np.ndarray) -> pd.DataFrame:
        at, place = np.nonzero(self.distance < np.inf)
        return pd.DataFrame({"_qid": qids[at], "_rid": self.rid[at, place], "distance": self.distance[at, place],
                             "value": self.value[at, place]})


def nearest(queries: DataFrame, refs: DataFrame, qid: str, rid: str, features: Sequence[str], k: int,
            metric: str = "euclidean", exclude_self: bool = False, categorical: Sequence[str] = (),
            penalty: float = 0.0, donor_columns: Sequence[str] | None = None,
            query_chunk: int = QUERY_CHUNK) -> DataFrame:
    """The ``k`` nearest reference rows of every query row, ties to the smaller reference id.

    Returns (qid, rid, distance, neighbour_rank).  With ``donor_columns`` the
    search runs separately for every query column that is NULL, among the
    reference rows that have it, and the result also holds ``column`` and the
    donor's ``value`` (the imputation search).  Query and reference ids are
    compared as numbers, so ``exclude_self`` skips a row matching itself.
    """
    spark = queries.sparkSession
    feats = list(features)
    cats = list(categorical)
    donors = list(donor_columns) if donor_columns else None
    q_all = queries.select(F.col(qid).cast("long").alias("_qid"),
                           *[F.col(c).cast("double").alias(c) for c in feats],
                           *[F.col(c).cast("long").alias(c) for c in cats])
    n_q = q_all.count()
    if n_q > query_chunk:
        q_all = cut_lineage(row_positions(q_all, [], [F.col("_qid")], F.col("_qid").cast("double"), out="_qpos"), "neighbour_queries")
    ref = refs.select(F.col(rid).cast("long").alias("_rid"), *[F.col(c).cast("double").alias(c) for c in feats],
                      *[F.col(c).cast("long").alias(c) for c in cats])
    if n_q > TILE_QUERIES:
        # A small table may lie in a single partition, but the search is long.
        ref = ref.repartition(spark.sparkContext.defaultParallelism)
    schema = "_qid long, _rid long, distance double" + (", column string, value double" if donors else "")
    results = []
    for start in range(0, n_q, query_chunk):
        chunk = q_all.filter((F.col("_qpos") > start) & (F.col("_qpos") <= start + query_chunk)) if n_q > query_chunk else q_all
        # A bounded chunk of query rows travels to every task.
        pdf = chunk.toPandas()
        qv = pdf[feats].to_numpy(dtype=float)
        qc = pdf[cats].to_numpy(dtype=float) if cats else None
        qids = pdf["_qid"].to_numpy()
        bq = spark.sparkContext.broadcast((qv, qc, qids))

        def block_search(batches, bq=bq):
            qv_, qc_, qids_ = bq.value
            # For a donor column only the query rows without a value search.
            seekers = {c: np.isnan(qv_[:, feats.index(c)]) for c in donors} if donors else {None: np.ones(len(qids_), bool)}
            place = {c: np.cumsum(seeks) - 1 for c, seeks in seekers.items()}
            best = {c: _Best(int(seeks.sum()), k) for c, seeks in seekers.items() if seeks.any()}
            for part in (b.iloc[s:s + TILE_REFS] for b in batches for s in range(0, len(b), TILE_REFS)):
                rv = part[feats].to_numpy(dtype=float)
                rc = part[cats].to_numpy(dtype=float) if cats else None
                rids = part["_rid"].to_numpy()
                for first in range(0, len(qids_), TILE_QUERIES):
                    tile = slice(first, first + TILE_QUERIES)
                    dist = _distances(qv_[tile], rv, metric, qc_[tile] if cats else None, rc, penalty)
                    if exclude_self:
                        dist[qids_[tile, None] == rids[None, :]] = np.inf
                    for c, found in best.items():
                        seeks = seekers[c][tile]
                        if not seeks.any():
                            continue
                        if c is None:
                            found.add(place[c][tile], dist, rids, rids)
                        else:
                            values = rv[:, feats.index(c)]
                            has = ~np.isnan(values)
                            found.add(place[c][tile][seeks], dist[seeks][:, has], rids[has], values[has])
            for c, found in best.items():
                out = found.table(qids_[seekers[c]])
                yield out.drop(columns="value") if c is None else out.assign(column=c)

        results.append(ref.mapInPandas(block_search, schema))
    if not results:
        out = spark.createDataFrame([], schema)
    else:
        out = results[0]
        for r in results[1:]:
            out = out.unionByName(r)
    keys = ["_qid", "column"] if donors else ["_qid"]
    # At most k candidates per task for each query: small groups.
    w = Window.partitionBy(*keys).orderBy("distance", "_rid")
    out = out.withColumn("neighbour_rank", F.row_number().over(w)).filter(F.col("neighbour_rank") <= k)
    return out.withColumnsRenamed({"_qid": qid, "_rid": "neighbour_id"})


def knn_impute(df: DataFrame, cols: Sequence[str], id_col: str, k: int = 5) -> DataFrame:
    """Fill each NULL with the mean of that column over the k nearest rows that have it.

    Distance is ``nan_euclidean`` over ``cols``; only incomplete rows search.
    A NULL with no donor takes the column mean.
    """
    cols = list(cols)
    incomplete = df.filter(F.greatest(*[F.col(c).isNull().cast("int") for c in cols]) == 1)
    nb = nearest(incomplete, df, id_col, id_col, cols, k, metric="nan_euclidean", exclude_self=True,
                 donor_columns=cols)
    fills = nb.groupBy(id_col).pivot("column", cols).agg(F.avg("value"))
    fills = fills.select(id_col, *[F.col(c).alias(f"_fill_{c}") for c in cols])
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    out = df.join(fills, id_col, "left")
    return out.select(*[
        F.coalesce(F.col(c).cast("double"), F.col(f"_fill_{c}"), F.lit(means[c])).alias(c) if c in cols
        else F.col(c) for c in df.columns])
