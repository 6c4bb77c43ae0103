"""Class rebalancing: SMOTE, SMOTE-NC, random undersampling and their combination.

Synthetic rows interpolate between a minority row and one of its k nearest
minority rows (found by the exact neighbour search).  Every random choice is
a seeded hash of the row id and a counter, so results do not depend on
partitioning or row order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import seeded_order_key, seeded_uniform
from ..workspace import cut_lineage
from .neighbours import nearest
from .ranking import row_positions


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[label]: int(r["count"]) for r in df.groupBy(label).count().collect()}


def _minority_majority(counts: dict):
    ordered = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))
    return ordered[0][0], ordered[-1][0]


def smote(df: DataFrame, features: Sequence[str], label: str, id_col: str, k: int = 5, seed: int = 1,
          categorical: Sequence[str] = (), ratio: float = 1.0, penalty: float | None = None) -> DataFrame:
    """Original rows plus synthetic minority rows until the minority reaches ``ratio`` times the majority.

    Output columns: ``id_col`` (NULL for synthetic rows), ``synthetic``,
    ``label`` and the feature columns as doubles (categorical ones as
    integers).  Each minority row gets an equal share of the synthetic rows
    (the remainder goes to the first rows in seeded order); each synthetic row
    picks one of the row's k nearest minority neighbours and one gap u in
    [0, 1] shared by all numeric features.  With ``categorical`` columns the
    distance adds ``penalty**2`` per mismatch (default: the median of the
    minority's numeric standard deviations) and each categorical value is the
    most frequent among the k neighbours, the smallest on a tie.
    """
    feats = [c for c in features if c not in categorical]
    cats = list(categorical)
    counts = class_counts(df, label)
    base_cols = [F.col(id_col), F.lit(False).alias("synthetic"), F.col(label)] + \
                [F.col(c).cast("double").alias(c) for c in feats] + [F.col(c).cast("int").alias(c) for c in cats]
    originals = df.select(*base_cols)
    if len(counts) < 2:
        return originals
    minority, majority = _minority_majority(counts)
    n_min, n_maj = counts[minority], counts[majority]
    n_syn = int(math.ceil(ratio * n_maj)) - n_min
    if n_syn <= 0 or n_min < 2:
        return originals
    minor = df.filter(F.col(label) == minority).select(id_col, *feats, *cats).cache()
    if cats and penalty is None:
        stds = minor.agg(*[F.stddev_pop(c).alias(c) for c in feats]).first()
        vals = sorted(float(stds[c] or 0.0) for c in feats)
        penalty = (vals[len(vals) // 2] if len(vals) % 2 else (vals[len(vals) // 2 - 1] + vals[len(vals) // 2]) / 2) \
            if vals else 0.0
    kk = min(k, n_min - 1)
    # The pairs and every categorical column read the neighbours, so the search is run once and kept.
    nb = cut_lineage(nearest(minor, minor, id_col, id_col, feats, kk, metric="mixed" if cats else "euclidean",
                             exclude_self=True, categorical=cats, penalty=penalty or 0.0), "smote_neighbours")
    # Share of synthetic rows per minority row.
    key = seeded_order_key(seed, "smote-share", F.col(id_col))
    lead = F.conv(F.substring(key, 1, 12), 16, 10).cast("double")
    ranked = row_positions(minor.select(id_col).withColumn("_h", key), [], [F.col("_h"), F.col(id_col)], lead,
                           out="_pos")
    q, rem = divmod(n_syn, n_min)
    shares = ranked.select(id_col, (F.lit(q) + (F.col("_pos") <= rem).cast("int")).alias("_n")) \
                   .filter(F.col("_n") > 0)
    draws = shares.select(id_col, F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_j"))
    draws = draws.withColumn("neighbour_rank",
                             (F.floor(seeded_uniform(seed, "smote-neighbour", F.col(id_col), F.col("_j")) * kk) + 1)
                             .cast("int")) \
                 .withColumn("_u", seeded_uniform(seed, "smote-gap", F.col(id_col), F.col("_j")))
    pairs = draws.join(nb.select(id_col, "neighbour_rank", "neighbour_id"), [id_col, "neighbour_rank"])
    x = minor.select(id_col, *[F.col(c).cast("double").alias(f"x_{c}") for c in feats])
    y = minor.select(F.col(id_col).alias("neighbour_id"), *[F.col(c).cast("double").alias(f"y_{c}") for c in feats])
    j = pairs.join(x, id_col).join(y, "neighbour_id")
    synth_cols = [F.lit(None).cast(df.schema[id_col].dataType).alias(id_col), F.lit(True).alias("synthetic"),
                  F.lit(minority).cast(df.schema[label].dataType).alias(label)]
    synth_cols += [(F.col(f"x_{c}") + F.col("_u") * (F.col(f"y_{c}") - F.col(f"x_{c}"))).alias(c) for c in feats]
    synth = j.select(id_col, *synth_cols[1:], *[F.col(f"x_{c}") for c in []])
    if cats:
        nb_cats = nb.select(id_col, "neighbour_id").join(
            minor.select(F.col(id_col).alias("neighbour_id"), *cats), "neighbour_id")
        # A struct is never NULL, so a missing category counts as a value too.
        mode = nb_cats.groupBy(id_col).agg(*[F.mode(F.struct(c), deterministic=True)[c].alias(c) for c in cats])
        synth = synth.join(mode, id_col)
    synth = synth.select(synth_cols[0], "synthetic", label, *feats, *[F.col(c).cast("int").alias(c) for c in cats])
    return originals.unionByName(synth)


def undersample(df: DataFrame, label: str, id_col: str, seed: int = 1, target: int | None = None) -> DataFrame:
    """Keep every row of the smallest class and a seeded choice of as many rows of each larger class."""
    counts = class_counts(df, label)
    keep = target if target is not None else min(counts.values())
    key = seeded_order_key(seed, "undersample", F.col(id_col))
    lead = F.conv(F.substring(key, 1, 12), 16, 10).cast("double")
    r = row_positions(df.withColumn("_h", key), [label], [F.col("_h"), F.col(id_col)], lead, out="_pos")
    return r.filter(F.col("_pos") <= keep).drop("_h", "_pos")


def undersample_rows(df: DataFrame, label: str, seed: int = 1, target: int | None = None) -> DataFrame:
    """Undersampling for rows that may lack an id (synthetic rows): hash all values."""
    cols = [c for c in df.columns]
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]))
    counts = class_counts(df, label)
    keep = target if target is not None else min(counts.values())
    lead = F.conv(F.substring(h, 1, 12), 16, 10).cast("double")
    r = row_positions(df.withColumn("_h", h), [label], [F.col("_h")], lead, out="_pos")
    return r.filter(F.col("_pos") <= keep).drop("_h", "_pos")
