"""Feature preparation: power transforms, indicators, scaling and seeded splits.

Fitting is separate from applying, so a transform can be fitted on training
rows only and applied to any rows.  Every fit is a handful of aggregations
whose results (levels, bounds, lambdas) are small; applying them is a single
projection.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import seeded_order_key
from .ranking import row_positions


# ------------------------------------------------------------ Yeo-Johnson
def yeo_johnson_expr(x: Column, lam: Column | float) -> Column:
    """The Yeo-Johnson transform of x with parameter lambda."""
    lam = F.lit(float(lam)) if not isinstance(lam, Column) else lam
    pos = F.when(F.abs(lam) < 1e-12, F.log1p(x)).otherwise((F.pow(x + 1, lam) - 1) / lam)
    neg = F.when(F.abs(lam - 2) < 1e-12, -F.log1p(-x)).otherwise(-(F.pow(1 - x, 2 - lam) - 1) / (2 - lam))
    return F.when(x >= 0, pos).otherwise(neg)


def yeo_johnson_values(x: np.ndarray, lambdas: np.ndarray) -> np.ndarray:
    """The transform of every value for every lambda: a row per lambda."""
    power = np.where(x >= 0, lambdas[:, None], 2 - lambdas[:, None])
    size = np.log1p(np.abs(x))
    flat = np.abs(power) < 1e-12
    return np.sign(x) * np.where(flat, size, np.expm1(power * size) / np.where(flat, 1.0, power))


def _yj_loglik(df: DataFrame, cols: Sequence[str], grids: Mapping[str, Sequence[float]]) -> dict[str, list]:
    """Log-likelihood of every candidate lambda of every column, in one pass.

    Each task transforms its values for all candidates in NumPy and returns
    their moments, a few numbers per column and candidate, which are merged.
    """
    lambdas = {c: np.array(grids[c], dtype=float) for c in cols}

    def merge(a: tuple, b: tuple) -> tuple:
        """Count, means, sums of squared deviations and sum of signed logs of two sets of rows together."""
        n, apart = a[0] + b[0], b[1] - a[1]
        return n, a[1] + apart * (b[0] / n), a[2] + b[2] + apart ** 2 * (a[0] * b[0] / n), a[3] + b[3]

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple] = {}
        with np.errstate(all="ignore"):
            for batch in batches:
                for c in cols:
                    x = batch.column(c).drop_null().to_numpy(zero_copy_only=False)
                    if len(x):
                        y = yeo_johnson_values(x, lambdas[c])
                        # Means are taken from the first value on, so equal values have no deviation at all.
                        mean = y[:, 0] + (y - y[:, :1]).mean(axis=1)
                        here = len(x), mean, ((y - mean[:, None]) ** 2).sum(axis=1), float((np.sign(x) * np.log1p(np.abs(x))).sum())
                        found[c] = merge(found[c], here) if c in found else here
        yield pa.RecordBatch.from_pylist([{"c": c, "n": n, "mean": mean.tolist(), "squares": squares.tolist(), "s": s}
                                          for c, (n, mean, squares, s) in found.items()], schema=schema)

    schema = pa.schema([("c", pa.string()), ("n", pa.int64()), ("mean", pa.list_(pa.float64())),
                        ("squares", pa.list_(pa.float64())), ("s", pa.float64())])
    parts = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).mapInArrow(
        moments, "c string, n bigint, mean array<double>, squares array<double>, s double").collect()
    total: dict[str, tuple] = {}
    with np.errstate(all="ignore"):
        for r in parts:
            here = r["n"], np.array(r["mean"]), np.array(r["squares"]), r["s"]
            total[r["c"]] = merge(total[r["c"]], here) if r["c"] in total else here
    out: dict[str, list] = {c: [] for c in cols}
    for c, (n, _, squares, s) in total.items():
        for lam, v in zip(lambdas[c].tolist(), (squares / n).tolist()):
            ll = -math.inf if v <= 0 or not math.isfinite(v) else -n / 2.0 * math.log(v) + (lam - 1.0) * s
            out[c].append((lam, ll))
    return out


def fit_yeo_johnson(df: DataFrame, cols: Sequence[str], low: float = -5.0, high: float = 7.0,
                    points: int = 49, rounds: int = 6) -> dict[str, float]:
    """Maximum-likelihood lambda per column by successively finer grids.

    Each round evaluates ``points`` candidates per column in one Spark pass
    and narrows the grid around the best; six rounds pin lambda to about
    1e-7 of the starting span.
    """
    grids = {c: [low + (high - low) * i / (points - 1) for i in range(points)] for c in cols}
    step = (high - low) / (points - 1)
    best: dict[str, float] = {}
    for _ in range(rounds):
        ll = _yj_loglik(df, cols, grids)
        for c in cols:
            cand = [t for t in ll[c] if math.isfinite(t[1])]
            best[c] = max(cand, key=lambda t: (t[1], -abs(t[0] - 1.0)))[0] if cand else 1.0
        step = 2 * step / (points - 1)
        grids = {c: [best[c] - step * (points - 1) / 2 + step * i for i in range(points)] for c in cols}
    return best


def apply_yeo_johnson(df: DataFrame, lambdas: Mapping[str, float], suffix: str = "_Trans",
                      stats: Mapping[str, tuple[float, float]] | None = None) -> tuple[DataFrame, dict]:
    """Add ``<col><suffix>``: the transformed value standardised to mean 0 and population sd 1.

    ``stats`` (mean, sd) of the transformed values may come from training
    rows; by default they are computed on ``df``.  A constant column gives 0.
    """
    trans = {c: yeo_johnson_expr(F.col(c).cast("double"), lam) for c, lam in lambdas.items()}
    if stats is None:
        r = df.agg(*[F.avg(e).alias(f"m_{c}") for c, e in trans.items()],
                   *[F.stddev_pop(e).alias(f"s_{c}") for c, e in trans.items()]).first()
        stats = {c: (r[f"m_{c}"], r[f"s_{c}"]) for c in trans}
    cols = {}
    for c, e in trans.items():
        m, s = stats[c]
        cols[f"{c}{suffix}"] = F.lit(0.0) if not s or s == 0 else (e - F.lit(m)) / F.lit(s)
    return df.withColumns(cols), dict(stats)


# --------------------------------------------------------------- levels
def sorted_levels(df: DataFrame, cols: Sequence[str], numeric: bool = True) -> dict[str, list]:
    """Distinct non-NULL values of each column, sorted (numerically by default).

    One unpivot, one distinct; the number of levels is what reaches the driver.
    """
    t = "double" if numeric else "string"
    long = df.select(*[F.col(c).cast(t).alias(c) for c in cols]).unpivot([], list(cols), "c", "v") \
             .filter(F.col("v").isNotNull()).distinct()
    out: dict[str, list] = {c: [] for c in cols}
    for r in long.collect():
        out[r["c"]].append(r["v"])
    return {c: sorted(v) for c, v in out.items()}


def as_categorical(df: DataFrame, cols: Sequence[str], numeric: bool = True, max_levels: int = 10_000) -> DataFrame:
    """Mark columns as categorical: their sorted levels are stored in the column metadata.

    The level lists reach the driver, so a column with more than
    ``max_levels`` distinct values fails instead of being marked.
    """
    levels = sorted_levels(df, cols, numeric)
    too_many = [c for c, lv in levels.items() if len(lv) > max_levels]
    if too_many:
        raise ValueError(f"too many levels to treat as categorical: {too_many}")
    return df.select(*[F.col(c).alias(c, metadata={"levels": [level_text(v) for v in levels[c]]}) if c in levels
                       else F.col(c) for c in df.columns])


def level_text(v) -> str:
    if isinstance(v, float) and v == math.floor(v):
        return str(int(v))
    return str(v)


def indicators(levels: Mapping[str, Sequence], drop_first: bool = True, type_name: str = "int") -> dict[str, Column]:
    """0/1 expression of every level, by ``<col>_<level>``; NULL gives 0.

    The keys keep the level's text as it is.  Give the columns other names where
    levels may hold dots or differ only in case, which column names can't.
    """
    return {f"{c}_{level_text(v)}": F.coalesce((F.col(c) == F.lit(v)).cast(type_name), F.lit(0).cast(type_name))
            for c, found in levels.items() for v in (found[1:] if drop_first else found)}


def one_hot(df: DataFrame, levels: Mapping[str, Sequence], drop_first: bool = True,
            type_name: str = "int") -> tuple[DataFrame, list[str]]:
    """Add ``<col>_<level>`` indicators in one projection, for levels whose text suits column names."""
    new = indicators(levels, drop_first, type_name)
    return df.withColumns(new), list(new)


# -------------------------------------------------------------- scaling
def fit_min_max(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    r = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols],
               *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols]).first()
    return {c: (r[f"lo_{c}"], r[f"hi_{c}"]) for c in cols}


def apply_min_max(df: DataFrame, bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """(x - min) / (max - min); a constant column scales to 0."""
    cols = {}
    for c, (lo, hi) in bounds.items():
        x = F.col(c).cast("double")
        cols[c] = F.lit(0.0) if lo is None or hi is None or hi == lo else (x - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(cols)


def min_max_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return apply_min_max(df, fit_min_max(df, cols))


# --------------------------------------------------------------- splits
def _quotas(counts: Mapping, total_test: int) -> dict:
    """Largest-remainder shares of the test size; a tie goes to the larger class."""
    n = sum(counts.values())
    exact = {k: total_test * v / n for k, v in counts.items()}
    q = {k: int(math.floor(e)) for k, e in exact.items()}
    rest = total_test - sum(q.values())
    order = sorted(counts, key=lambda k: (-(exact[k] - q[k]), -counts[k], str(k)))
    for k in order[:rest]:
        q[k] += 1
    return q


def random_split(df: DataFrame, id_col: str, test_size: float = 0.4, seed: int = 1,
                 labels: tuple[str, str] = ("train", "valid")) -> DataFrame:
    """Exactly ceil(n * test_size) rows in the second split, chosen by a seeded hash of the id."""
    n = df.count()
    n_test = int(math.ceil(n * test_size))
    key = seeded_order_key(seed, "split", F.col(id_col))
    lead = F.conv(F.substring(key, 1, 12), 16, 10).cast("double")
    r = row_positions(df.withColumn("_h", key), [], [F.col("_h"), F.col(id_col)], lead, out="_pos")
    return r.withColumn("split", F.when(F.col("_pos") <= n_test, labels[1]).otherwise(labels[0])).drop("_h", "_pos")


def stratified_split(df: DataFrame, id_col: str, label: str, test_size: float = 0.3, seed: int = 1,
                     labels: tuple[str, str] = ("train", "test")) -> DataFrame:
    """Seeded split keeping class shares: ceil(n * test_size) test rows shared by largest remainder."""
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    n = sum(counts.values())
    quotas = _quotas(counts, int(math.ceil(n * test_size)))
    key = seeded_order_key(seed, "split", F.col(id_col))
    lead = F.conv(F.substring(key, 1, 12), 16, 10).cast("double")
    r = row_positions(df.withColumn("_h", key), [label], [F.col("_h"), F.col(id_col)], lead, out="_pos")
    quota = F.create_map(*[x for k, v in quotas.items() if k is not None for x in (F.lit(k), F.lit(v))])
    limit = F.coalesce(F.element_at(quota, F.col(label)), F.lit(0)) if quotas else F.lit(0)
    return r.withColumn("split", F.when(F.col("_pos") <= limit, labels[1]).otherwise(labels[0])).drop("_h", "_pos")


def stratified_folds(df: DataFrame, id_col: str, label: str, folds: int = 10, seed: int = 1) -> DataFrame:
    """Fold number 0..folds-1 dealt round-robin within each class in seeded order."""
    key = seeded_order_key(seed, "fold", F.col(id_col))
    lead = F.conv(F.substring(key, 1, 12), 16, 10).cast("double")
    r = row_positions(df.withColumn("_h", key), [label], [F.col("_h"), F.col(id_col)], lead, out="_pos")
    return r.withColumn("fold", F.pmod(F.col("_pos") - 1, F.lit(folds)).cast("int")).drop("_h", "_pos")
