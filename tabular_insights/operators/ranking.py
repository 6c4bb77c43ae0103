"""Distributed ranks, order statistics and running sums.

A window partitioned only by a column name or a binary label puts a whole
table in one task.  These helpers avoid that: rows are first collapsed to
(group, value, count), then cut into range buckets whose boundaries come from
a bounded-size quantile sketch; each bucket's total is summed, the small
table of bucket totals gives every bucket its offset, and the window runs
only inside a bucket.  Large tables are cut again inside each bucket, so a
bucket holds about as many rows whatever the table's size.  The result is an
exact rank for every value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import cut_lineage

ROWS_PER_BUCKET = 200_000
PARTS = 512


def _with_buckets(df: DataFrame, groups: Sequence[str], lead: Column, n_rows: int, rows_per_bucket: int,
                  tie: Column | None = None) -> DataFrame:
    """Add ``_bucket``, a number that rises with ``lead``, then ``tie``, in each group.

    Each level cuts every bucket at up to ``PARTS`` - 1 bounds.  Rows at a bound
    form a bucket of their own, which the next level cuts by ``tie``; so a value
    that fills much of the table doesn't end up in one task.
    """
    df = df.withColumn("_bucket", F.lit(0).cast("bigint"))
    wanted = n_rows // max(1, rows_per_bucket)
    if wanted <= 1:
        return df
    levels = 1
    while PARTS ** levels < wanted:
        levels += 1
    df = df.withColumns({"_key": lead.cast("double"), "_tied": F.lit(False)})
    for level in range(levels + (tie is not None)):
        df = _cut_buckets(df, [*groups, "_bucket"], min(PARTS, wanted), tie, level < 2)
    return df.drop("_key", "_tied")


def _cut_buckets(df: DataFrame, keys: list[str], parts: int, tie: Column | None, small: bool) -> DataFrame:
    """One level of ``_with_buckets``.

    The bounds are written down first: a sketch depends on the order in which
    its parts arrive, and every reader of the buckets must see the same ones.
    In the first two levels they are at most 2 * PARTS arrays of PARTS numbers a
    group and are broadcast.
    """
    probs = [i / parts for i in range(1, parts)]
    bounds = cut_lineage(df.groupBy(*keys).agg(F.percentile_approx("_key", probs, 10_000).alias("_bounds")), "rank_bounds")
    key = F.col("_key")
    below = F.size(F.filter("_bounds", lambda b: b < key))
    at = F.size(F.filter("_bounds", lambda b: b == key))
    df = df.join(F.broadcast(bounds) if small else bounds, keys).withColumns({
        "_bucket": F.col("_bucket") * (2 * PARTS) + F.when(key.isNull(), 0).otherwise(2 * below + at),
        "_at": F.coalesce(at > 0, F.lit(False))})
    if tie is not None:
        df = df.withColumn("_key", F.when(F.col("_at") & ~F.col("_tied"), tie.cast("double")).otherwise(key))
    return df.withColumn("_tied", F.col("_tied") | F.col("_at")).drop("_bounds", "_at")


def _grouped(df: DataFrame, groups: Sequence[str]) -> tuple[DataFrame, list[str], bool]:
    if groups:
        return df, list(groups), False
    return df.withColumn("_g", F.lit(0)), ["_g"], True


def value_offsets(df: DataFrame, groups: Sequence[str], value: str,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per group and distinct non-NULL value: ``cnt`` rows and ``before`` rows with a smaller value.

    Also returns ``n``, the group's count of non-NULL values.  Groups are
    required (pass a constant column for a whole table).
    """
    groups = list(groups)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("cnt"))
    b = _with_buckets(counts, groups, F.col(value), counts.count(), rows_per_bucket)
    totals = b.groupBy(*groups, "_bucket").agg(F.sum("cnt").alias("_bt"))
    wg = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and bucket.
    totals = totals.withColumn("_boff", F.coalesce(F.sum("_bt").over(wg), F.lit(0))) \
                   .withColumn("n", F.sum("_bt").over(Window.partitionBy(*groups)))
    wb = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    inner = b.withColumn("_inb", F.coalesce(F.sum("cnt").over(wb), F.lit(0)))
    return inner.join(totals.drop("_bt"), [*groups, "_bucket"]) \
                .select(*groups, value, "cnt", (F.col("_boff") + F.col("_inb")).alias("before"), "n")


def row_positions(df: DataFrame, groups: Sequence[str], order: Sequence[Column], lead: Column,
                  out: str = "position", rows_per_bucket: int = ROWS_PER_BUCKET,
                  sums: dict[str, Column] | None = None, tie: Column | None = None) -> DataFrame:
    """1-based row number within each group by ``order``; ``lead`` is the leading order key
    as an ascending number (negate it for a descending order).

    ``tie`` is the second order key in the same form; without it, rows with equal
    ``lead`` share a task, so give it where they can be many.  ``sums`` adds
    running totals (up to and including the row) of the given expressions in the
    same order.
    """
    sums = dict(sums or {})
    df, groups, added = _grouped(df, groups)
    df = df.withColumns({f"_m_{k}": v for k, v in sums.items()}) if sums else df
    b = _with_buckets(df, groups, lead, df.count(), rows_per_bucket, tie)
    totals = b.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_bt"),
                                               *[F.sum(f"_m_{k}").alias(f"_bt_{k}") for k in sums])
    wg = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_boff", F.coalesce(F.sum("_bt").over(wg), F.lit(0))) \
                   .withColumns({f"_boff_{k}": F.coalesce(F.sum(f"_bt_{k}").over(wg), F.lit(0)) for k in sums}) \
                   .drop("_bt", *[f"_bt_{k}" for k in sums])
    wb = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    wr = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = b.withColumn("_rn", F.row_number().over(wb)) \
             .withColumns({f"_in_{k}": F.sum(f"_m_{k}").over(wr) for k in sums})
    j = inner.join(totals, [*groups, "_bucket"])
    j = j.withColumn(out, F.col("_boff") + F.col("_rn")) \
         .withColumns({k: F.col(f"_boff_{k}") + F.col(f"_in_{k}") for k in sums})
    drop = ["_bucket", "_boff", "_rn", *[f"_{p}_{k}" for k in sums for p in ("m", "in", "boff")]]
    return j.drop(*drop, *(["_g"] if added else []))


def cumulative_by_value(df: DataFrame, groups: Sequence[str], value: str, measures: dict[str, Column],
                        descending: bool = False, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per group and distinct value: each measure's total at that value (``<m>``) and its
    running total over all values up to and including it (``cum_<m>``), in the given direction."""
    df, groups, added = _grouped(df, groups)
    per_value = df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(
        *[F.sum(v).alias(k) for k, v in measures.items()])
    lead = -F.col(value) if descending else F.col(value)
    order = [F.col(value).desc() if descending else F.col(value).asc()]
    out = row_positions(per_value, groups, order, lead.cast("double"), out="_pos", rows_per_bucket=rows_per_bucket,
                        sums={f"cum_{k}": F.col(k) for k in measures})
    return out.drop("_pos", *(["_g"] if added else []))


def values_at_ranks(offsets: DataFrame, groups: Sequence[str], value: str, targets: DataFrame) -> DataFrame:
    """Value at each requested 0-based rank.

    ``targets`` has the group columns, ``name`` and ``k``; it is small (a few
    ranks per group), so each group's targets travel as an array and each
    distinct value keeps only the ranks it covers.
    """
    groups = list(groups)
    t = targets.groupBy(*groups).agg(F.collect_list(F.struct("name", "k")).alias("_t"))
    j = offsets.join(F.broadcast(t), groups)
    hit = F.filter("_t", lambda s: (s["k"] >= F.col("before")) & (s["k"] < F.col("before") + F.col("cnt")))
    return j.select(*groups, F.explode(hit).alias("_s"), value) \
            .select(*groups, F.col("_s.name").alias("name"), F.col(value).alias("value"))


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Linearly interpolated quantiles at position (n - 1) * p of the sorted non-NULL values.

    Returns one row per group with ``n`` and one column per entry of ``probs``.
    """
    df, groups, added = _grouped(df, groups)
    offs = value_offsets(df, groups, value)
    ns = offs.select(*groups, "n").distinct()
    rows = []
    for name, p in probs.items():
        pos = (F.col("n") - 1) * F.lit(float(p))
        rows.append(ns.select(*groups, F.lit(f"{name}__lo").alias("name"), F.floor(pos).cast("bigint").alias("k")))
        rows.append(ns.select(*groups, F.lit(f"{name}__hi").alias("name"), F.ceil(pos).cast("bigint").alias("k")))
    targets = rows[0]
    for r in rows[1:]:
        targets = targets.unionByName(r)
    picked = values_at_ranks(offs, groups, value, targets)
    wide = picked.groupBy(*groups).pivot("name", [f"{n}__{s}" for n in probs for s in ("lo", "hi")]) \
                 .agg(F.first("value"))
    out = ns.join(wide, groups, "left")
    cols = []
    for name, p in probs.items():
        pos = (F.col("n") - 1) * F.lit(float(p))
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"{name}__lo").cast("double"), F.col(f"{name}__hi").cast("double")
        cols.append((lo + (hi - lo) * frac).alias(name))
    return out.select(*[g for g in groups if not added], "n", *cols)
