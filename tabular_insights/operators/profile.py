"""Profiling and descriptive statistics over many columns at once.

Each profile unpivots the columns it covers into a long (column_name, value)
table, so one aggregation covers every column and the number of Spark jobs
does not grow with the column count.  Quantiles are exact and come from the
distributed rank helpers, never from a window over a whole column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ranking import exact_quantiles, value_offsets, values_at_ranks

_FLOAT_TYPES = ("double", "float")


def long_values(df: DataFrame, cols: Sequence[str], group_label: str | None = None,
                group_prefix: str = "", value_type: str = "double", all_name: str = "all") -> DataFrame:
    """(grp, column_name, value) rows; with ``group_label`` every row appears in 'all' and in its class group."""
    sel = df.select(*([group_label] if group_label else []), *[F.col(c).cast(value_type).alias(c) for c in cols])
    ids = [group_label] if group_label else []
    long = sel.unpivot(ids, list(cols), "column_name", "value")
    if group_label:
        grp = F.explode(F.array(F.lit(all_name),
                                F.when(F.col(group_label).isNotNull(),
                                       F.concat(F.lit(group_prefix), F.col(group_label).cast("string")))))
        long = long.select(grp.alias("grp"), "column_name", "value").filter(F.col("grp").isNotNull())
    else:
        long = long.select(F.lit(all_name).alias("grp"), "column_name", "value")
    return long


# ------------------------------------------------------------- table shape
def table_info(df: DataFrame) -> DataFrame:
    """Per column: type, non-NULL count, and the table's row and column counts."""
    spark = df.sparkSession
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    rows = [(f.name, f.dataType.simpleString(), int(counts[f.name]), int(counts["__rows"]), len(df.columns))
            for f in df.schema.fields]
    return spark.createDataFrame(
        rows, "column_name string, data_type string, non_null_count bigint, row_count bigint, column_count int")


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing count (NULL, or NaN in floating columns) and ratio per column."""
    spark = df.sparkSession
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        miss = c.isNull() | F.isnan(c) if f.dataType.typeName() in _FLOAT_TYPES else c.isNull()
        exprs.append(F.count_if(miss).alias(f.name))
    r = df.agg(F.count(F.lit(1)).alias("__rows"), *exprs).first()
    n = int(r["__rows"])
    rows = [(c, int(r[c]), (int(r[c]) / n) if n else None) for c in df.columns]
    return spark.createDataFrame(rows, "column_name string, missing_count bigint, missing_ratio double")


def duplicate_check(df: DataFrame, scopes: dict[str, Sequence[str]]) -> DataFrame:
    """Repeated rows per scope: row count minus distinct rows (NULL equals NULL)."""
    spark = df.sparkSession
    rows = []
    for scope, cols in scopes.items():
        r = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c")).agg(F.sum(F.col("_c") - 1).alias("d")).first()
        d = int(r["d"] or 0)
        rows.append((scope, d, d > 0))
    return spark.createDataFrame(rows, "scope string, duplicate_rows bigint, has_duplicates boolean")


def cardinality_profile(df: DataFrame, approximate: bool = False) -> DataFrame:
    """Distinct non-NULL values per column, flagging constant columns.

    Values are compared as text, after one unpivot, so one distinct and one
    aggregation cover all columns.  ``approximate`` uses a HyperLogLog sketch.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]) \
             .unpivot([], df.columns, "column_name", "value").filter(F.col("value").isNotNull())
    if approximate:
        counts = long.groupBy("column_name").agg(F.approx_count_distinct("value").alias("distinct_count"))
    else:
        counts = long.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    out = names.join(counts, "column_name", "left").withColumn(
        "distinct_count", F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint"))
    return out.withColumn("is_constant", F.col("distinct_count") <= 1)


def column_ranges(df: DataFrame) -> DataFrame:
    """Rows, missing values, distinct values, smallest and largest value of every column.

    Numbers compare as numbers, to ten decimal places, and appear in plain
    decimal; everything else compares as text by code point.  Equal cells are
    counted together before they are shuffled, so one aggregation covers all
    columns.  An empty table gives a row per column too.
    """
    numbers = [f"`{f.name}`" for f in df.schema if isinstance(f.dataType, T.NumericType)]
    others = [f"`{f.name}`" for f in df.schema if not isinstance(f.dataType, T.NumericType)]
    exact = "decimal(38,10)"
    parts = []
    if numbers:
        long = df.select(*[F.col(c).cast(exact).alias(c[1:-1]) for c in numbers]).unpivot([], numbers, "column_name", "number")
        parts.append(long.withColumn("text", F.regexp_replace(F.col("number").cast("string"), r"\.?0+$", "")))
    if others:
        text = df.select(*[c if df.schema[c[1:-1]].dataType == T.StringType() else F.col(c).cast("string").alias(c[1:-1]) for c in others])
        parts.append(text.unpivot([], others, "column_name", "text").withColumn("number", F.lit(None).cast(exact)))
    cells = reduce(DataFrame.unionByName, parts).select("column_name", F.struct("number", "text").alias("cell"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    values = cells.groupBy("column_name", "cell").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("cell.text").isNotNull()
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(~known, F.col("n"))).alias("missing_count"), F.count_if(known).alias("distinct_count"),
        F.min(F.when(known, F.col("cell")))["text"].alias("min_value"), F.max(F.when(known, F.col("cell")))["text"].alias("max_value"))
    return names.join(found, "column_name", "left").na.fill(0, ["row_count", "missing_count", "distinct_count"])


# -------------------------------------------------------------- summaries
def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each column."""
    long = long_values(df, cols).drop("grp").filter(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(long, ["column_name"], "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).drop("n")
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(moments, "column_name", "left").join(q, "column_name", "left")
    return out.select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                      "mean", "std", "min", "p25", "p50", "p75", "max")


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, number of levels, most frequent level (smallest on a tie) and its frequency."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]) \
             .unpivot([], list(cols), "column_name", "value").filter(F.col("value").isNotNull())
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("f"))
    top = F.min_by(F.col("value"), F.struct((-F.col("f")).alias("nf"), F.col("value").alias("v")))
    out = freq.groupBy("column_name").agg(
        F.sum("f").cast("bigint").alias("count"), F.count(F.lit(1)).cast("bigint").alias("levels"),
        top.alias("_top"), F.max("f").cast("bigint").alias("freq"))
    text = F.when(F.col("_top") == F.floor(F.col("_top")), F.col("_top").cast("bigint").cast("string")) \
        .otherwise(F.col("_top").cast("string"))
    return out.select("column_name", "count", "levels", text.alias("top"), "freq")


def _bins(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    width = (hi - lo) / F.lit(float(bins))
    near = F.floor((value - lo) / width)
    # The quotient can round past an edge, so the bin is held against its own edges.
    raw = F.when(value < lo + near * width, near - 1).when(value >= lo + (near + 1) * width, near + 1).otherwise(near)
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")


def histogram(long: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins per (grp, column_name) over its own range; the last bin takes the max.

    ``long`` holds grp, column_name and value.  Empty bins appear with 0.
    """
    v = long.filter(F.col("value").isNotNull())
    ranges = v.groupBy("grp", "column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    # One row per column and group: broadcast to every value row.
    b = v.join(F.broadcast(ranges), ["grp", "column_name"]).withColumn(
        "bin", _bins(F.col("value"), F.col("lo"), F.col("hi"), bins))
    counts = b.groupBy("grp", "column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    out = grid.join(counts, ["grp", "column_name", "bin"], "left")
    return out.select("column_name", "grp", "bin", (F.col("lo") + F.col("bin") * width).alias("lower"),
                      (F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def box_stats(long: DataFrame, coef: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the last values inside the fences, and the outlier count."""
    v = long.filter(F.col("value").isNotNull())
    q = exact_quantiles(v, ["grp", "column_name"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1")) \
         .withColumn("_lf", F.col("q1") - coef * F.col("_iqr")).withColumn("_uf", F.col("q3") + coef * F.col("_iqr"))
    j = v.join(F.broadcast(q.select("grp", "column_name", "_lf", "_uf")), ["grp", "column_name"])
    w = j.groupBy("grp", "column_name").agg(
        F.min(F.when(F.col("value") >= F.col("_lf"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("_uf"), F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < F.col("_lf")) | (F.col("value") > F.col("_uf"))).alias("outliers"))
    return q.join(w, ["grp", "column_name"]).select(
        "column_name", "grp", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.col("outliers").cast("bigint"))


def tukey_hinges(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Lower and upper hinges from order statistics at depth floor((n + 3) / 2) / 2."""
    by = list(by)
    offs = value_offsets(df, by, col)
    ns = offs.select(*by, "n").distinct()
    d = F.floor((F.col("n") + 3) / 2) / 2
    targets = ns.select(*by, F.lit("l1").alias("name"), (F.floor(d) - 1).cast("bigint").alias("k")) \
        .unionByName(ns.select(*by, F.lit("l2").alias("name"), (F.ceil(d) - 1).cast("bigint").alias("k"))) \
        .unionByName(ns.select(*by, F.lit("u1").alias("name"), (F.floor(F.col("n") + 1 - d) - 1).cast("bigint").alias("k"))) \
        .unionByName(ns.select(*by, F.lit("u2").alias("name"), (F.ceil(F.col("n") + 1 - d) - 1).cast("bigint").alias("k")))
    picked = values_at_ranks(offs, by, col, targets)
    wide = picked.groupBy(*by).pivot("name", ["l1", "l2", "u1", "u2"]).agg(F.first("value"))
    return wide.select(*by, ((F.col("l1") + F.col("l2")) / 2).cast("double").alias("lower_hinge"),
                       ((F.col("u1") + F.col("u2")) / 2).cast("double").alias("upper_hinge"))


def tukey_outliers(df: DataFrame, col: str, by: Sequence[str], coef: float = 1.5) -> DataFrame:
    """Rows beyond ``coef`` hinge spreads from the Tukey hinges, with the hinges attached."""
    by = list(by)
    h = tukey_hinges(df, col, by)
    spread = F.col("upper_hinge") - F.col("lower_hinge")
    j = df.join(F.broadcast(h), by)
    return j.filter((F.col(col) < F.col("lower_hinge") - coef * spread) |
                    (F.col(col) > F.col("upper_hinge") + coef * spread))


def skewness_profile(long: DataFrame) -> DataFrame:
    """Bias-adjusted sample skewness per (grp, column_name); NULL below 3 values or with no spread."""
    v = long.filter(F.col("value").isNotNull())
    g = v.groupBy("grp", "column_name").agg(F.count(F.lit(1)).alias("n"), F.var_pop("value").alias("_m2"),
                                            F.skewness("value").alias("_g1"))
    n = F.col("n")
    adj = F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2)
    return g.select("column_name", "grp", n.cast("bigint").alias("n"),
                    F.when((n >= 3) & (F.col("_m2") > 0), adj).alias("skewness"))


# ------------------------------------------------------------ correlation
def _safe_corr(x: str, y: str) -> Column:
    """Pearson correlation from population moments; NULL (never an error) without spread."""
    den = F.sqrt(F.var_pop(x) * F.var_pop(y))
    return F.try_divide(F.covar_pop(x, y), F.when(den > 0, den))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair on pairwise-complete rows.

    Each row becomes one entry per unordered column pair (built by a
    higher-order function over a pair index, so the generated code stays
    small) and the moments are aggregated per pair, combining map-side.  The
    work spreads over all tasks and the plan does not grow with the pair
    count.  The output mirrors each pair.  A constant column gives NULL.
    """
    cols = list(cols)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    index = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in pairs])
    values = F.array(*[F.col(c).cast("double") for c in cols])
    names = F.array(*[F.lit(c) for c in cols])
    rows = df.select(values.alias("_v"))
    entries = F.transform(index, lambda p: F.struct(
        F.element_at(names, p["i"] + 1).alias("col_a"), F.element_at(names, p["j"] + 1).alias("col_b"),
        F.element_at(F.col("_v"), p["i"] + 1).alias("x"), F.element_at(F.col("_v"), p["j"] + 1).alias("y")))
    ex = rows.select(F.explode(entries).alias("p")).select("p.*") \
             .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    g = ex.groupBy("col_a", "col_b").agg(F.count(F.lit(1)).alias("n"), _safe_corr("x", "y").alias("_c"))
    g = g.select("col_a", "col_b", F.col("n").cast("bigint"),
                 F.when(F.col("n") >= 2, F.col("_c")).alias("corr"))
    all_names = [F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b")) for i, j in pairs]
    all_pairs = df.sparkSession.range(1).select(F.explode(F.array(*all_names)).alias("p")).select("p.*")
    full = all_pairs.join(g, ["col_a", "col_b"], "left") \
                    .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    mirrored = full.filter(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "n", "corr")
    return full.unionByName(mirrored)


def correlation_with_target(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Correlation of each column with the target, ranked ascending (NULLs last, ties by name)."""
    spark = df.sparkSession
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols]
    ex = df.select(F.col(target).cast("double").alias("_t"), F.explode(F.array(*pairs)).alias("p")) \
           .select("_t", "p.*").filter(F.col("x").isNotNull() & F.col("_t").isNotNull())
    got = {r["column_name"]: r["corr"] for r in ex.groupBy("column_name").agg(
        F.when(F.count(F.lit(1)) >= 2, _safe_corr("x", "_t")).alias("corr")).collect()}
    vals = []
    for c in cols:
        v = got.get(c)
        vals.append((c, None if v is None or math.isnan(v) else float(v)))
    ordered = sorted(vals, key=lambda t: (t[1] is None, t[1] if t[1] is not None else 0.0, t[0]))
    rows = [(c, v, i + 1) for i, (c, v) in enumerate(ordered)]
    return spark.createDataFrame(rows, "column_name string, corr double, rank int")


def collinear_pairs(matrix: DataFrame, target_corr: DataFrame, threshold: float = 0.7,
                    drop: str = "stronger") -> DataFrame:
    """Unordered pairs with |corr| above the threshold and which column to drop.

    ``drop='stronger'`` drops the column more correlated with the target;
    'weaker' the other one.  A tie or a NULL target correlation drops col_b.
    """
    pairs = matrix.filter((F.col("col_a") < F.col("col_b")) & (F.abs("corr") > threshold))
    t = target_corr.select("column_name", "corr")
    j = pairs.join(t.withColumnsRenamed({"column_name": "col_a", "corr": "target_corr_a"}), "col_a", "left") \
             .join(t.withColumnsRenamed({"column_name": "col_b", "corr": "target_corr_b"}), "col_b", "left")
    ta, tb = F.abs("target_corr_a"), F.abs("target_corr_b")
    pick_a = (ta > tb) if drop == "stronger" else (ta < tb)
    drop_col = F.when(F.col("target_corr_a").isNull() | F.col("target_corr_b").isNull(), F.col("col_b")) \
        .when(pick_a, F.col("col_a")).otherwise(F.col("col_b"))
    return j.select("col_a", "col_b", "corr", "target_corr_a", "target_corr_b", drop_col.alias("drop_column"))


# ----------------------------------------------------------------- density
def kernel_density(long: DataFrame, group_cols: Sequence[str], params: DataFrame, points: int) -> DataFrame:
    """Gaussian kernel density on a grid.

    ``params`` has the group columns and n, h, lo, hi (the grid runs from lo
    to hi inclusive).  Values are collapsed to (value, count) first; each
    distinct value adds its kernel to every grid point and the sums combine
    map-side by (group, k), so no task holds a whole group.
    """
    g = list(group_cols)
    vals = long.filter(F.col("value").isNotNull()).groupBy(*g, "value").agg(F.count(F.lit(1)).alias("_c"))
    # One row of parameters per group.
    j = vals.join(F.broadcast(params), g)
    step = F.when(F.lit(points) > 1, (F.col("hi") - F.col("lo")) / F.lit(points - 1)).otherwise(F.lit(0.0))
    grid = j.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))) \
            .withColumn("x", F.col("lo") + F.col("k") * step)
    u = (F.col("x") - F.col("value")) / F.col("h")
    contrib = F.col("_c") * F.exp(-u * u / 2) / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return grid.groupBy(*g, "k").agg(F.first("x").alias("x"), F.sum(contrib).alias("density"))


def pair_grid(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """2-D equal-width bin counts for every unordered pair of columns (empty cells omitted)."""
    cols = sorted(cols)
    rng = df.agg(*[F.min(c).cast("double").alias(f"lo_{c}") for c in cols],
                 *[F.max(c).cast("double").alias(f"hi_{c}") for c in cols]).first()
    binned = df.select(*[
        F.when(F.col(c).isNotNull(), _bins(F.col(c).cast("double"), F.lit(rng[f"lo_{c}"]),
                                           F.lit(rng[f"hi_{c}"]), bins)).alias(c) for c in cols])
    pairs = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).alias("bin_a"),
                      F.col(b).alias("bin_b"))
             for i, a in enumerate(cols) for b in cols[i + 1:]]
    ex = binned.select(F.explode(F.array(*pairs)).alias("p")).select("p.*") \
               .filter(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
    return ex.groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("count"))


__all__ = [
    "box_stats", "cardinality_profile", "collinear_pairs", "correlation_matrix",
    "correlation_with_target", "describe_categorical", "describe_numeric", "duplicate_check", "histogram",
    "kernel_density", "long_values", "missing_profile", "pair_grid", "skewness_profile", "table_info",
    "tukey_hinges", "tukey_outliers",
]
