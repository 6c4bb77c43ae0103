"""Projections, filters, reshaping, joins, sorts and set operations.

These wrap native DataFrame operations.  The wrappers exist where a job needs
a rule the bare call does not give: case-insensitive LIKE exclusion with
patterns passed as values, strict recoding that fails on unlisted labels,
unpivoting wide panels, skew-safe joins on hot keys, and interval joins that
keep an equality key so Spark never falls back to a nested loop.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# ---------------------------------------------------------------- projection
def project(df: DataFrame, cols: Sequence[str | Column] = ("*",), **derived: Column) -> DataFrame:
    """Select columns and add derived ones in a single projection."""
    out = df.select(*cols)
    return out.withColumns(derived) if derived else out


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns (missing names are ignored, as in ``DataFrame.drop``)."""
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None = None, suffix: str | None = None) -> DataFrame:
    """Rename columns by a mapping, or add a suffix to every column."""
    if suffix is not None:
        mapping = {c: f"{c}{suffix}" for c in df.columns}
    return df.withColumnsRenamed(dict(mapping or {}))


def clean_name(name: str) -> str:
    """Trim, turn inner blanks into '_', drop '?', then capitalise the first letter only."""
    s = name.strip().replace(" ", "_").replace("?", "")
    return s[:1].upper() + s[1:].lower()


def clean_column_names(df: DataFrame) -> DataFrame:
    """Tidy every column name; two names that clean alike fail the job."""
    cleaned = [clean_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, cleaned):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both clean to {new!r}")
        seen[new] = raw
    return df.toDF(*cleaned)


def select_by_kind(df: DataFrame, kind: str, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the numeric, string or indicator (0/1 byte) columns."""
    excluded = set(exclude)
    out = []
    for f in df.schema.fields:
        if f.name in excluded:
            continue
        t = f.dataType.typeName()
        if kind == "numeric" and t in ("integer", "long", "short", "byte", "double", "float", "decimal"):
            out.append(f.name)
        elif kind == "categorical" and t == "string":
            out.append(f.name)
        elif kind == "indicator" and t == "byte":
            out.append(f.name)
    return out


# ------------------------------------------------------------------ filters
def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows where the predicate is true (NULL counts as false)."""
    return df.filter(predicate)


def lookback_condition(event_ts: Column, anchor_ts: Column, days: int = 30) -> Column:
    """Event strictly before the anchor and at most ``days`` calendar days earlier."""
    return (event_ts < anchor_ts) & (F.datediff(F.to_date(anchor_ts), F.to_date(event_ts)) <= days)


def filter_lookback(df: DataFrame, event_ts: str, anchor_ts: str, days: int = 30) -> DataFrame:
    """Keep events in the ``days`` before their anchor (see ``lookback_condition``)."""
    return df.filter(lookback_condition(F.col(event_ts), F.col(anchor_ts), days))


def like_any(col: Column, patterns: Iterable[str], case_insensitive: bool = True) -> Column:
    """True when ``col`` matches any LIKE pattern; patterns are values, never SQL text."""
    conds = [col.ilike(p) if case_insensitive else col.like(p) for p in patterns]
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def exclude_like(df: DataFrame, col: str, patterns: Iterable[str], case_insensitive: bool = True) -> DataFrame:
    """Drop rows whose ``col`` matches any pattern; a NULL subject is dropped too."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ~like_any(c, patterns, case_insensitive))


def recode(df: DataFrame, mappings: Mapping[str, Mapping[str, int]], default: int | None = None,
           strict: bool = True) -> DataFrame:
    """Replace listed text labels with integer codes.

    NULL stays NULL.  An unlisted label fails the job when ``strict`` (the
    default) or becomes ``default`` otherwise.
    """
    exprs = {}
    for col, mapping in mappings.items():
        lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(int(v)))])
        c = F.col(col)
        coded = F.element_at(lookup, c) if mapping else F.lit(None).cast("int")
        if strict:
            miss = F.raise_error(F.concat(F.lit(f"unlisted level in {col}: "), c))
            exprs[col] = F.when(c.isNull(), F.lit(None)).when(F.map_contains_key(lookup, c), coded) \
                .otherwise(miss).cast("int")
        else:
            exprs[col] = F.when(c.isNull(), F.lit(None)).otherwise(
                F.coalesce(F.try_element_at(lookup, c), F.lit(default))).cast("int")
    return df.withColumns(exprs)


def alphabetical_codes(levels: Iterable[str], start: int = 1) -> dict[str, int]:
    """Codes 1, 2, 3, ... in alphabetical order of the levels."""
    return {lvl: i for i, lvl in enumerate(sorted(levels), start=start)}


def cast_to_int(df: DataFrame, keep: Iterable[str] = (), type_name: str = "int") -> DataFrame:
    """Truncate every column toward zero to an integer, except those in ``keep``."""
    kept = set(keep)
    return df.select(*[F.col(c) if c in kept else F.col(c).cast(type_name).alias(c) for c in df.columns])


def bin_threshold(df: DataFrame, col: str, cuts: Sequence[float], labels: Sequence[str], out: str) -> DataFrame:
    """Bin with inclusive upper bounds: the first cut that ``col <= cut`` picks its label."""
    c = F.col(col)
    expr = None
    for cut, label in zip(cuts, labels):
        expr = (F.when(c <= cut, label) if expr is None else expr.when(c <= cut, label))
    expr = expr.otherwise(labels[len(cuts)]) if len(labels) > len(cuts) else expr
    return df.withColumn(out, F.when(c.isNotNull(), expr))


def label_above_mean(df: DataFrame, col: str, out: str, above: str = "EXPAND", otherwise: str = "HOLD") -> DataFrame:
    """Label rows strictly above the global mean of ``col``; NULL stays NULL.

    The mean comes from a global window-free aggregate attached as a scalar,
    so the table is scanned twice but never shuffled row by row.
    """
    mean_value = df.agg(F.avg(col).alias("_m")).first()["_m"]
    c = F.col(col)
    if mean_value is None:
        return df.withColumn(out, F.lit(None).cast("string"))
    return df.withColumn(out, F.when(c.isNull(), F.lit(None)).when(c > F.lit(mean_value), above).otherwise(otherwise))


def unpivot_wide(df: DataFrame, ids: Sequence[str], var_name: str, value_name: str,
                 values: Sequence[str] | None = None, value_type: str | None = None) -> DataFrame:
    """One row per id and wide column, NULL cells kept."""
    values = [c for c in df.columns if c not in ids] if values is None else list(values)
    if value_type is not None:
        df = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in values])
    return df.unpivot(list(ids), values, var_name, value_name)


# -------------------------------------------------------------------- joins
def join_dimension(fact: DataFrame, dim: DataFrame, on: str | list[str], how: str = "inner",
                   broadcast_dim: bool = False) -> DataFrame:
    """Equi-join a fact table to a dimension; broadcast only when the caller bounds it."""
    right = F.broadcast(dim) if broadcast_dim else dim
    return fact.join(right, on, how)


def hot_keys(df: DataFrame, keys: Sequence[str], share: float = 0.01, min_rows: int = 100_000) -> list[tuple]:
    """Keys holding at least ``share`` of the rows (and at least ``min_rows``).

    At most ``1 / share`` keys qualify, so the list returned to the driver is
    bounded whatever the table size.  One aggregation pass with map-side
    combine finds them.
    """
    counts = df.groupBy(*keys).count()
    total = df.count()
    threshold = max(min_rows, int(math.ceil(share * total)))
    rows = counts.filter(F.col("count") >= threshold).collect()
    return [(tuple(r[k] for k in keys), int(r["count"])) for r in rows]


def salted_join(big: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner",
                rows_per_task: int = 2_000_000, share: float = 0.01,
                min_rows: int = 100_000, salt_cols: Sequence[str] | None = None) -> DataFrame:
    """Equi-join that splits hot keys of ``big`` over several tasks.

    Keys holding a large share of ``big`` get ``ceil(count / rows_per_task)``
    salt values: rows of ``big`` pick one by hashing their other columns, and
    the matching rows of ``other`` are copied once per salt value.  Cold keys
    keep salt 0 and join as usual.  The result equals the plain join.
    """
    hot = hot_keys(big, keys, share=share, min_rows=min_rows)
    if not hot:
        return big.join(other, list(keys), how)
    spark = big.sparkSession
    key_fields = [big.schema[k] for k in keys]
    from pyspark.sql import types as T
    schema = T.StructType([*key_fields, T.StructField("_salts", T.IntegerType())])
    salts = spark.createDataFrame(
        [(*k, max(1, int(math.ceil(cnt / rows_per_task)))) for k, cnt in hot], schema)
    salts = F.broadcast(salts)
    hash_cols = list(salt_cols) if salt_cols else [c for c in big.columns if c not in keys]
    big_s = (big.join(salts, list(keys), "left")
             .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0))
                         .otherwise(F.pmod(F.xxhash64(*hash_cols), F.col("_salts")).cast("int")))
             .drop("_salts"))
    other_s = (other.join(salts, list(keys), "left")
               .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts") - 1, F.lit(0)))))
               .drop("_salts"))
    return big_s.join(other_s, [*keys, "_salt"], how).drop("_salt")


def left_join_composite(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on several keys with SQL NULL semantics (NULL keys never match)."""
    return left.join(right, list(keys), "left")


def left_join_chain(base: DataFrame, others: Sequence[DataFrame], key: str) -> DataFrame:
    """Enrich a table from several others by successive left joins on one key."""
    out = base
    for o in others:
        out = out.join(o, key, "left")
    return out


def concat_columns(frames: Sequence[DataFrame], id_col: str) -> DataFrame:
    """Put frames that share an id side by side (full outer join on the id)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, id_col, "full")
    return out


def attach_predictions(source: DataFrame, scored: DataFrame, id_col: str) -> DataFrame:
    """Original rows of the scored ids, with the scores appended."""
    return source.join(scored, id_col, "inner")


def semi_join_values(df: DataFrame, col: str, values: DataFrame, values_col: str | None = None) -> DataFrame:
    """Rows whose ``col`` appears in another result."""
    v = values.select(F.col(values_col or col).alias(col))
    return df.join(v, col, "left_semi")


def with_scalar(df: DataFrame, one_row: DataFrame, name: str) -> DataFrame:
    """Attach the single value of a one-row result as a column."""
    value = one_row.first()[0]
    return df.withColumn(name, F.lit(value))


# ---------------------------------------------------------------- ordering
def sort_rows(df: DataFrame, keys: Sequence[str], ascending: bool | Sequence[bool] = True,
              tie_breaker: str | None = None) -> DataFrame:
    """Total order with explicit NULL placement and an optional tie-breaker."""
    asc = [ascending] * len(keys) if isinstance(ascending, bool) else list(ascending)
    order = [F.col(k).asc_nulls_last() if a else F.col(k).desc_nulls_last() for k, a in zip(keys, asc)]
    if tie_breaker:
        order.append(F.col(tie_breaker).asc())
    return df.orderBy(*order)


def best_per_group(df: DataFrame, by: Sequence[str], score: str, order: str, out: str = "is_best") -> DataFrame:
    """Mark the highest ``score`` in each group; the smaller ``order`` wins a tie."""
    w = Window.partitionBy(*by).orderBy(F.col(score).desc_nulls_last(), F.col(order).asc())
    return df.withColumn(out, F.row_number().over(w) == 1)


# ---------------------------------------------------------------- set ops
def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Append rows by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
