"""Aggregates and window functions.

Aggregates run as partial (map-side) plus final hash aggregation, so a hot key
is combined inside each task before the shuffle.  Windows are used only over
tables already reduced to one row per key and day, whose size is bounded by
the calendar rather than by the raw row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_rows(df: DataFrame, where: Column | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Count all rows, or those matching ``where``."""
    agg = F.count(F.lit(1)) if where is None else F.count_if(where)
    return df.groupBy(*by).agg(agg.alias("count"))


def total_amount(df: DataFrame, col: str, by: Sequence[str] = (), out: str = "total") -> DataFrame:
    """Exact decimal sum rounded to 2 places; NULL only when every amount is NULL."""
    return df.groupBy(*by).agg(F.round(F.sum(F.col(col)), 2).alias(out))


def latest_date(df: DataFrame, col: str, by: Sequence[str] = (), out: str = "latest") -> DataFrame:
    """Most recent value of a date column."""
    return df.groupBy(*by).agg(F.max(col).alias(out))


def daily_sales(df: DataFrame, keys: Sequence[str], ts: str, amount: str, date_col: str = "sale_date",
                count_col: str = "daily_sales_count", sum_col: str = "daily_sales") -> DataFrame:
    """Row count and rounded decimal sum per key and calendar day."""
    return (df.withColumn(date_col, F.to_date(ts))
              .groupBy(*keys, date_col)
              .agg(F.count(F.lit(1)).alias(count_col),
                   F.round(F.sum(amount), 2).cast("decimal(28,2)").alias(sum_col)))


def distinct_count(df: DataFrame, col: str, by: Sequence[str] = (), out: str = "distinct_count") -> DataFrame:
    """Exact distinct count.  Deduplicates (by, col) first so hot keys combine map-side."""
    return df.select(*by, col).filter(F.col(col).isNotNull()).distinct() \
             .groupBy(*by).agg(F.count(F.lit(1)).alias(out))


def conditional_rate(df: DataFrame, predicate: Column, by: Sequence[str] = (), out: str = "rate_pct",
                     digits: int = 2) -> DataFrame:
    """Percentage of rows where ``predicate`` holds, in one scan."""
    return df.groupBy(*by).agg(
        F.round(F.try_divide(F.count_if(predicate).cast("double"), F.count(F.lit(1)).cast("double")) * 100, digits)
        .alias(out))


def conversion_rate(touched: DataFrame, base: DataFrame, entity: str, by: Sequence[str] = (),
                    out: str = "pct", digits: int = 2) -> DataFrame:
    """Distinct ``entity`` in ``touched`` as a percentage of distinct ``entity`` in ``base``."""
    num = distinct_count(touched, entity, by, "_num")
    den = distinct_count(base, entity, by, "_den")
    keys = list(by) if by else ["_one"]
    if not by:
        num, den = num.withColumn("_one", F.lit(1)), den.withColumn("_one", F.lit(1))
    joined = den.join(num, keys, "left")
    return joined.select(*by, F.round(F.try_divide(F.coalesce(F.col("_num"), F.lit(0)).cast("double"),
                                                   F.col("_den").cast("double")) * 100, digits).alias(out))


def group_mean_count(df: DataFrame, keys: Sequence[str], col: str, mean_col: str, count_col: str) -> DataFrame:
    """Mean and non-NULL count per key."""
    return df.groupBy(*keys).agg(F.avg(col).alias(mean_col), F.count(col).alias(count_col))


def first_below(df: DataFrame, order: str, metric: str, threshold: float, by: Sequence[str] = (),
                out: str = "first_below", value_out: str = "value_that_day") -> DataFrame:
    """Earliest ``order`` value where ``metric < threshold`` and the metric there; NULL if never."""
    hit = F.when(F.col(metric) < F.lit(threshold), F.col(order))
    return df.groupBy(*by).agg(F.min(hit).alias(out), F.min_by(F.col(metric), hit).alias(value_out))


def days_to_threshold(crossings: DataFrame, launches: DataFrame, by: Sequence[str], date_col: str,
                      launch_col: str, out: str, broadcast_crossings: bool = False) -> DataFrame:
    """Calendar days from launch to the crossing date; every launch is kept.

    ``broadcast_crossings`` is for callers that bound the crossings to one
    row per key of a small, validated key list.
    """
    j = launches.join(F.broadcast(crossings) if broadcast_crossings else crossings, list(by), "left")
    return j.withColumn(out, F.datediff(F.col(date_col), F.to_date(F.col(launch_col))))


def class_balance(df: DataFrame, label: str, out_label: str | None = None) -> DataFrame:
    """Count and share of each class."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy()
    out = counts.withColumn("share", F.col("count") / F.sum("count").over(w))
    return out.withColumnRenamed(label, out_label) if out_label else out


def crosstab(df: DataFrame, features: Sequence[str], label: str, level_type: str = "string") -> DataFrame:
    """Level-by-class counts for several columns, with empty cells filled with 0.

    One unpivot and one aggregation cover every column; the grid of observed
    levels times observed classes is small, so it is built from the counts.
    """
    long = df.select(label, *[F.col(c).cast(level_type).alias(c) for c in features]) \
             .unpivot([label], list(features), "column_name", "level") \
             .filter(F.col("level").isNotNull() & F.col(label).isNotNull())
    counts = long.groupBy("column_name", "level", label).agg(F.count(F.lit(1)).alias("count"))
    levels = counts.select("column_name", "level").distinct()
    # The label has few classes (a binary label has two); they are listed once
    # and exploded per level, which fills the empty cells without a cross join.
    classes = [r[0] for r in df.select(label).filter(F.col(label).isNotNull()).distinct().collect()]
    label_type = df.schema[label].dataType.simpleString()
    grid = levels.withColumn(label, F.explode(F.array(*[F.lit(c).cast(label_type) for c in sorted(classes)])))
    return grid.join(counts, ["column_name", "level", label], "left") \
               .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint"))


# ------------------------------------------------------------------ windows
def cumulative_sum(df: DataFrame, col: str, order: str, by: Sequence[str], out: str,
                   digits: int | None = 2) -> DataFrame:
    """Running total in order (rows up to and including the current one)."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.sum(col).over(w)
    return df.withColumn(out, F.round(v, digits) if digits is not None else v)


def rolling_sum(df: DataFrame, col: str, order: str, by: Sequence[str], out: str, rows: int = 7,
                digits: int | None = 2) -> DataFrame:
    """Sum of the current row and the ``rows - 1`` rows before it."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)
    v = F.sum(col).over(w)
    return df.withColumn(out, F.round(v, digits) if digits is not None else v)


def lag_growth(df: DataFrame, col: str, order: str, by: Sequence[str], out: str, offset: int = 7,
               digits: int = 2) -> DataFrame:
    """Percentage growth against the value ``offset`` rows earlier, rounded.

    NULL for the first ``offset`` rows and when the earlier value is 0 or NULL.
    Computed in decimal so the rounding is exact.
    """
    w = Window.partitionBy(*by).orderBy(order)
    prev = F.lag(F.col(col), offset).over(w)
    num = ((F.col(col) - prev) * 100).cast("decimal(30,2)")
    den = prev.cast("decimal(28,2)")
    growth = F.try_divide(num, F.when(den != 0, den))
    return df.withColumn(out, F.round(growth, digits).cast("double"))
