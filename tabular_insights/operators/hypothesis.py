"""Hypothesis tests computed from whole tables.

Spark computes every statistic: contingency counts, ranks, normal scores and
moments are aggregates over all rows.  Only the p-value is evaluated on the
driver, from the few numbers per test that result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.distributions import chi2_sf, normal_cdf, normal_ppf, normal_quantile, normal_sf, t_ppf, t_two_sided
from .aggregates import crosstab
from .ranking import value_offsets


# ---------------------------------------------------------------- chi-square
def chi_square_test(df: DataFrame, features: Sequence[str], label: str, alpha: float = 0.05,
                    level_type: str = "string") -> DataFrame:
    """Independence of each categorical feature from the label.

    The grid is every observed level times every observed class, empty cells
    included.  With one degree of freedom each |O - E| is first reduced by
    min(0.5, |O - E|) (Yates' correction).
    """
    spark = df.sparkSession
    cells = crosstab(df, features, label, level_type)
    w_col = Window.partitionBy("column_name")
    # The grid has levels x classes rows per column: small, whatever the table size.
    cells = (cells
             .withColumn("_row", F.sum("count").over(Window.partitionBy("column_name", "level")))
             .withColumn("_col", F.sum("count").over(Window.partitionBy("column_name", label)))
             .where("_row > 0 and _col > 0")  # levels and classes that this column's own rows hold
             .withColumn("_n", F.sum("count").over(w_col))
             .withColumn("_levels", F.size(F.collect_set("level").over(w_col)))
             .withColumn("_classes", F.size(F.collect_set(label).over(w_col))))
    cells = cells.withColumn("_e", F.col("_row") * F.col("_col") / F.col("_n")) \
                 .withColumn("_dof", (F.col("_levels") - 1) * (F.col("_classes") - 1))
    diff = F.abs(F.col("count") - F.col("_e"))
    diff = F.when(F.col("_dof") == 1, diff - F.least(F.lit(0.5), diff)).otherwise(diff)
    stats = cells.groupBy("column_name").agg(
        F.sum(diff * diff / F.col("_e")).alias("statistic"), F.first("_dof").alias("dof")).collect()
    rows = []
    for r in stats:
        dof = int(r["dof"])
        if dof <= 0:
            rows.append((r["column_name"], None, dof, None, False))
        else:
            p = chi2_sf(float(r["statistic"]), dof)
            rows.append((r["column_name"], float(r["statistic"]), dof, p, p < alpha))
    for c in features:
        if c not in {r[0] for r in rows}:
            rows.append((c, None, 0, None, False))
    return spark.createDataFrame(
        rows, "column_name string, statistic double, dof int, p_value double, significant boolean")


# ------------------------------------------------------------- Shapiro-Wilk
_SW_AN = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SW_AN1 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)


def _poly(coefs: Sequence[float], x: float) -> float:
    return sum(c * x ** i for i, c in enumerate(coefs))


def shapiro_wilk_p(w: float, n: int) -> float | None:
    """Royston's (1995) p-value for W; NULL outside 3..5,000 rows."""
    if n < 3 or n > 5000 or w is None:
        return None
    if n == 3:
        return max(0.0, min(1.0, 6.0 / math.pi * (math.asin(math.sqrt(min(w, 1.0))) - math.asin(math.sqrt(0.75)))))
    w = min(w, 1.0 - 1e-16)
    y = math.log(1.0 - w)
    if n <= 11:
        gamma = -2.273 + 0.459 * n
        if y >= gamma:
            return 1e-99
        y = -math.log(gamma - y)
        m = 0.5440 - 0.39978 * n + 0.025054 * n ** 2 - 0.0006714 * n ** 3
        s = math.exp(1.3822 - 0.77857 * n + 0.062767 * n ** 2 - 0.0020322 * n ** 3)
    else:
        ln = math.log(n)
        m = -1.5861 - 0.31082 * ln - 0.083751 * ln ** 2 + 0.0038915 * ln ** 3
        s = math.exp(-0.4803 - 0.082676 * ln + 0.0030302 * ln ** 2)
    return normal_sf((y - m) / s)


def _sw_extremes(n: int, mtm: float) -> tuple[float, float, float]:
    """(a_n, a_{n-1}, phi) of Royston's coefficients for a sample of n."""
    u = 1.0 / math.sqrt(n)
    m_n = normal_ppf((n - 0.375) / (n + 0.25))
    a_n = m_n / math.sqrt(mtm) + _poly(_SW_AN, u)
    if n > 5:
        m_n1 = normal_ppf((n - 1 - 0.375) / (n + 0.25))
        a_n1 = m_n1 / math.sqrt(mtm) + _poly(_SW_AN1, u)
        phi = (mtm - 2 * m_n ** 2 - 2 * m_n1 ** 2) / (1 - 2 * a_n ** 2 - 2 * a_n1 ** 2)
    else:
        a_n1 = float("nan")
        phi = (mtm - 2 * m_n ** 2) / (1 - 2 * a_n ** 2)
    return a_n, a_n1, phi


def shapiro_wilk_test(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """W and p-value per group.

    Ranks come from ``value_offsets`` (no whole-table window); each position
    gets its normal score as a column expression, and W's numerator is a
    weighted sum.  W is given for any n >= 3; the p-value for 3 <= n <= 5,000.
    """
    spark = df.sparkSession
    by = list(by)
    offs = value_offsets(df, by, col)
    pos = offs.select(*by, col, "n", F.explode(F.sequence(F.col("before") + 1, F.col("before") + F.col("cnt")))
                      .alias("i"))
    pos = pos.withColumn("m", normal_quantile((F.col("i") - 0.375) / (F.col("n") + 0.25)))
    moments = df.filter(F.col(col).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), (F.var_pop(col) * F.count(F.lit(1))).alias("ss"))
    mtm = pos.groupBy(*by).agg(F.sum(F.col("m") * F.col("m")).alias("mtm"))
    params = []
    group_rows = moments.join(mtm, by, "left").collect()
    for r in group_rows:
        n = int(r["n"])
        key = tuple(r[b] for b in by)
        if n < 3:
            params.append((*key, n, None, None, None))
            continue
        if n == 3:
            params.append((*key, n, math.sqrt(0.5), float("nan"), None))
            continue
        a_n, a_n1, phi = _sw_extremes(n, float(r["mtm"]))
        params.append((*key, n, a_n, a_n1, phi))
    key_types = ", ".join(f"{b} {df.schema[b].dataType.simpleString()}" for b in by)
    schema = (key_types + ", " if key_types else "") + "n bigint, a_n double, a_n1 double, phi double"
    # One row per group.
    pdf = spark.createDataFrame(params, schema)
    i, n = F.col("i"), F.col("n")
    a = (F.when(n == 3, F.when(i == 1, -F.col("a_n")).when(i == 3, F.col("a_n")).otherwise(F.lit(0.0)))
         .when(i == n, F.col("a_n")).when(i == 1, -F.col("a_n"))
         .when((n > 5) & (i == n - 1), F.col("a_n1")).when((n > 5) & (i == 2), -F.col("a_n1"))
         .otherwise(F.col("m") / F.sqrt(F.col("phi"))))
    num = pos.join(F.broadcast(pdf), [*by, "n"]).groupBy(*by).agg(F.sum(a * F.col(col)).alias("num"))
    res = moments.join(num, by, "left").collect()
    out = []
    for r in res:
        n = int(r["n"])
        key = tuple(r[b] for b in by)
        ss = r["ss"]
        if n < 3 or ss is None or ss <= 0 or r["num"] is None:
            out.append((*key, n, None, None))
            continue
        w = min(1.0, float(r["num"]) ** 2 / float(ss))
        out.append((*key, n, w, shapiro_wilk_p(w, n)))
    return spark.createDataFrame(out, (key_types + ", " if key_types else "") + "n bigint, w double, p_value double")


# ----------------------------------------------------------- Ansari-Bradley
def ansari_bradley_test(df: DataFrame, col: str, group: str, x_value: str, y_value: str) -> DataFrame:
    """Two-sample rank test of equal spread, tie-corrected normal approximation.

    Mid-ranks of the pooled values come from ``value_offsets``; each row
    scores a = min(r, N - r + 1) and AB sums the scores of the x sample.
    """
    spark = df.sparkSession
    d = df.filter(F.col(col).isNotNull() & F.col(group).isin(x_value, y_value)).withColumn("_all", F.lit(0))
    offs = value_offsets(d, ["_all"], col)
    x_counts = d.filter(F.col(group) == x_value).groupBy(col).agg(F.count(F.lit(1)).alias("cx"))
    r = F.col("before") + (F.col("cnt") + 1) / 2.0
    score = F.least(r, F.col("n") - r + 1)
    j = offs.join(x_counts, col, "left").withColumn("_a", score)
    s = j.agg(F.sum(F.coalesce(F.col("cx"), F.lit(0)) * F.col("_a")).alias("ab"),
              F.sum(F.col("cnt") * F.col("_a") * F.col("_a")).alias("S"),
              F.sum(F.coalesce(F.col("cx"), F.lit(0))).alias("m"), F.first("n").alias("N")).first()
    m = int(s["m"] or 0)
    big_n = int(s["N"] or 0)
    n = big_n - m
    ab = float(s["ab"]) if s["ab"] is not None else None
    z = p = None
    if m > 0 and n > 0 and big_n > 1:
        sq = float(s["S"])
        if big_n % 2 == 0:
            mean = m * (big_n + 2) / 4.0
            var = m * n * (16 * sq - big_n * (big_n + 2) ** 2) / (16.0 * big_n * (big_n - 1))
        else:
            mean = m * (big_n + 1) ** 2 / (4.0 * big_n)
            var = m * n * (16 * big_n * sq - (big_n + 1) ** 4) / (16.0 * big_n ** 2 * (big_n - 1))
        if var > 0:
            z = (ab - mean) / math.sqrt(var)
            cdf = normal_cdf(z)
            p = 2 * min(cdf, 1 - cdf)
    return spark.createDataFrame([(m, n, ab, z, p)], "m bigint, n bigint, ab double, z double, p_value double")


# ------------------------------------------------------------------ Welch t
def welch_t_test(df: DataFrame, col: str, group: str, x_value: str, y_value: str,
                 confidence: float = 0.95) -> DataFrame:
    """Unequal-variance t test with Satterthwaite degrees of freedom and a confidence interval."""
    spark = df.sparkSession
    g = df.filter(F.col(col).isNotNull() & F.col(group).isin(x_value, y_value)).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(col).alias("mean"), F.var_samp(col).alias("var")).collect()
    by = {r[group]: r for r in g}
    x, y = by.get(x_value), by.get(y_value)
    schema = "mean_x double, mean_y double, t double, df double, p_value double, ci_low double, ci_high double"
    if x is None or y is None or x["n"] < 2 or y["n"] < 2:
        return spark.createDataFrame([(None,) * 7], schema)
    vx, vy = x["var"] / x["n"], y["var"] / y["n"]
    se = math.sqrt(vx + vy)
    diff = x["mean"] - y["mean"]
    if se == 0:
        return spark.createDataFrame([(x["mean"], y["mean"], None, None, None, None, None)], schema)
    t = diff / se
    dof = (vx + vy) ** 2 / (vx ** 2 / (x["n"] - 1) + vy ** 2 / (y["n"] - 1))
    q = t_ppf(1 - (1 - confidence) / 2, dof)
    return spark.createDataFrame(
        [(x["mean"], y["mean"], t, dof, t_two_sided(t, dof), diff - q * se, diff + q * se)], schema)
