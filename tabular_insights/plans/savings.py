"""Savings study: a savings ratio per country, its profile, outliers, and tests
comparing countries above the mean ratio (EXPAND) with the rest (HOLD).

The source table is appended to itself before the analysis, so every country
appears twice (copy 1 and copy 2); the tests take the resulting ties as given.
Statistics are computed by Spark over the whole table; only p-values are
evaluated on the driver from the aggregated statistics.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import percent_label, ratio
from ..operators import hypothesis, profile
from ..operators.ranking import exact_quantiles
from ..operators.relational import union_all
from ..sources.tables import read_table

SAVINGS_COLUMNS = ["sr", "pop15", "pop75", "dpi", "ddpi", "sav_ratio"]


def doubled_with_ratio(countries: DataFrame) -> DataFrame:
    """The table appended to itself, with ``sav_ratio = sr / dpi`` (NULL when dpi is NULL or 0)."""
    both = union_all([countries.withColumn("copy", F.lit(c)) for c in (1, 2)])
    return both.select("country", "copy", "sr", "pop15", "pop75", "dpi", "ddpi",
                       ratio("sr", "dpi").alias("sav_ratio"))


def savings_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country twice with its savings ratio."""
    return doubled_with_ratio(read_table(spark, data_dir, "country_savings"))


def with_strategy(rows: DataFrame) -> DataFrame:
    """EXPAND when the ratio is strictly above the mean of all non-NULL ratios, else HOLD."""
    mean = rows.agg(F.avg("sav_ratio")).first()[0]
    r = F.col("sav_ratio")
    strategy = F.when(r.isNull(), F.lit(None).cast("string")) if mean is None else \
        F.when(r.isNull(), F.lit(None)).when(r > F.lit(mean), "EXPAND").otherwise("HOLD")
    return rows.withColumn("strategy", strategy).withColumn("sav_ratio_label", percent_label("sav_ratio"))


def savings_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strategy label and percentage text per country row."""
    return with_strategy(savings_ratio(spark, data_dir)).select(
        "country", "copy", "sav_ratio", "strategy", "sav_ratio_label")


def skim_table(rows: DataFrame, cols=SAVINGS_COLUMNS, bins: int = 8) -> DataFrame:
    """Missing values, completeness, mean, sd, five quantiles and a small histogram per column."""
    long = profile.long_values(rows, cols).drop("grp")
    stats = long.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).alias("n_missing"), F.count(F.lit(1)).alias("_rows"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    q = exact_quantiles(long, ["column_name"], "value",
                        {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p100": 1.0}).drop("n")
    h = profile.histogram(long.withColumn("grp", F.lit("all")), bins)
    hist = h.groupBy("column_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("bin", "count"))), lambda s: s["count"]).alias("hist"))
    names = rows.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(stats, "column_name", "left").join(q, "column_name", "left").join(hist, "column_name", "left")
    return out.select("column_name", F.col("n_missing").cast("bigint"),
                      (1 - F.col("n_missing") / F.col("_rows")).alias("complete_rate"),
                      "mean", "sd", "p0", "p25", "p50", "p75", "p100", "hist")


def savings_skim(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-table profile of every numeric savings column."""
    return skim_table(savings_ratio(spark, data_dir))


def savings_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of every pair of numeric savings columns."""
    return profile.correlation_matrix(savings_ratio(spark, data_dir), SAVINGS_COLUMNS)


def outlier_rows(rows: DataFrame) -> DataFrame:
    """Rows beyond 1.5 hinge spreads from the Tukey hinges of the savings ratio."""
    r = rows.filter(F.col("sav_ratio").isNotNull()).withColumn("_all", F.lit(0))
    out = profile.tukey_outliers(r, "sav_ratio", ["_all"])
    return out.select("country", "copy", "sav_ratio", "lower_hinge", "upper_hinge")


def savings_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlying country rows with the hinges used."""
    return outlier_rows(savings_ratio(spark, data_dir))


def shapiro_table(labelled: DataFrame) -> DataFrame:
    """Shapiro-Wilk W and p-value overall and within each strategy."""
    r = labelled.filter(F.col("sav_ratio").isNotNull())
    groups = r.select(F.explode(F.array(F.lit("all"), F.col("strategy"))).alias("grp"), "sav_ratio")
    return hypothesis.shapiro_wilk_test(groups, "sav_ratio", ["grp"])


def savings_shapiro_wilk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normality of the savings ratio, overall and per strategy."""
    return shapiro_table(with_strategy(savings_ratio(spark, data_dir)))


def savings_ansari_bradley(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal spread of the savings ratio in EXPAND and HOLD rows."""
    labelled = with_strategy(savings_ratio(spark, data_dir))
    return hypothesis.ansari_bradley_test(labelled, "sav_ratio", "strategy", "EXPAND", "HOLD")


def savings_welch_t(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference of mean savings ratio between EXPAND and HOLD rows."""
    labelled = with_strategy(savings_ratio(spark, data_dir))
    return hypothesis.welch_t_test(labelled, "sav_ratio", "strategy", "EXPAND", "HOLD")


def density_table(labelled: DataFrame, points: int = 512) -> DataFrame:
    """Kernel density of the ratio per strategy with the rule-of-thumb bandwidth.

    h = 0.9 * min(sd, IQR / 1.34) * n^(-1/5), falling back to 0.9 * sd * n^(-1/5)
    when that is 0; the grid runs from the group's min to its max.
    """
    r = labelled.filter(F.col("sav_ratio").isNotNull() & F.col("strategy").isNotNull()) \
                .select("strategy", F.col("sav_ratio").alias("value"))
    q = exact_quantiles(r, ["strategy"], "value", {"q1": 0.25, "q3": 0.75})
    m = r.groupBy("strategy").agg(F.stddev_samp("value").alias("sd"), F.min("value").alias("lo"),
                                  F.max("value").alias("hi"))
    p = q.join(m, "strategy").filter(F.col("n") >= 2)
    base = F.lit(0.9) * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    h1 = base * F.least(F.col("sd"), (F.col("q3") - F.col("q1")) / F.lit(1.34))
    p = p.withColumn("h", F.when(h1 > 0, h1).otherwise(base * F.col("sd"))).filter(F.col("h") > 0)
    d = profile.kernel_density(r, ["strategy"], p.select("strategy", "n", "h", "lo", "hi"), points)
    return d.select("strategy", F.col("k").cast("int"), "x", "density")


def savings_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data behind a violin plot of the ratio per strategy."""
    return density_table(with_strategy(savings_ratio(spark, data_dir)))


def savings_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes, outlier count and the three tests in one table."""
    rows = savings_ratio(spark, data_dir).cache()
    labelled = with_strategy(rows).cache()
    n_rows = rows.count()
    n_out = outlier_rows(rows).count()
    counts = {r["strategy"]: r["count"] for r in labelled.groupBy("strategy").count().collect()}
    sw = {r["grp"]: r for r in shapiro_table(labelled).collect()}
    ab = hypothesis.ansari_bradley_test(labelled, "sav_ratio", "strategy", "EXPAND", "HOLD").first()
    wt = hypothesis.welch_t_test(labelled, "sav_ratio", "strategy", "EXPAND", "HOLD").first()

    def sw_row(name, grp):
        r = sw.get(grp)
        return (name, r["w"] if r else None, r["p_value"] if r else None)

    out = [("rows", float(n_rows), None), ("outliers", float(n_out), None),
           ("expand_rows", float(counts.get("EXPAND", 0)), None), ("hold_rows", float(counts.get("HOLD", 0)), None),
           sw_row("shapiro_all", "all"), sw_row("shapiro_expand", "EXPAND"), sw_row("shapiro_hold", "HOLD"),
           ("ansari_bradley", ab["ab"], ab["p_value"]), ("welch_t", wt["t"], wt["p_value"])]
    rows.unpersist()
    labelled.unpersist()
    out = [(n, None if v is None or (isinstance(v, float) and math.isnan(v)) else v, p) for n, v, p in out]
    return spark.createDataFrame(out, "result_name string, value double, p_value double")


SAVINGS_RATIO_SQL = """
SELECT country, c AS copy, sr, pop15, pop75, dpi, ddpi,
       CASE WHEN dpi IS NULL OR dpi = 0 THEN NULL ELSE sr / dpi END AS sav_ratio
FROM country_savings, (VALUES (1), (2)) t(c)
"""

SAVINGS_STRATEGY_SQL = f"""
WITH r AS ({SAVINGS_RATIO_SQL}), m AS (SELECT avg(sav_ratio) AS mu FROM r)
SELECT country, copy, sav_ratio,
       CASE WHEN sav_ratio IS NULL THEN NULL WHEN sav_ratio > mu THEN 'EXPAND' ELSE 'HOLD' END AS strategy
FROM r, m
"""

SAVINGS_OUTLIERS_SQL = f"""
WITH r AS (SELECT * FROM ({SAVINGS_RATIO_SQL}) z WHERE sav_ratio IS NOT NULL),
o AS (SELECT sav_ratio AS v, row_number() OVER (ORDER BY sav_ratio) AS i FROM r),
n AS (SELECT count(*) AS n, floor((count(*) + 3) / 2) / 2 AS d FROM r),
h AS (SELECT (max(v) FILTER (WHERE i = floor(d)) + max(v) FILTER (WHERE i = ceil(d))) / 2 AS lh,
             (max(v) FILTER (WHERE i = floor(n + 1 - d)) + max(v) FILTER (WHERE i = ceil(n + 1 - d))) / 2 AS uh
      FROM o, n)
SELECT country, copy, sav_ratio, lh AS lower_hinge, uh AS upper_hinge
FROM r, h WHERE sav_ratio < lh - 1.5 * (uh - lh) OR sav_ratio > uh + 1.5 * (uh - lh)
"""

SAVINGS_CORRELATION_MATRIX_SQL = f"""
WITH r AS ({SAVINGS_RATIO_SQL}),
l AS (SELECT * FROM (SELECT row_number() OVER () AS rid, sr, pop15, pop75, dpi, ddpi, sav_ratio FROM r)
      UNPIVOT INCLUDE NULLS (v FOR col IN (sr, pop15, pop75, dpi, ddpi, sav_ratio)))
SELECT a.col AS col_a, b.col AS col_b, count(*) FILTER (WHERE a.v IS NOT NULL AND b.v IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE a.v IS NOT NULL AND b.v IS NOT NULL) >= 2
             AND var_pop(CASE WHEN b.v IS NOT NULL THEN a.v END) > 0
             AND var_pop(CASE WHEN a.v IS NOT NULL THEN b.v END) > 0
            THEN corr(a.v, b.v) END AS corr
FROM l a JOIN l b ON a.rid = b.rid GROUP BY a.col, b.col
"""
