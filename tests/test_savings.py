import math

import pytest
from pyspark.sql import functions as F

from tabular_insights.functions.expressions import percent_label
from tabular_insights.operators import hypothesis, profile
from tabular_insights.plans import savings
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name", ["sf001", "sf01", "odd_dir"])
def test_savings_tables_match_sql(spark, request, name):
    d = request.getfixturevalue(name)
    assert_matches_sql(savings.savings_ratio(spark, d), savings.SAVINGS_RATIO_SQL, d)
    assert_matches_sql(savings.savings_strategy(spark, d).drop("sav_ratio_label"), savings.SAVINGS_STRATEGY_SQL, d)
    assert_matches_sql(savings.savings_outliers(spark, d), savings.SAVINGS_OUTLIERS_SQL, d)
    assert_matches_sql(savings.savings_correlation_matrix(spark, d), savings.SAVINGS_CORRELATION_MATRIX_SQL, d)


def test_percent_label(spark):
    df = spark.createDataFrame([(0.25,), (None,), (0.123456789,), (1.0 / 3,)], "x double")
    got = [r[0] for r in df.select(percent_label("x")).collect()]
    assert got[0] == "25%" and got[1] is None and got[2] == "12.3456789%"
    assert got[3] == "33.3333333333333%"


def test_tukey_hinges_small(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double").withColumn("g", F.lit(0))
    h = profile.tukey_hinges(df, "v", ["g"]).first()
    assert (h["lower_hinge"], h["upper_hinge"]) == (1.5, 6.5)
    assert profile.tukey_outliers(df, "v", ["g"]).count() == 0


def _sw_reference(x):
    # Direct single-machine evaluation of the same definition, for comparison.
    from statistics import NormalDist
    x = sorted(x)
    n = len(x)
    m = [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    a_n, a_n1, phi = hypothesis._sw_extremes(n, sum(v * v for v in m))
    a = [mi / math.sqrt(phi) for mi in m]
    a[-1], a[0] = a_n, -a_n
    if n > 5:
        a[-2], a[1] = a_n1, -a_n1
    mean = sum(x) / n
    return sum(ai * xi for ai, xi in zip(a, x)) ** 2 / sum((xi - mean) ** 2 for xi in x)


def test_shapiro_wilk_matches_direct_formula(spark):
    vals = [float(v) for v in [2.1, 3.5, 3.6, 4.0, 4.4, 5.9, 6.0, 7.7, 8.8, 12.5, 13.0, 20.0, 2.1]]
    df = spark.createDataFrame([(v, "a") for v in vals], "v double, g string")
    r = hypothesis.shapiro_wilk_test(df, "v", ["g"]).first()
    assert r["w"] == pytest.approx(_sw_reference(vals), rel=1e-7)
    assert 0 < r["p_value"] < 1


def test_welch_and_ansari(spark):
    rows = [(1.0, "x"), (2.0, "x"), (3.0, "x"), (4.0, "x"), (2.0, "y"), (4.0, "y"), (6.0, "y"), (9.0, "y")]
    df = spark.createDataFrame(rows, "v double, g string")
    t = hypothesis.welch_t_test(df, "v", "g", "x", "y").first()
    assert t["t"] == pytest.approx((2.5 - 5.25) / math.sqrt(1.6666666666666667 / 4 + 8.916666666666666 / 4))
    assert t["ci_low"] < 0 < t["ci_high"] or t["ci_high"] < 0
    ab = hypothesis.ansari_bradley_test(df, "v", "g", "x", "y").first()
    assert ab["m"] == 4 and ab["n"] == 4 and ab["ab"] is not None


def test_savings_study_runs(spark, sf001):
    out = {r["result_name"]: r for r in savings.savings_study(spark, sf001).collect()}
    assert out["rows"]["value"] == 2 * spark.read.parquet(sf001 + "/country_savings.parquet").count()
    assert out["expand_rows"]["value"] + out["hold_rows"]["value"] <= out["rows"]["value"]


def test_density_integrates_to_one(spark, sf01):
    d = savings.savings_density(spark, sf01).toPandas()
    for _, g in d.groupby("strategy"):
        g = g.sort_values("k")
        assert len(g) == 512
        area = ((g.density.values[1:] + g.density.values[:-1]) / 2 * (g.x.values[1:] - g.x.values[:-1])).sum()
        assert 0.5 < area <= 1.01


def test_skim(spark, sf01):
    s = {r["column_name"]: r for r in savings.savings_skim(spark, sf01).collect()}
    assert set(s) == set(savings.SAVINGS_COLUMNS)
    assert sum(s["sr"]["hist"]) == 2 * spark.read.parquet(sf01 + "/country_savings.parquet").count()
