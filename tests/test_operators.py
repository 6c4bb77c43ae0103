import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabular_insights.operators import features as fx
from tabular_insights.operators import models as m
from tabular_insights.operators import ranking
from tabular_insights.operators.neighbours import _Best, nearest
from tabular_insights.operators.relational import clean_column_names, salted_join
from tabular_insights.operators.sampling import smote, undersample


def test_value_offsets_match_window(spark):
    rows = [(g, float(v)) for g in ("a", "b") for v in np.random.default_rng(3).integers(0, 50, 400)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = ranking.value_offsets(df, ["g"], "v", rows_per_bucket=10).collect()
    got = {(r["g"], r["v"]): (r["cnt"], r["before"], r["n"]) for r in got}
    for g in ("a", "b"):
        vals = sorted(v for gg, v in rows if gg == g)
        for v in set(vals):
            assert got[(g, v)] == (vals.count(v), sum(1 for x in vals if x < v), len(vals))


def test_row_positions_many_buckets(spark):
    rows = [(i, float(i % 37)) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, s double")
    out = ranking.row_positions(df, [], [F.col("s").desc(), F.col("id")], -F.col("s"), rows_per_bucket=50,
                                sums={"cum": F.lit(1)}).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    pos = {r["id"]: r["position"] for r in out}
    assert [pos[i] for i, _ in expected] == list(range(1, 1001))
    assert all(r["cum"] == r["position"] for r in out)


def test_no_bucket_grows_with_the_table_or_with_ties(spark, monkeypatch):
    monkeypatch.setattr(ranking, "PARTS", 6)
    # Two thirds of the rows share one score.
    rows = [(i, g, 5.0 if i % 3 else float(i % 101)) for i in range(1500) for g in ("a", "b")]
    df = spark.createDataFrame(rows, "id long, g string, s double")
    buckets = ranking._with_buckets(df, ["g"], -F.col("s"), len(rows), 100, F.col("id"))
    assert buckets.groupBy("g", "_bucket").count().agg(F.max("count")).first()[0] <= 200
    out = ranking.row_positions(df, ["g"], [F.col("s").desc(), F.col("id")], -F.col("s"), rows_per_bucket=100,
                                sums={"total": F.col("s")}, tie=F.col("id")).collect()
    found = {(r["g"], r["id"]): (r["position"], r["total"]) for r in out}
    for g in ("a", "b"):
        total = 0.0
        for n, (i, _, s) in enumerate(sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0])), 1):
            total += s
            assert found[g, i] == (n, total)


def test_exact_quantiles_linear(spark):
    vals = [1.0, 2.0, 3.0, 10.0, 7.0, 7.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double").withColumn("g", F.lit(1))
    q = ranking.exact_quantiles(df, ["g"], "v", {"q1": 0.25, "q2": 0.5, "q3": 0.75}).first()
    assert (q["q1"], q["q2"], q["q3"]) == tuple(np.quantile(vals, [0.25, 0.5, 0.75]))


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(3000)], "k long, v long")
    small = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (3, "w")], "k long, t string")
    plain = sorted(big.join(small, "k").collect())
    salted = sorted(salted_join(big, small, ["k"], rows_per_task=100, share=0.1, min_rows=10).collect())
    assert plain == salted


def test_clean_names_and_collision(spark):
    df = spark.createDataFrame([(1, 2)], "` Market Segment` int, `Competitive?` int")
    assert clean_column_names(df).columns == ["Market_segment", "Competitive"]
    with pytest.raises(ValueError):
        clean_column_names(spark.createDataFrame([(1, 2)], "`a b` int, `A_B` int"))


def test_yeo_johnson_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    x = np.concatenate([rng.exponential(3.0, 300), -rng.exponential(0.5, 20)])
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    lam = fx.fit_yeo_johnson(df, ["x"])["x"]

    def transform(l):
        pos, neg = x >= 0, x < 0
        y = np.empty_like(x)
        y[pos] = np.log1p(x[pos]) if abs(l) < 1e-12 else ((x[pos] + 1) ** l - 1) / l
        y[neg] = -np.log1p(-x[neg]) if abs(l - 2) < 1e-12 else -((1 - x[neg]) ** (2 - l) - 1) / (2 - l)
        return y

    def ll(l):
        return -len(x) / 2 * np.log(transform(l).var()) + (l - 1) * (np.sign(x) * np.log1p(np.abs(x))).sum()

    grid = np.linspace(lam - 0.01, lam + 0.01, 2001)
    best = grid[np.argmax([ll(g) for g in grid])]
    assert lam == pytest.approx(best, abs=2e-5)


def test_yeo_johnson_fit_merges_tasks_and_finds_constant_columns(spark):
    x = np.round(np.random.default_rng(4).normal(size=300) ** 3, 2)
    rows = [(float(v) if i % 7 else None, 2.3) for i, v in enumerate(x)]

    def fit(found, tasks):
        return fx.fit_yeo_johnson(spark.createDataFrame(found, "x double, same double").repartition(tasks), ["x", "same"])

    one, many, known = fit(rows, 1), fit(rows, 9), fit([r for r in rows if r[0] is not None], 1)
    assert many["x"] == pytest.approx(one["x"], abs=1e-6) and known["x"] == pytest.approx(one["x"], abs=1e-6)
    assert one["same"] == many["same"] == 1.0


def test_one_hot_numeric_levels(spark):
    df = spark.createDataFrame([(10,), (1,), (3,), (None,)], "d int")
    levels = fx.sorted_levels(df, ["d"])
    out, cols = fx.one_hot(df, levels, drop_first=True)
    assert cols == ["d_3", "d_10"]
    assert out.filter(F.col("d").isNull()).select(*cols).first() == (0, 0)


def test_min_max_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    r = fx.min_max_scale(df, ["a", "b"]).collect()
    assert [x["b"] for x in r] == [0.0, 0.0] and sorted(x["a"] for x in r) == [0.0, 1.0]


def test_splits_exact_and_partition_independent(spark):
    df = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(1, 1001)], "id long, y int")
    s1 = fx.stratified_split(df, "id", "y", 0.3, seed=1)
    s2 = fx.stratified_split(df.repartition(7), "id", "y", 0.3, seed=1)
    a = {r["id"]: r["split"] for r in s1.collect()}
    assert a == {r["id"]: r["split"] for r in s2.collect()}
    test = [i for i, s in a.items() if s == "test"]
    assert len(test) == 300
    pos = sum(1 for i in test if i % 6 == 0)
    assert pos == round(300 * 167 / 1000)
    r = fx.random_split(df, "id", 0.4, seed=1)
    assert r.filter("split = 'valid'").count() == 400


def test_smote_counts_and_interpolation(spark):
    rng = np.random.default_rng(1)
    rows = [(i, 0, float(rng.normal()), float(rng.normal())) for i in range(60)]
    rows += [(100 + i, 1, float(rng.normal(3)), float(rng.normal(3))) for i in range(15)]
    df = spark.createDataFrame(rows, "id long, y int, a double, b double")
    out = smote(df, ["a", "b"], "y", "id", k=5, seed=1)
    counts = {r["y"]: r["count"] for r in out.groupBy("y").count().collect()}
    assert counts == {0: 60, 1: 60}
    syn = out.filter("synthetic").toPandas()
    minority = np.array([[r[2], r[3]] for r in rows if r[1] == 1])
    for _, s in syn.iterrows():
        p = np.array([s.a, s.b])
        # Each synthetic point lies on a segment between two minority points.
        ok = False
        for x in minority:
            for y in minority:
                d = y - x
                if np.allclose(d, 0):
                    continue
                u = np.dot(p - x, d) / np.dot(d, d)
                if -1e-9 <= u <= 1 + 1e-9 and np.allclose(x + u * d, p, atol=1e-9):
                    ok = True
                    break
            if ok:
                break
        assert ok
    again = smote(df.repartition(5), ["a", "b"], "y", "id", k=5, seed=1).filter("synthetic")
    assert sorted(map(tuple, again.select("a", "b").collect())) == sorted(map(tuple, syn[["a", "b"]].values))


def test_undersample(spark):
    df = spark.createDataFrame([(i, int(i < 10)) for i in range(50)], "id long, y int")
    out = undersample(df, "y", "id", seed=1)
    assert {r["y"]: r["count"] for r in out.groupBy("y").count().collect()} == {0: 10, 1: 10}


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    q = rng.normal(size=(30, 3))
    r = rng.normal(size=(200, 3))
    qdf = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(q)], "id long, a double, b double, c double")
    rdf = spark.createDataFrame([(1000 + i, *map(float, v)) for i, v in enumerate(r)],
                                "id long, a double, b double, c double").repartition(4)
    got = nearest(qdf, rdf, "id", "id", ["a", "b", "c"], 5).collect()
    got = {(x["id"], x["neighbour_rank"]): x["neighbour_id"] for x in got}
    for i, v in enumerate(q):
        d = np.sqrt(((r - v) ** 2).sum(1))
        order = np.lexsort((np.arange(200), d))[:5]
        assert [got[(i, k + 1)] for k in range(5)] == [1000 + j for j in order]


@pytest.mark.parametrize("query_chunk", [400, 10_000])
def test_nearest_over_many_tiles_with_ties(spark, query_chunk):
    x = np.random.default_rng(6).integers(0, 4, (1500, 3)).astype(float)
    df = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(x)], "id long, a double, b double, c double").coalesce(1)
    found = nearest(df.where("id < 900"), df, "id", "id", ["a", "b", "c"], 5, exclude_self=True, query_chunk=query_chunk).collect()
    found = {(r["id"], r["neighbour_rank"]): r["neighbour_id"] for r in found}
    assert len(found) == 900 * 5
    for i in range(900):
        d = ((x - x[i]) ** 2).sum(1)
        d[i] = np.inf
        assert [found[i, k + 1] for k in range(5)] == np.lexsort((np.arange(1500), d))[:5].tolist()


def test_nearest_keeps_few_candidates_per_query():
    best, dist = _Best(3, 2), np.random.default_rng(7).random((3, 4000))
    for at in range(0, 4000, 100):
        best.add(np.arange(3), dist[:, at:at + 100], np.arange(at, at + 100), np.zeros(100))
    out = best.table(np.array([10, 11, 12]))
    assert out["_qid"].tolist() == [10, 10, 11, 11, 12, 12]
    assert out["_rid"].tolist() == dist.argsort(axis=1)[:, :2].ravel().tolist()


def test_gaussian_nb_matches_formula(spark):
    rows = [(0, 1.0, 2.0), (0, 2.0, 1.0), (0, 3.0, 2.5), (1, 5.0, 7.0), (1, 6.0, 6.0), (1, 6.5, 8.0)]
    df = spark.createDataFrame(rows, "y int, a double, b double")
    model = m.gaussian_nb(df, ["a", "b"], "y")
    X = np.array([[r[1], r[2]] for r in rows])
    y = np.array([r[0] for r in rows])
    eps = 1e-9 * X.var(axis=0).max()
    x = np.array([4.0, 4.0])
    jll = []
    for c in (0, 1):
        mu, var = X[y == c].mean(0), X[y == c].var(0) + eps
        jll.append(np.log(0.5) - 0.5 * np.log(2 * np.pi * var).sum() - ((x - mu) ** 2 / (2 * var)).sum())
    expected = 1 / (1 + np.exp(jll[0] - jll[1]))
    p = model.probability(spark.createDataFrame([(4.0, 4.0)], "a double, b double")).first()["_p1"]
    assert p == pytest.approx(expected, rel=1e-9)


def test_linear_discriminant_matches_numpy(spark):
    rng = np.random.default_rng(2)
    X0, X1 = rng.normal(0, 1, (40, 2)), rng.normal(1, 1, (25, 2))
    rows = [(0, *map(float, v)) for v in X0] + [(1, *map(float, v)) for v in X1]
    df = spark.createDataFrame(rows, "y int, a double, b double")
    model = m.linear_discriminant(df, ["a", "b"], "y")
    m0, m1 = X0.mean(0), X1.mean(0)
    S = ((X0 - m0).T @ (X0 - m0) + (X1 - m1).T @ (X1 - m1)) / (65 - 2)
    w = np.linalg.solve(S, m1 - m0)
    b = -w @ (m0 + m1) / 2 + math.log(25 / 40)
    assert np.allclose(model.params["w"], w) and model.params["b"] == pytest.approx(b)


def test_knn_classifier_tie_goes_to_zero(spark):
    train = spark.createDataFrame([(1, 0, 0.0), (2, 1, 1.0), (3, 0, 2.0), (4, 1, 3.0)], "id long, y int, a double")
    test = spark.createDataFrame([(10, 1, 1.5)], "id long, y int, a double")
    clf = m.KNNClassifier(train, ["a"], "y", "id", k=4)
    r = clf.score(test, "id", "y").first()
    assert r["p_1"] == 0.5 and r["predicted"] == 0


def test_logistic_beats_majority(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=400)
    y = (x + rng.normal(scale=0.5, size=400) > 0.8).astype(int)
    df = spark.createDataFrame([(i, int(v), float(a)) for i, (v, a) in enumerate(zip(y, x))], "id long, y int, a double")
    model = m.logistic_regression(df, ["a"], "y")
    s = model.score(df, "id", "y")
    acc = s.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double"))).first()[0]
    assert acc > max(y.mean(), 1 - y.mean())
    assert s.filter(F.abs(F.col("p_0") + F.col("p_1") - 1) > 1e-12).count() == 0


def test_io_helpers(spark, tmp_path):
    from tabular_insights.sources import io
    p = tmp_path / "x.csv"
    # Made-up rows for the test, with a blank first header and missing-value tokens.
    p.write_text(",a,b\n1,NA,2\n2,3,\n")
    df = io.read_csv(spark, str(p))
    assert df.columns == ["_c0", "a", "b"]
    assert [tuple(r) for r in df.collect()] == [("1", None, "2"), ("2", "3", None)]
    t = spark.createDataFrame([(1,), (2,), (7,)], "k int")
    stored = io.write_list_partitioned(t, "k", {"low": [1, 2], "high": [7]}, str(tmp_path / "t"))
    assert sorted(r["partition_name"] for r in stored.collect()) == ["high", "low", "low"]
    with pytest.raises(Exception):
        io.write_list_partitioned(spark.createDataFrame([(9,)], "k int"), "k", {"low": [1]}, str(tmp_path / "u"))
    cat = fx.as_categorical(spark.createDataFrame([(10,), (1,), (3,)], "d int"), ["d"])
    assert cat.schema["d"].metadata["levels"] == ["1", "3", "10"]


def test_knn_scores_rows_keyed_differently(spark):
    train = spark.createDataFrame([(1, 0, 0.0), (2, 1, 1.0), (3, 1, 2.0)], "_rid long, y int, a double")
    test = spark.createDataFrame([(10, 1, 1.9)], "_rk long, y int, a double")
    r = m.KNNClassifier(train, ["a"], "y", "_rid", k=1).score(test, "_rk", "y").first()
    assert r["_rk"] == 10 and r["p_1"] == 1.0


def test_histogram_bins_hold_their_own_edges(spark):
    from tabular_insights.operators.profile import histogram
    values = [11.0 + 0.28 * i for i in range(51)] + [18.0, 25.0]
    out = histogram(spark.createDataFrame([("all", "x", v) for v in values], "grp string, column_name string, value double"))
    for r in out.collect():
        inside = sum(r["lower"] <= v and (v < r["upper"] or r["bin"] == 49) for v in values)
        assert r["count"] == inside


def test_chi_square_ignores_a_class_without_values(spark):
    from tabular_insights.operators.hypothesis import chi_square_test
    rows = [("a", "x", 0), ("b", "x", 0), ("a", "y", 1), ("b", "z", 2), ("a", "z", 2)] + [(None, "z", 1)] * 3
    out = {r["column_name"]: r for r in chi_square_test(
        spark.createDataFrame([(None if c == 1 else a, b, c) for a, b, c in rows], "p string, q string, c int"), ["p", "q"], "c").collect()}
    assert out["p"]["dof"] == 1 and out["q"]["dof"] == 4 and out["p"]["p_value"] is not None


def test_shapiro_wilk_p_value_stays_above_zero():
    from tabular_insights.operators.hypothesis import shapiro_wilk_p
    assert 0 < shapiro_wilk_p(0.6, 400) < 1e-20


def test_unknown_scooter_fails_plans_that_use_only_its_key(spark):
    import datetime
    from decimal import Decimal
    from tabular_insights.plans.sales import scooter_dimension
    # A made-up scooter that has no partition.
    products = spark.createDataFrame([(99, "Made Up", "scooter", Decimal("1.00"), datetime.datetime(2020, 1, 1))],
                                     "product_id bigint, model string, product_type string, base_msrp decimal(18,2), production_start_date timestamp_ntz")
    with pytest.raises(Exception, match="without a partition"):
        scooter_dimension(products).select("product_id").collect()


def test_smote_searches_neighbours_once(spark):
    rows = [(i, float(i % 11), i % 3, int(i % 5 == 0)) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, x double, c int, y int")
    out = smote(df, ["x", "c"], "y", "id", categorical=["c"])
    assert "MapInPandas" not in out._jdf.queryExecution().toString()
    assert {r["y"]: r["count"] for r in out.groupBy("y").count().collect()} == {0: 160, 1: 160}
