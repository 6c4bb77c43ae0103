"""Forests: whole trees, and splits found over blocks of rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabular_insights.operators import forest as fo


@pytest.fixture(scope="module")
def made_up_rows(spark):
    """Rows made up for the test: the class follows a and b, c is noise and d never varies."""
    rng = np.random.default_rng(0)
    x = np.round(rng.normal(size=(600, 3)), 2)
    y = (x[:, 0] + x[:, 1] ** 2 > 0.7).astype(int)
    rows = [(i, *map(float, r), 1.0, int(t)) for i, (r, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, d double, y int").cache()


FEATURES = ["a", "b", "c", "d"]


def test_whole_trees_fit_every_training_row(made_up_rows):
    forest = fo.grow_forest(made_up_rows, FEATURES, "y", 3, fo.Growth(tried=2, bootstrap=False))
    scored = forest.score(made_up_rows, "id", "y").collect()
    assert sorted(r["id"] for r in scored) == list(range(600))
    assert all(r["p_1"] == r["actual"] == r["predicted"] for r in scored)
    importances = forest.importances()
    assert importances.sum() == pytest.approx(1) and importances[3] == 0 and min(importances[:2]) > importances[2]


def test_small_nodes_change_no_tree_that_tries_all_features(made_up_rows):
    how = fo.Growth(tried=4, seed=3)
    whole, cut = (fo.grow_forest(made_up_rows, FEATURES, "y", 5, how, node_rows=n) for n in (10_000, 60))
    assert len(whole.crowns[0].feature) == 1 and len(cut.crowns[0].feature) > 5
    assert cut.parts.agg(F.sum("rows")).first()[0] == whole.parts.agg(F.sum("rows")).first()[0] == 5 * 600
    assert cut.base_value() == pytest.approx(whole.base_value())
    a, b = (f.importances() for f in (whole, cut))
    assert np.allclose(a, b, atol=0.05)


def test_constant_features_end_in_one_leaf(spark):
    rows = spark.range(500).select("id", F.lit(1.0).alias("a"), (F.col("id") % 4 == 0).cast("int").alias("y"))
    forest = fo.grow_forest(rows, ["a"], "y", 2, fo.Growth(tried=1, bootstrap=False), node_rows=50)
    assert {r["p_1"] for r in forest.score(rows, "id", "y").collect()} == {0.25}


def test_draws_do_not_depend_on_partitions(made_up_rows):
    grown = [fo.grow_forest(rows, FEATURES, "y", 4, fo.Growth(tried=2)) for rows in (made_up_rows, made_up_rows.repartition(7))]
    a, b = (sorted(f.score(made_up_rows, "id", "y").collect()) for f in grown)
    assert a == b


def test_trees_are_grown_in_many_tasks_however_small_their_rows(made_up_rows):
    forest = fo.grow_forest(made_up_rows, FEATURES, "y", 12, fo.Growth(tried=2))
    filled = forest.parts.groupBy(F.spark_partition_id()).count().count()
    assert filled > 4


@pytest.mark.parametrize("node_rows", [10_000, 60])
def test_flat_trees_score_like_the_forest_and_keep_their_leaf_sizes(made_up_rows, node_rows):
    how = fo.Growth(tried=4, bootstrap=False, max_depth=9, leaf_sizes=(1, 20))
    forest = fo.grow_forest(made_up_rows, FEATURES, "y", 2, how, node_rows=node_rows)
    trees, p1 = forest.flat_trees(), np.zeros(600)
    x = made_up_rows.orderBy("id").select(*FEATURES).toPandas().to_numpy()
    for tree, least in zip(trees, how.leaf_sizes):
        assert tree["rows"][0] == 600 and tree["rows"].min() >= least
        at = np.zeros(600, dtype=int)
        for _ in range(9):
            right = x[np.arange(600), tree["feature"][at]] > tree["threshold"][at]
            at = np.where(tree["left"][at] < 0, at, np.where(right, tree["right"][at], tree["left"][at]))
        assert (tree["left"][at] < 0).all()
        assert np.array_equal(np.bincount(at, minlength=len(tree["rows"]))[tree["left"] < 0], tree["rows"][tree["left"] < 0])
        p1 += tree["p1"][at] / 2
    scored = forest.score(made_up_rows, "id", "y").orderBy("id").toPandas()
    assert np.allclose(scored["p_1"], p1)
    assert trees[0]["rows"].min() < 20
