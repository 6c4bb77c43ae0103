"""Binary classifiers with one scoring interface.

Every model scores a DataFrame into (id, actual, p_0, p_1, predicted) with
``predicted = 1`` when ``p_1 > 0.5``.  Single trees, logistic regression,
multinomial naive Bayes and the perceptron are MLlib estimators; forests are
grown by ``forest``.  Gaussian naive Bayes and linear discriminant analysis
are built from class moments computed by Spark aggregates (their fitted state
is a few numbers per feature) and score with column expressions.  The
neighbour classifier uses the exact neighbour search.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression, MultilayerPerceptronClassifier,
                                       NaiveBayes)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .forest import Forest, Growth, grow_forest
from .neighbours import nearest

SCORED_SCHEMA = ["actual", "p_0", "p_1", "predicted"]
MAX_TREE_DEPTH = 30


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def _scored(df: DataFrame, id_col: str, label: str, p1: Column) -> DataFrame:
    p1 = F.least(F.greatest(p1.cast("double"), F.lit(0.0)), F.lit(1.0))
    return df.select(F.col(id_col), F.col(label).cast("int").alias("actual"), (1 - p1).alias("p_0"),
                     p1.alias("p_1"), (p1 > 0.5).cast("int").alias("predicted"))


class SparkClassifier:
    """A fitted MLlib classifier and the feature columns it reads."""

    def __init__(self, model, features: Sequence[str]):
        self.model = model
        self.features = list(features)

    def probability(self, df: DataFrame) -> DataFrame:
        """Rows with ``_p1`` added.

        Only the probability column is produced, so the model is evaluated
        once per row (raw scores and predictions would each evaluate it again).
        """
        model = self.model.copy()
        model.setPredictionCol("")
        if model.hasParam("rawPredictionCol"):
            model.setRawPredictionCol("")
        out = model.transform(assemble(df, self.features))
        # A model fitted on rows of class 0 only has a one-element probability vector.
        p1 = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
        return out.withColumn("_p1", p1).drop("features", "probability")

    def score(self, df: DataFrame, id_col: str, label: str) -> DataFrame:
        return _scored(self.probability(df), id_col, label, F.col("_p1"))

    def importances(self) -> np.ndarray:
        """Each feature's share of a tree model's impurity decrease."""
        return self.model.featureImportances.toArray()


def _spread(df: DataFrame) -> DataFrame:
    """Give a fit of many passes at least one partition per core; a large table already has more."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def _fit(estimator, train: DataFrame, features: Sequence[str], label: str, weight: str | None = None):
    data = assemble(train.withColumn("_label", F.col(label).cast("double")), features)
    est = estimator.setFeaturesCol("features").setLabelCol("_label")
    if weight:
        est = est.setWeightCol(weight)
    return SparkClassifier(est.fit(data), features)


def decision_tree(train: DataFrame, features: Sequence[str], label: str, max_depth: int = MAX_TREE_DEPTH,
                  min_leaf: int = 1, min_split: int = 2, seed: int = 1, max_bins: int = 256,
                  weight: str | None = None) -> SparkClassifier:
    """Gini tree.  A minimum split size is approximated by max(min_leaf, ceil(min_split / 2)) per child."""
    est = DecisionTreeClassifier(maxDepth=min(max_depth, MAX_TREE_DEPTH), maxBins=max_bins, impurity="gini",
                                 minInstancesPerNode=max(min_leaf, math.ceil(min_split / 2)), seed=seed)
    return _fit(est, train, features, label, weight)


def random_forest(train: DataFrame, features: Sequence[str], label: str, n_trees: int = 500, max_depth: int | None = None,
                  min_leaf: int = 1, min_split: int = 2, seed: int = 1, subset: str = "sqrt", bootstrap: bool = True) -> Forest:
    """Bootstrap forest without a depth limit of its own; ``subset='all'`` makes it bagged trees."""
    tried = len(features) if subset == "all" else math.ceil(math.sqrt(len(features)))
    return grow_forest(train, features, label, n_trees, Growth(tried, seed, bootstrap, min_leaf, min_split, max_depth))


def logistic_regression(train: DataFrame, features: Sequence[str], label: str, reg: float = 0.0,
                        l1_ratio: float = 0.0, weight: str | None = None, max_iter: int = 200,
                        standardize: bool = True, tol: float = 1e-9) -> SparkClassifier:
    """Maximum-likelihood logistic regression with intercept (penalised when ``reg > 0``)."""
    est = LogisticRegression(regParam=reg, elasticNetParam=l1_ratio, maxIter=max_iter, family="binomial",
                             standardization=standardize, tol=tol)
    return _fit(est, train, features, label, weight)


def penalized_logistic(train: DataFrame, features: Sequence[str], label: str, c: float, penalty: str = "l2",
                       n_rows: int | None = None) -> SparkClassifier:
    """L1 or L2 logistic regression with inverse strength ``c`` (regParam = 1 / (c * n))."""
    n = n_rows if n_rows is not None else train.count()
    return logistic_regression(train, features, label, reg=1.0 / (c * n), l1_ratio=1.0 if penalty == "l1" else 0.0,
                               standardize=False, max_iter=100, tol=1e-6)


def multinomial_nb(train: DataFrame, features: Sequence[str], label: str, alpha: float = 0.01) -> SparkClassifier:
    return _fit(NaiveBayes(modelType="multinomial", smoothing=alpha), train, features, label)


def neural_network(train: DataFrame, features: Sequence[str], label: str, hidden: Sequence[int] = (2,),
                   max_iter: int = 1000, seed: int = 1) -> SparkClassifier:
    """Perceptron with logistic hidden units and a two-class softmax output, fitted by L-BFGS."""
    est = MultilayerPerceptronClassifier(layers=[len(features), *hidden, 2], solver="l-bfgs", maxIter=max_iter,
                                         seed=seed, tol=1e-9)
    return _fit(est, _spread(train.select(*features, label)), features, label)


class ExpressionModel:
    """A model whose class-1 probability is a column expression."""

    def __init__(self, p1: Column, features: Sequence[str], params: dict):
        self.p1 = p1
        self.features = list(features)
        self.params = params

    def probability(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_p1", self.p1)

    def score(self, df: DataFrame, id_col: str, label: str) -> DataFrame:
        return _scored(df, id_col, label, self.p1)


def gaussian_nb(train: DataFrame, features: Sequence[str], label: str, var_smoothing: float = 1e-9,
                moments: dict | None = None) -> ExpressionModel:
    """Gaussian naive Bayes from per-class means and population variances.

    Every variance is increased by ``var_smoothing`` times the largest
    feature variance of the training rows.  ``moments`` from
    ``class_moments`` can be passed to refit many smoothing values cheaply.
    """
    m = moments or class_moments(train, features, label)
    eps = var_smoothing * m["max_var"]
    jll = {}
    for cls in (0, 1):
        prior = m["count"][cls] / m["n"] if m["n"] else 0.0
        terms = [F.lit(math.log(prior) if prior > 0 else -1e300)]
        for c in features:
            mu, var = m["mean"][cls][c], max(m["var"][cls][c] + eps, 1e-300)
            terms.append(F.lit(-0.5 * math.log(2 * math.pi * var)) -
                         (F.col(c).cast("double") - F.lit(mu)) ** 2 / F.lit(2 * var))
        jll[cls] = sum(terms[1:], terms[0])
    p1 = 1 / (1 + F.exp(F.least(jll[0] - jll[1], F.lit(700.0))))
    return ExpressionModel(p1, features, {"var_smoothing": var_smoothing})


def class_moments(train: DataFrame, features: Sequence[str], label: str) -> dict:
    """Per-class counts, means and population variances, plus the largest overall variance."""
    g = train.groupBy(label).agg(F.count(F.lit(1)).alias("_n"),
                                 *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in features],
                                 *[F.var_pop(F.col(c).cast("double")).alias(f"v_{c}") for c in features]).collect()
    overall = train.agg(*[F.var_pop(F.col(c).cast("double")).alias(c) for c in features]).first()
    out = {"count": {}, "mean": {}, "var": {}, "n": 0,
           "max_var": max([overall[c] or 0.0 for c in features] or [0.0])}
    for r in g:
        cls = int(r[label])
        out["count"][cls] = r["_n"]
        out["n"] += r["_n"]
        out["mean"][cls] = {c: r[f"m_{c}"] for c in features}
        out["var"][cls] = {c: r[f"v_{c}"] or 0.0 for c in features}
    for cls in (0, 1):
        # A class absent from the rows gets zero prior weight.
        if cls not in out["count"]:
            out["count"][cls] = 0
            out["mean"][cls] = {c: 0.0 for c in features}
            out["var"][cls] = {c: 1.0 for c in features}
    return out


def linear_discriminant(train: DataFrame, features: Sequence[str], label: str) -> ExpressionModel:
    """Two-class linear discriminant with pooled covariance (divisor n - 2).

    w = pinv(S) (m1 - m0), b = -w.(m0 + m1) / 2 + ln(n1 / n0); p_1 = sigmoid(w.x + b).
    Class means and cross-products come from one aggregation; the d x d solve
    runs on the driver (d is the feature count).
    """
    feats = list(features)
    d = len(feats)
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(feats)]
    aggs += [F.sum(F.col(a).cast("double") * F.col(b).cast("double")).alias(f"p{i}_{j}")
             for i, a in enumerate(feats) for j, b in enumerate(feats) if j >= i]
    rows = {int(r[label]): r for r in train.groupBy(label).agg(*aggs).collect()}
    n0, n1 = rows[0]["_n"], rows[1]["_n"]
    scatter = np.zeros((d, d))
    means = {}
    for cls, r in rows.items():
        n = r["_n"]
        s = np.array([r[f"s{i}"] for i in range(d)])
        p = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                p[i, j] = p[j, i] = r[f"p{i}_{j}"]
        mu = s / n
        means[cls] = mu
        scatter += p - n * np.outer(mu, mu)
    cov = scatter / (n0 + n1 - 2)
    w = np.linalg.pinv(cov) @ (means[1] - means[0])
    b = -w @ (means[0] + means[1]) / 2 + math.log(n1 / n0)
    z = sum((F.lit(float(wi)) * F.col(c).cast("double") for wi, c in zip(w, feats)), F.lit(float(b)))
    p1 = 1 / (1 + F.exp(-z))
    return ExpressionModel(p1, feats, {"w": w.tolist(), "b": float(b)})


class KNNClassifier:
    """Majority vote of the k nearest training rows (Euclidean); a tie goes to class 0."""

    def __init__(self, train: DataFrame, features: Sequence[str], label: str, id_col: str, k: int = 5):
        self.train, self.features, self.label, self.id_col, self.k = train, list(features), label, id_col, k

    def votes(self, df: DataFrame, ks: Sequence[int] | None = None, query_id: str | None = None) -> DataFrame:
        """Share of class 1 among the nearest k for each k in ``ks`` (one search for all).

        Query rows are keyed by ``query_id`` (default: the training key column name).
        """
        ks = list(ks or [self.k])
        kmax = max(ks)
        q = df.select(F.col(query_id or self.id_col).alias("_q"), *self.features)
        r = self.train.select(F.col(self.id_col).alias("_r"), *self.features, F.col(self.label).alias("_y"))
        nb = nearest(q, r, "_q", "_r", self.features, kmax)
        j = nb.join(r.select(F.col("_r").alias("neighbour_id"), "_y"), "neighbour_id")
        return j.groupBy("_q").agg(*[F.avg(F.when(F.col("neighbour_rank") <= k, F.col("_y"))).alias(f"k{k}")
                                     for k in ks])

    def score(self, df: DataFrame, id_col: str, label: str) -> DataFrame:
        v = self.votes(df, query_id=id_col)
        j = df.join(v.withColumnRenamed("_q", id_col), id_col)
        return _scored(j, id_col, label, F.col(f"k{self.k}"))
