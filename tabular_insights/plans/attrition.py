"""Attrition modelling: the modelling table, prepared feature sets, rebalanced
training rows, the model families, their scored test rows and explanations.

Every step is a Spark job over the employee feature table.  Fitted state that
reaches the driver is small: lambdas, bounds, levels, model parameters.
Features are fitted on training rows only and resampling happens after the
split, so test rows never inform a fit.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import features as fx
from ..operators.neighbours import knn_impute
from ..operators.relational import attach_predictions
from ..operators.sampling import smote, undersample, undersample_rows
from ..workspace import source_fingerprint, staged_table, store_table, work_path
from .workforce import CATEGORICAL_FEATURES, ID, LABEL, employee_feature_frame, source_paths


DROPPED_COLUMNS = ["EmployeeCount", "Over18", "StandardHours", "MonthlyIncome"]
COLLINEAR_DROP = "YearsWithCurrManager"
MODEL_COLUMNS = ["EmployeeID", "Age", "Attrition", "BusinessTravel", "Department", "DistanceFromHome", "Education",
                 "EducationField", "Gender", "JobLevel", "JobRole", "MaritalStatus", "NumCompaniesWorked",
                 "PercentSalaryHike", "StockOptionLevel", "TotalWorkingYears", "TrainingTimesLastYear",
                 "YearsAtCompany", "YearsSinceLastPromotion", "AvgHrs", "WkDays", "EnvironmentSatisfaction",
                 "JobSatisfaction", "WorkLifeBalance", "JobInvolvement", "PerformanceRating", "MonthlyIncomeCAD"]
SKEWED_FEATURES = ["YearsSinceLastPromotion", "MonthlyIncomeCAD", "DistanceFromHome", "YearsAtCompany",
                   "TotalWorkingYears", "NumCompaniesWorked", "AvgHrs", "PercentSalaryHike", "TrainingTimesLastYear"]
FEATURES = [c for c in MODEL_COLUMNS if c not in (ID, LABEL)]
NUMERIC_FEATURES = [c for c in FEATURES if c not in CATEGORICAL_FEATURES]


def model_table_plan(features: DataFrame, k: int = 5) -> DataFrame:
    """Drop unused columns, fill gaps from the k nearest employees, truncate, drop the collinear column."""
    kept = features.drop(*DROPPED_COLUMNS)
    cols = [c for c in kept.columns if c != ID]
    filled = knn_impute(kept, cols, ID, k)
    out = filled.select(ID, *[F.col(c).cast("double") if c == "AvgHrs" else F.col(c).cast("int").alias(c)
                              for c in cols])
    return out.drop(COLLINEAR_DROP).select(*MODEL_COLUMNS)


def _scope(spark: SparkSession, data_dir: str) -> tuple:
    """Memo scope: the Spark application and the version of the source files."""
    return (spark.sparkContext.applicationId, source_fingerprint(spark, source_paths(data_dir)))


def model_table(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The modelling table as a stage table."""
    return staged_table(spark, "model_table", source_paths(data_dir),
                        lambda: model_table_plan(employee_feature_frame(spark, data_dir, work_dir)), work_dir)


def attrition_model_table(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write a new version of the modelling table under the work folder and return it."""
    return store_table(model_table(spark, data_dir, work_dir), work_path(spark, "attrition", "model_table",
                                                                          work_dir=work_dir))


# ------------------------------------------------------------------ split
def split_table(spark: SparkSession, data_dir: str, seed: int = 1, work_dir: str | None = None) -> DataFrame:
    """The modelling table with a seeded, stratified 70/30 'split' column (stage table)."""
    return staged_table(spark, f"model_split_{seed}", source_paths(data_dir),
                        lambda: fx.stratified_split(model_table(spark, data_dir, work_dir), ID, LABEL, 0.3, seed),
                        work_dir)


def attrition_stratified_split(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """EmployeeID, Attrition and 'train' or 'test'."""
    return split_table(spark, data_dir, seed).select(ID, LABEL, "split")


# ------------------------------------------------------- feature sets
def yeo_johnson_lambdas(spark: SparkSession, data_dir: str) -> dict[str, float]:
    """Lambdas of the skewed features, fitted on the modelling table (cached per source version)."""
    key = ("yj", _scope(spark, data_dir))
    if key not in _MEMO:
        _MEMO[key] = fx.fit_yeo_johnson(model_table(spark, data_dir), SKEWED_FEATURES)
    return _MEMO[key]


_MEMO: dict = {}


def with_yeo_johnson(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    out, _ = fx.apply_yeo_johnson(df, yeo_johnson_lambdas(spark, data_dir))
    return out


def yeo_johnson_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised Yeo-Johnson values of the skewed features, one row per employee."""
    out = with_yeo_johnson(spark, data_dir, model_table(spark, data_dir))
    return out.select(ID, *[f"{c}_Trans" for c in SKEWED_FEATURES])


def category_levels(spark: SparkSession, data_dir: str) -> dict[str, list]:
    key = ("levels", _scope(spark, data_dir))
    if key not in _MEMO:
        _MEMO[key] = fx.sorted_levels(model_table(spark, data_dir), CATEGORICAL_FEATURES)
    return _MEMO[key]


def attrition_indicators(spark: SparkSession, data_dir: str, drop_first: bool = True) -> DataFrame:
    """Long indicators: one row per employee and kept level of each categorical column."""
    levels = category_levels(spark, data_dir)
    mt = model_table(spark, data_dir)
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(f"{c}_{fx.level_text(v)}").alias("indicator_name"),
                        F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias("value"))
               for c, lv in levels.items() for v in (lv[1:] if drop_first else lv)]
    return mt.select(ID, F.explode(F.array(*entries)).alias("e")).select(ID, "e.*")


def attrition_min_max_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every modelling feature scaled to [0, 1], long form."""
    mt = model_table(spark, data_dir)
    scaled = fx.min_max_scale(mt, FEATURES)
    return scaled.unpivot([ID], FEATURES, "column_name", "scaled")


def logistic_frame(spark: SparkSession, data_dir: str, scaled: bool = True) -> tuple[DataFrame, list[str]]:
    """Split modelling rows with the logistic feature set: Yeo-Johnson values in place of the
    skewed columns, the other numeric columns, indicators without each first level; min-max
    scaled unless ``scaled`` is false."""
    base = with_yeo_johnson(spark, data_dir, split_table(spark, data_dir))
    base, ind = fx.one_hot(base, category_levels(spark, data_dir), drop_first=True)
    feats = [f"{c}_Trans" for c in SKEWED_FEATURES] + [c for c in NUMERIC_FEATURES if c not in SKEWED_FEATURES] + ind
    if scaled:
        base = fx.apply_min_max(base, fx.fit_min_max(base, feats))
    return base.select(ID, LABEL, "split", *[F.col(c).cast("double") for c in feats]), feats


def gaussian_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    base = with_yeo_johnson(spark, data_dir, split_table(spark, data_dir))
    feats = [f"{c}_Trans" for c in SKEWED_FEATURES] + [c for c in NUMERIC_FEATURES if c not in SKEWED_FEATURES]
    return base.select(ID, LABEL, "split", *[F.col(c).cast("double") for c in feats]), feats


def multinomial_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str], list[str]]:
    base = with_yeo_johnson(spark, data_dir, split_table(spark, data_dir))
    base, ind = fx.one_hot(base, category_levels(spark, data_dir), drop_first=False)
    numeric = [f"{c}_Trans" for c in SKEWED_FEATURES] + [c for c in NUMERIC_FEATURES if c not in SKEWED_FEATURES]
    return base.select(ID, LABEL, "split", *[F.col(c).cast("double") for c in numeric + ind]), numeric + ind, ind


def tree_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    return split_table(spark, data_dir).select(ID, LABEL, "split", *FEATURES), list(FEATURES)


# ---------------------------------------------------------- rebalancing
def rebalanced(spark: SparkSession, data_dir: str, kind: str, seed: int = 1, k: int = 5) -> tuple[DataFrame, list[str]]:
    """Training rows of a feature set after oversampling (SMOTE, or SMOTE-NC for trees), as a stage table."""
    frames = {
        "tree": lambda: tree_frame(spark, data_dir),
        "logistic": lambda: logistic_frame(spark, data_dir, True),
        "logistic_unscaled": lambda: logistic_frame(spark, data_dir, False),
        "gaussian": lambda: gaussian_frame(spark, data_dir),
        "multinomial": lambda: multinomial_frame(spark, data_dir)[:2],
        "scaled_all": lambda: scaled_frame(spark, data_dir),
    }
    df, feats = frames[kind]()
    cats = [c for c in CATEGORICAL_FEATURES] if kind == "tree" else []

    def build():
        train = df.filter(F.col("split") == "train").drop("split")
        return smote(train, feats, LABEL, ID, k=k, seed=seed, categorical=cats)

    return staged_table(spark, f"rebalanced_{kind}_{seed}_{k}", source_paths(data_dir), build), feats


def scaled_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    base = split_table(spark, data_dir)
    scaled = fx.apply_min_max(base, fx.fit_min_max(model_table(spark, data_dir), FEATURES))
    return scaled.select(ID, LABEL, "split", *[F.col(c).cast("double") for c in FEATURES]), list(FEATURES)


def attrition_smote(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Training rows plus synthetic leavers over the scaled features (alphabetical array)."""
    rows, feats = rebalanced(spark, data_dir, "scaled_all", seed)
    order = sorted(feats)
    return rows.select(ID, "synthetic", F.col(LABEL).cast("int"), F.array(*[F.col(c) for c in order]).alias("features"))


def attrition_smote_nc(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Training rows plus synthetic leavers for mixed numeric and categorical features."""
    rows, feats = rebalanced(spark, data_dir, "tree", seed)
    numeric = sorted(c for c in feats if c not in CATEGORICAL_FEATURES)
    cats = sorted(CATEGORICAL_FEATURES)
    return rows.select(ID, "synthetic", F.col(LABEL).cast("int"),
                       F.array(*[F.col(c).cast("double") for c in numeric]).alias("numeric"),
                       F.array(*[F.col(c).cast("int") for c in cats]).alias("categorical"))


def attrition_undersample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """The smaller class in full and as many seeded rows of the larger class."""
    train = split_table(spark, data_dir).filter(F.col("split") == "train")
    return undersample(train, LABEL, ID, seed).select(ID, F.col(LABEL).cast("int"))


def rebalance_rows(train: DataFrame, features, label: str, id_col: str, categorical=(), ratio: float = 1.0,
                   seed: int = 1) -> DataFrame:
    """Oversample the minority to ``ratio`` times the majority, then undersample the majority to match."""
    over = smote(train, features, label, id_col, seed=seed, categorical=categorical, ratio=ratio)
    return undersample_rows(over, label, seed)


def attrition_rebalance(spark: SparkSession, data_dir: str, ratio: float = 1.0, seed: int = 1) -> DataFrame:
    """Class counts and shares of the training rows before and after rebalancing."""
    df, feats = scaled_frame(spark, data_dir)
    train = df.filter(F.col("split") == "train").drop("split")
    after = rebalance_rows(train, feats, LABEL, ID, ratio=ratio, seed=seed)
    from ..operators.aggregates import class_balance
    b = class_balance(train, LABEL, "attrition").withColumn("stage", F.lit("before"))
    a = class_balance(after, LABEL, "attrition").withColumn("stage", F.lit("after"))
    return b.unionByName(a).select("stage", F.col("attrition").cast("int"), F.col("count").cast("bigint"), "share")


# ----------------------------------------------------------------- models
def _memo(key, build):
    if key not in _MEMO:
        _MEMO[key] = build()
    return _MEMO[key]


def train_test(spark: SparkSession, data_dir: str, kind: str, rebalance: bool = True):
    """(fit rows, test rows, features) of a feature set; fit rows are rebalanced unless asked otherwise."""
    frames = {"tree": tree_frame, "logistic": lambda s, d: logistic_frame(s, d, True),
              "logistic_unscaled": lambda s, d: logistic_frame(s, d, False), "gaussian": gaussian_frame,
              "multinomial": lambda s, d: multinomial_frame(s, d)[:2]}
    df, feats = frames[kind](spark, data_dir)
    test = df.filter(F.col("split") == "test").drop("split")
    if rebalance:
        fit_rows, _ = rebalanced(spark, data_dir, kind)
    else:
        fit_rows = df.filter(F.col("split") == "train").drop("split")
    return fit_rows, test, feats


def fitted(spark: SparkSession, data_dir: str, name: str):
    """A fitted model variant with its fit rows and test rows (memoised per source version)."""
    from ..operators import models as m
    key = ("model", name, _scope(spark, data_dir))

    def build():
        if name in ("tree", "tree_raw"):
            fit_rows, test, feats = train_test(spark, data_dir, "tree", rebalance=(name == "tree"))
            return m.decision_tree(fit_rows, feats, LABEL, seed=1), fit_rows, test
        if name in ("forest", "forest_raw"):
            fit_rows, test, feats = train_test(spark, data_dir, "tree", rebalance=(name == "forest"))
            return m.random_forest(fit_rows, feats, LABEL, n_trees=500, seed=1), fit_rows, test
        if name == "multinomial_nb":
            fit_rows, test, feats = train_test(spark, data_dir, "multinomial")
            ind = multinomial_frame(spark, data_dir)[2]
            return m.multinomial_nb(fit_rows, ind, LABEL, alpha=0.01), fit_rows, test
        if name == "gaussian_nb":
            fit_rows, test, feats = train_test(spark, data_dir, "gaussian")
            return m.gaussian_nb(fit_rows, feats, LABEL), fit_rows, test
        if name in ("logistic", "logistic_unscaled"):
            fit_rows, test, feats = train_test(spark, data_dir, name)
            return m.logistic_regression(fit_rows, feats, LABEL), fit_rows, test
        if name == "knn":
            fit_rows, test, feats = train_test(spark, data_dir, "logistic")
            keyed = fit_rows.withColumn("_rid", _row_key(fit_rows))
            return m.KNNClassifier(keyed, feats, LABEL, "_rid", 5), fit_rows, test
        raise KeyError(name)

    return _memo(key, build)


def _row_key(df: DataFrame):
    """A stable numeric key for fit rows, including synthetic rows without an id.

    Original rows keep their id; synthetic rows get a negative key from a hash
    of their values, which is reproducible and independent of partitioning;
    equal rows are numbered, so no two share a key.
    """
    vals = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns if c != ID]
    h = F.conv(F.substring(F.md5(F.concat_ws("|", *vals)), 1, 15), 16, 10).cast("long")
    return F.when(F.col(ID).isNotNull(), F.col(ID)).otherwise(-h - F.row_number().over(Window.partitionBy(F.col(ID), h).orderBy(h)))


def _scored_test(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    model, _, test = fitted(spark, data_dir, name)
    if name == "knn":
        return model.score(test.withColumnRenamed(ID, "_rid"), "_rid", LABEL).withColumnRenamed("_rid", ID)
    return model.score(test, ID, LABEL)


def attrition_decision_tree(spark: SparkSession, data_dir: str, rebalanced_rows: bool = True) -> DataFrame:
    """Unlimited-depth Gini tree on codes as numbers; scored held-out employees."""
    return _scored_test(spark, data_dir, "tree" if rebalanced_rows else "tree_raw")


def attrition_random_forest(spark: SparkSession, data_dir: str, rebalanced_rows: bool = True) -> DataFrame:
    """Forest of 500 bootstrap trees with sqrt(d) features per split; scored held-out employees."""
    return _scored_test(spark, data_dir, "forest" if rebalanced_rows else "forest_raw")


def attrition_multinomial_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes on all-level indicators of the categorical features."""
    return _scored_test(spark, data_dir, "multinomial_nb")


def attrition_gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes on the numeric features with Yeo-Johnson values."""
    return _scored_test(spark, data_dir, "gaussian_nb")


def attrition_scored_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out employees with their original values beside both naive Bayes models' predictions."""
    out = None
    for name in ("multinomial_nb", "gaussian_nb"):
        scored = attach_predictions(model_table(spark, data_dir), _scored_test(spark, data_dir, name), ID)
        rows = scored.select(F.lit(name).alias("model"), ID, *FEATURES, F.col("p_0").alias("Prob_No"), F.col("p_1").alias("Prob_Yes"),
                             F.col("predicted").alias("Predict"), F.col(LABEL).cast("int").alias(LABEL))
        out = rows if out is None else out.unionByName(rows)
    return out


def attrition_logistic(spark: SparkSession, data_dir: str, scaled: bool = True) -> DataFrame:
    """Unpenalised logistic regression on the prepared features, scaled or unscaled."""
    return _scored_test(spark, data_dir, "logistic" if scaled else "logistic_unscaled")


def attrition_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote of the five nearest rebalanced training rows on the scaled logistic features."""
    return _scored_test(spark, data_dir, "knn")


# -------------------------------------------------------------- explain
def attrition_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity-decrease importances of the fitted tree and forest."""
    from ..operators.explain import feature_importance
    return feature_importance(spark, {"tree": fitted(spark, data_dir, "tree")[0],
                                      "forest": fitted(spark, data_dir, "forest")[0]})


def attrition_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept, coefficients and odds ratios of the scaled, the unscaled and the best searched logistic model."""
    from ..operators.explain import logistic_terms
    rows = logistic_terms("logistic", fitted(spark, data_dir, "logistic")[0])
    rows += logistic_terms("logistic_unscaled", fitted(spark, data_dir, "logistic_unscaled")[0])
    rows += logistic_terms("logistic_search", search_best(spark, data_dir, "logistic"))
    df = spark.createDataFrame(rows, "model string, term string, coefficient double")
    return df.withColumn("odds_ratio", F.exp("coefficient"))


def attrition_tree_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaves of the fitted tree as rules, with the held-out employees and leavers reaching each."""
    from ..operators.explain import tree_segments
    model, _, test = fitted(spark, data_dir, "tree")
    return tree_segments(spark, model, test, LABEL)


def training_bin_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree importance of training count as a number and as a two-level bin, on all rows."""
    from ..operators import models as m
    from ..operators.relational import bin_threshold
    mt = model_table(spark, data_dir)
    binned = bin_threshold(mt, "TrainingTimesLastYear", [2], ["1", "2"], "TrainingTimesLastYear_Bin") \
        .withColumn("TrainingTimesLastYear_Bin", F.col("TrainingTimesLastYear_Bin").cast("double"))
    feats = FEATURES + ["TrainingTimesLastYear_Bin"]
    tree = m.decision_tree(binned, feats, LABEL, seed=1)
    imp = tree.model.featureImportances.toArray()
    return spark.createDataFrame([(f, float(v)) for f, v in zip(feats, imp)], "feature string, importance double")


# ------------------------------------------------------------ ensembles
def _keyed_fit_rows(spark: SparkSession, data_dir: str, kind: str, rebalance: bool = True):
    fit_rows, test, feats = train_test(spark, data_dir, kind, rebalance)
    return fit_rows.withColumn("_rk", _row_key(fit_rows)), test.withColumn("_rk", F.col(ID)), feats


def boosted(spark: SparkSession, data_dir: str, base: str = "tree", rounds: int = 100):
    from ..operators import models as m
    from ..operators.ensembles import real_adaboost
    key = ("boost", base, rounds, _scope(spark, data_dir))

    def build():
        kind = "tree" if base == "tree" else "logistic"
        fit_rows, test, feats = _keyed_fit_rows(spark, data_dir, kind)
        if base == "tree":
            def fit(df, w):
                return m.decision_tree(df, feats, LABEL, seed=1, weight=w)
        else:
            def fit(df, w):
                return m.logistic_regression(df, feats, LABEL, weight=w)
        return real_adaboost(fit_rows, "_rk", LABEL, fit, rounds), fit_rows, test

    return _memo(key, build)


def attrition_adaboost(spark: SparkSession, data_dir: str, base: str = "tree", rounds: int = 100) -> DataFrame:
    """Real AdaBoost of trees (default) or logistic models; scored held-out employees."""
    model, _, test = boosted(spark, data_dir, base, rounds)
    return model.score(test, "_rk", LABEL).withColumnRenamed("_rk", ID)


def bagged(spark: SparkSession, data_dir: str, base: str = "tree", members: int = 100):
    from ..operators import models as m
    from ..operators.ensembles import bagging
    key = ("bag", base, members, _scope(spark, data_dir))

    def build():
        fit_rows, test, feats = _keyed_fit_rows(spark, data_dir, "tree" if base == "tree" else "logistic")
        if base == "tree":
            return m.random_forest(fit_rows, feats, LABEL, n_trees=members, seed=1, subset="all"), fit_rows, test

        def fit(df, w):
            return m.logistic_regression(df, feats, LABEL, weight=w)
        return bagging(fit_rows, "_rk", fit, members, seed=1), fit_rows, test

    return _memo(key, build)


def attrition_bagging(spark: SparkSession, data_dir: str, base: str = "tree", members: int = 100) -> DataFrame:
    """Mean probability of members fitted on bootstrap samples; scored held-out employees."""
    model, _, test = bagged(spark, data_dir, base, members)
    return model.score(test, "_rk", LABEL).withColumnRenamed("_rk", ID)


# ----------------------------------------------------------------- search
SEARCH_FAMILIES = ("tree", "gaussian", "logistic", "knn")
SEARCH_SAMPLES = {"tree": 200, "forest": 200, "gaussian": None, "logistic": 50, "knn": None}
FAMILY_FRAME = {"tree": "tree", "forest": "tree", "gaussian": "gaussian", "logistic": "logistic", "knn": "logistic"}


def cv_folds(spark: SparkSession, data_dir: str, kind: str, folds: int = 10, seed: int = 1):
    """(resampled fit rows, evaluation rows) per fold; resampling happens inside each fold."""
    frames = {"tree": lambda: tree_frame(spark, data_dir), "logistic": lambda: logistic_frame(spark, data_dir, True),
              "gaussian": lambda: gaussian_frame(spark, data_dir)}
    df, feats = frames[kind]()
    train = df.filter(F.col("split") == "train").drop("split")
    key = ("folds", kind, folds, seed, _scope(spark, data_dir))

    def build():
        with_folds = staged_table(spark, f"cv_folds_{kind}_{folds}_{seed}", source_paths(data_dir),
                                  lambda: fx.stratified_folds(train, ID, LABEL, folds, seed))
        cats = list(CATEGORICAL_FEATURES) if kind == "tree" else []
        # With fewer training rows than folds some folds are empty; they are skipped.
        filled = {r["fold"] for r in with_folds.groupBy("fold").count().collect() if r["count"] > 0}

        def fold(f: int) -> tuple[DataFrame, DataFrame]:
            fit_rows = staged_table(
                spark, f"cv_fit_{kind}_{folds}_{seed}_{f}", source_paths(data_dir),
                lambda: smote(with_folds.filter(F.col("fold") != f).drop("fold"), feats, LABEL, ID,
                                  seed=seed, categorical=cats))
            fit_rows = fit_rows.withColumn("_rk", _row_key(fit_rows))
            eval_rows = with_folds.filter(F.col("fold") == f).drop("fold").withColumn("_rk", F.col(ID))
            return fit_rows, eval_rows

        with ThreadPoolExecutor(max_workers=8) as pool:
            return list(pool.map(fold, sorted(filled)))

    return _memo(key, build), feats


def _fitter(family: str, feats):
    from ..operators import models as m
    if family == "tree":
        return lambda df, s: m.random_forest(df, feats, LABEL, 1, s["max_depth"], s["min_leaf"], s["min_split"], seed=1,
                                             subset="all", bootstrap=False)
    if family == "forest":
        return lambda df, s: m.random_forest(df, feats, LABEL, s["n_trees"], s["max_depth"], s["min_leaf"],
                                             s["min_split"], seed=1)
    if family == "logistic":
        return lambda df, s: m.penalized_logistic(df, feats, LABEL, s["C"], s["penalty"], n_rows=s.get("_n"))
    if family == "gaussian":
        return lambda df, s: m.gaussian_nb(df, feats, LABEL, s["var_smoothing"])
    if family == "knn":
        return lambda df, s: m.KNNClassifier(df, feats, LABEL, "_rk", s["k"])
    raise KeyError(family)


def search_family(spark: SparkSession, data_dir: str, family: str, folds: int = 10, seed: int = 1,
                  n_iter: int | None = -1, parallelism: int = 16) -> DataFrame:
    """Cross-validated accuracy of the family's settings; refits the best on all training rows."""
    from ..operators import tuning as t
    spaces = {"tree": t.tree_space, "forest": t.forest_space, "gaussian": t.gaussian_space,
              "logistic": t.logistic_space, "knn": t.knn_space}
    n = SEARCH_SAMPLES[family] if n_iter == -1 else n_iter
    settings = t.sample_space(spaces[family](), n, seed)
    fold_rows, feats = cv_folds(spark, data_dir, FAMILY_FRAME[family], folds, seed)
    if family == "tree":
        scores = t.tree_scores(fold_rows, settings, feats, LABEL, parallelism)
    elif family == "gaussian":
        scores = t.gaussian_scores(fold_rows, settings, feats, LABEL, parallelism)
    elif family == "knn":
        scores = t.knn_scores(fold_rows, settings, feats, LABEL, "_rk", parallelism)
    elif family == "logistic":
        scores = t.logistic_scores(fold_rows, settings, feats, LABEL, lambda name, rows: staged_table(
            spark, f"joint_{name}_logistic_{folds}_{seed}", source_paths(data_dir), lambda: rows))
    else:
        scores = t.fit_and_score(fold_rows, settings, LABEL, _fitter(family, feats), parallelism)
    rows = t.ranked_rows(spark, family, settings, scores)
    best = settings[min(range(len(settings)), key=lambda i: (-scores[i][0], i))]
    fit_rows, _ = rebalanced(spark, data_dir, FAMILY_FRAME[family])
    _MEMO[("search_best", family, _scope(spark, data_dir))] = _fitter(family, feats)(
        fit_rows.withColumn("_rk", _row_key(fit_rows)), best)
    return rows


def attrition_hyperparameter_search(spark: SparkSession, data_dir: str, families=SEARCH_FAMILIES,
                                    folds: int = 10, seed: int = 1) -> DataFrame:
    """Ten-fold stratified search per model family, with each family's best refitted."""
    out = None
    for fam in families:
        r = search_family(spark, data_dir, fam, folds, seed)
        out = r if out is None else out.unionByName(r)
    return out


def search_best(spark: SparkSession, data_dir: str, family: str):
    key = ("search_best", family, _scope(spark, data_dir))
    if key not in _MEMO:
        search_family(spark, data_dir, family)
    return _MEMO[key]


# ------------------------------------------------------ vote, leaderboard
def voted(spark: SparkSession, data_dir: str):
    from ..operators.ensembles import AveragedModel
    key = ("vote", _scope(spark, data_dir))

    def build():
        fit_rows, test, _ = _keyed_fit_rows(spark, data_dir, "logistic")
        members = [fitted(spark, data_dir, "logistic")[0], search_best(spark, data_dir, "logistic"),
                   fitted(spark, data_dir, "knn")[0]]
        return AveragedModel(members, [2, 2, 1]), fit_rows, test

    return _memo(key, build)


def attrition_soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted (2, 2, 1) mean probability of the plain and the best searched logistic models and the
    neighbour vote."""
    model, _, test = voted(spark, data_dir)
    return model.score(test, "_rk", LABEL).withColumnRenamed("_rk", ID)


# Model variants compared by the leaderboard: (name, family).
LEADERBOARD = [
    ("tree_raw", "tree"), ("tree", "tree"), ("tree_search", "tree"), ("adaboost_tree", "tree"),
    ("bagging_tree", "tree"), ("forest_raw", "forest"), ("forest", "forest"),
    ("multinomial_nb", "naive_bayes"), ("gaussian_nb", "naive_bayes"), ("gaussian_search", "naive_bayes"),
    ("logistic", "logistic"), ("logistic_unscaled", "logistic"), ("logistic_search", "logistic"),
    ("adaboost_logistic", "logistic"), ("bagging_logistic", "logistic"),
    ("knn", "knn"), ("knn_search", "knn"), ("soft_vote", "vote"),
]


def variant(spark: SparkSession, data_dir: str, name: str):
    """(model, keyed fit rows, keyed test rows) of a leaderboard variant."""
    kinds = {"tree": "tree", "tree_raw": "tree", "forest": "tree", "forest_raw": "tree", "multinomial_nb": "multinomial",
             "gaussian_nb": "gaussian", "logistic": "logistic", "logistic_unscaled": "logistic_unscaled",
             "knn": "logistic"}
    if name in kinds:
        model, _, _ = fitted(spark, data_dir, name)
        fit_rows, test, _ = _keyed_fit_rows(spark, data_dir, kinds[name], rebalance=not name.endswith("_raw"))
        return model, fit_rows, test
    if name.endswith("_search"):
        fam = {"tree_search": "tree", "gaussian_search": "gaussian", "logistic_search": "logistic",
               "knn_search": "knn"}[name]
        model = search_best(spark, data_dir, fam)
        fit_rows, test, _ = _keyed_fit_rows(spark, data_dir, FAMILY_FRAME[fam])
        return model, fit_rows, test
    if name.startswith("adaboost_"):
        return boosted(spark, data_dir, name.split("_", 1)[1])
    if name.startswith("bagging_"):
        return bagged(spark, data_dir, name.split("_", 1)[1])
    if name == "soft_vote":
        return voted(spark, data_dir)
    raise KeyError(name)


def leaderboard_table(spark: SparkSession, data_dir: str, variants=LEADERBOARD) -> DataFrame:
    from ..operators import evaluation as ev
    frames = []
    for name, family in variants:
        model, fit_rows, test = variant(spark, data_dir, name)
        tr = model.score(fit_rows, "_rk", LABEL).withColumn("part", F.lit("train"))
        te = model.score(test, "_rk", LABEL).withColumn("part", F.lit("test"))
        frames.append(tr.unionByName(te).withColumn("model", F.lit(name)).withColumn("family", F.lit(family)))
    allm = frames[0]
    for f in frames[1:]:
        allm = allm.unionByName(f)
    allm = allm.cache()
    c = ev.confusion_counts(allm, by=["model", "family", "part"])
    train = c.filter("part = 'train'").select("model", F.col("accuracy").alias("train_accuracy"))
    test = c.filter("part = 'test'").select("model", "family", F.col("accuracy").alias("test_accuracy"),
                                            "precision", "recall", "f1")
    auc = ev.roc_auc(allm.filter("part = 'test'"), "p_1", by=["model"])
    order = spark.createDataFrame([(n, i) for i, (n, _) in enumerate(variants)], "model string, _order int")
    out = test.join(train, "model").join(auc, "model", "left").join(order, "model")
    from ..operators.relational import best_per_group
    out = best_per_group(out, ["family"], "auc", "_order", out="best_in_family")
    return out.select("model", "family", "train_accuracy", "test_accuracy",
                      F.round(F.col("train_accuracy") - F.col("test_accuracy"), 8).alias("gap"),
                      "precision", "recall", "f1", "auc", "best_in_family")


def attrition_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test accuracy, their gap, precision, recall, F1 and AUC per model, best per family."""
    return leaderboard_table(spark, data_dir)


# ------------------------------------------------------------------- SHAP
def attrition_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's contribution to each held-out employee's forest probability."""
    from ..operators.shap import forest_shap_values
    model, _, test = fitted(spark, data_dir, "forest")
    return forest_shap_values(model, test, ID)


def attrition_shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute contribution and direction per feature over the held-out employees."""
    from ..operators.shap import shap_summary
    return shap_summary(attrition_shap_values(spark, data_dir))
