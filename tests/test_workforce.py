import pytest
from pyspark.sql import functions as F

from tabular_insights.functions.expressions import work_hours
from tabular_insights.plans import workforce as w
from tabular_insights.operators import profile
from tests.oracle import assert_matches_sql

ORACLES = [
    ("attendance_summary", w.ATTENDANCE_SUMMARY_SQL),
    ("employee_missing_profile", w.EMPLOYEE_MISSING_PROFILE_SQL),
    ("employee_numeric_summary", w.EMPLOYEE_NUMERIC_SUMMARY_SQL),
    ("employee_categorical_summary", w.EMPLOYEE_CATEGORICAL_SUMMARY_SQL),
    ("employee_skewness_profile", w.EMPLOYEE_SKEWNESS_PROFILE_SQL),
    ("employee_histograms", w.EMPLOYEE_HISTOGRAMS_SQL),
    ("employee_box_stats", w.EMPLOYEE_BOX_STATS_SQL),
    ("attrition_crosstab", w.ATTRITION_CROSSTAB_SQL),
    ("attrition_class_balance", w.ATTRITION_CLASS_BALANCE_SQL),
    ("attrition_hours_confusion", w.ATTRITION_HOURS_CONFUSION_SQL),
    ("attrition_hours_auc", w.ATTRITION_HOURS_AUC_SQL),
    ("attrition_hours_roc", w.ATTRITION_HOURS_ROC_SQL),
    ("attrition_hours_gains", w.ATTRITION_HOURS_GAINS_SQL),
    ("attrition_hours_lift", w.ATTRITION_HOURS_LIFT_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_workforce_matches_sql(spark, sf01, name, sql):
    assert_matches_sql(getattr(w, name)(spark, sf01), sql, sf01)


def test_stored_tables_match_sql(spark, odd_dir, work_dir):
    assert_matches_sql(w.attendance_long(spark, odd_dir, work_dir), w.ATTENDANCE_LONG_SQL, odd_dir)
    assert_matches_sql(w.employee_features(spark, odd_dir, work_dir), w.EMPLOYEE_FEATURES_SQL, odd_dir)


def test_work_hours_wrap(spark):
    df = spark.createDataFrame([("2024-01-01 08:00:00", "2024-01-02 09:00:00"), ("2024-01-01 08:00:00", "2024-01-01 07:00:00"),
                                ("2024-01-01 08:00:00", None)], "a string, b string")
    got = [r[0] for r in df.select(work_hours(F.to_timestamp_ntz("a"), F.to_timestamp_ntz("b"))).collect()]
    assert got == [1.0, 23.0, None]


def test_unlisted_level_fails(spark):
    from tabular_insights.operators.relational import recode
    df = spark.createDataFrame([("Yes",), ("Maybe",)], "Attrition string")
    with pytest.raises(Exception):
        recode(df, {"Attrition": w.ATTRITION_CODES}).collect()


def test_skewness_and_quartiles_small(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    long = profile.long_values(df, ["x"])
    assert profile.skewness_profile(long).first()["skewness"] == pytest.approx(1.763633, abs=1e-6)
    b = profile.box_stats(long).first()
    assert (b["q1"], b["q3"], b["outliers"]) == (1.75, 4.75, 1)


def test_chi_square_yates(spark):
    from tabular_insights.operators.hypothesis import chi_square_test
    rows = [(0, 0)] * 10 + [(0, 1)] * 20 + [(1, 0)] * 20 + [(1, 1)] * 10
    df = spark.createDataFrame(rows, "f int, y int")
    r = chi_square_test(df, ["f"], "y").first()
    assert r["statistic"] == pytest.approx(5.4) and r["dof"] == 1


def test_correlation_matrix_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, 3.0), (3.0, 5.0, 2.0)], "a double, b double, c double")
    m = {(r["col_a"], r["col_b"]): r for r in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9 and m[("a", "b")]["corr"] is None and m[("a", "c")]["corr"] == m[("c", "a")]["corr"]


def test_scored_employees_keep_their_original_values(spark, sf01):
    from tabular_insights.plans import attrition
    found = attrition.attrition_scored_employees(spark, sf01).collect()
    original = {r["EmployeeID"]: r for r in attrition.model_table(spark, sf01).collect()}
    held_out = {r["EmployeeID"] for r in attrition.attrition_stratified_split(spark, sf01).where("split = 'test'").collect()}
    for name, query in (("multinomial_nb", attrition.attrition_multinomial_nb), ("gaussian_nb", attrition.attrition_gaussian_nb)):
        own = {r["EmployeeID"]: r for r in found if r["model"] == name}
        assert set(own) == held_out and len(found) == 2 * len(held_out)
        for s in query(spark, sf01).collect():
            r = own[s["EmployeeID"]]
            assert (r["Prob_No"], r["Prob_Yes"], r["Predict"], r["Attrition"]) == (s["p_0"], s["p_1"], s["predicted"], s["actual"])
            assert all(r[c] == original[s["EmployeeID"]][c] for c in attrition.FEATURES)
