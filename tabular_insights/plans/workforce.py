"""Workforce tables: attendance, the coded employee feature table, and its profiles.

The attendance panels arrive wide, one text column per working day.  They
are joined once on the employee id while still wide (one row per employee
on each side), then turned into one row per employee and day by exploding
an array of (date, in, out) structs, so the long table never needs a second
join on (employee, day).  Profiles of the feature table unpivot its columns,
so each profile is one aggregation whatever the column count.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import convert_currency, parse_datetime, work_hours
from ..operators import aggregates as agg
from ..operators import evaluation as ev
from ..operators import hypothesis, profile
from ..operators.relational import left_join_chain, recode
from ..sources.tables import read_table, table_path
from ..workspace import staged_table, store_table, work_path

WORKFORCE_SOURCES = ("employees", "employee_survey", "manager_survey", "in_time", "out_time")

# Integer codes of the text columns of the employee table.
ATTRITION_CODES = {"No": 0, "Yes": 1}
GENDER_CODES = {"Female": 0, "Male": 1}
BUSINESS_TRAVEL_CODES = {"Non-Travel": 1, "Travel_Frequently": 2, "Travel_Rarely": 3}
DEPARTMENT_CODES = {"Human Resources": 1, "Research & Development": 2, "Sales": 3}
EDUCATION_FIELD_CODES = {"Human Resources": 1, "Life Sciences": 2, "Marketing": 3, "Medical": 4, "Other": 5,
                         "Technical Degree": 6}
JOB_ROLE_CODES = {"Healthcare Representative": 1, "Human Resources": 2, "Laboratory Technician": 3,
                  "Manager": 4, "Manufacturing Director": 5, "Research Director": 6, "Research Scientist": 7,
                  "Sales Executive": 8, "Sales Representative": 9}
MARITAL_STATUS_CODES = {"Divorced": 1, "Married": 2, "Single": 3}

CATEGORY_CODES = {
    "Attrition": ATTRITION_CODES, "BusinessTravel": BUSINESS_TRAVEL_CODES, "Department": DEPARTMENT_CODES,
    "EducationField": EDUCATION_FIELD_CODES, "Gender": GENDER_CODES, "JobRole": JOB_ROLE_CODES,
    "MaritalStatus": MARITAL_STATUS_CODES,
}

CATEGORICAL_FEATURES = ["BusinessTravel", "Department", "Education", "EducationField", "Gender", "JobLevel",
                        "JobRole", "MaritalStatus", "StockOptionLevel", "EnvironmentSatisfaction",
                        "JobSatisfaction", "WorkLifeBalance", "JobInvolvement", "PerformanceRating"]
PLOTTED_FEATURES = ["Age", "AvgHrs", "DistanceFromHome", "MonthlyIncomeCAD", "NumCompaniesWorked",
                    "PercentSalaryHike", "TotalWorkingYears", "TrainingTimesLastYear", "WkDays", "YearsAtCompany",
                    "YearsSinceLastPromotion", "YearsWithCurrManager"]
LABEL = "Attrition"
ID = "EmployeeID"
CURRENCY_RATE = 0.016
STANDARD_HOURS = 8

_DAY_COLUMN = re.compile(r"^d(\d{4})_(\d{2})_(\d{2})$")


def day_columns(panel: DataFrame) -> list[str]:
    """Columns named d<yyyy_MM_dd>, one per working day."""
    return [c for c in panel.columns if _DAY_COLUMN.match(c)]


def attendance_rows(in_panel: DataFrame, out_panel: DataFrame) -> DataFrame:
    """One row per in-panel employee and day column, with clock-in, clock-out and hours worked."""
    in_days = day_columns(in_panel)
    out_days = set(day_columns(out_panel))
    o = out_panel.select(ID, *[F.col(c).alias(f"o_{c}") for c in in_days if c in out_days])
    wide = in_panel.select(ID, *in_days).join(o, ID, "left")
    cells = [F.struct(F.to_date(F.lit(c[1:]), "yyyy_MM_dd").alias("Date"), F.col(c).alias("i"),
                      (F.col(f"o_{c}") if c in out_days else F.lit(None).cast("string")).alias("o"))
             for c in in_days]
    long = wide.select(ID, F.explode(F.array(*cells)).alias("c"))
    t_in, t_out = parse_datetime(F.col("c.i")), parse_datetime(F.col("c.o"))
    return long.select(ID, F.col("c.Date").alias("Date"), t_in.alias("inTime"), t_out.alias("outTime"),
                       work_hours(t_in, t_out).alias("WorkHrs"))


def attendance_long(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Store and return the long attendance table."""
    rows = attendance_rows(read_table(spark, data_dir, "in_time"), read_table(spark, data_dir, "out_time"))
    return store_table(rows, work_path(spark, "workforce", "attendance_long", work_dir=work_dir))


def summarize_attendance(rows: DataFrame) -> DataFrame:
    """Mean daily hours and number of worked days per employee (absences count towards neither)."""
    g = agg.group_mean_count(rows, [ID], "WorkHrs", "AvgHrs", "WkDays")
    return g.select(ID, "AvgHrs", F.col("WkDays").cast("bigint"))


def attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average working hours and days worked per employee."""
    return summarize_attendance(attendance_rows(read_table(spark, data_dir, "in_time"),
                                                read_table(spark, data_dir, "out_time")))


FEATURE_COLUMNS = ["EmployeeID", "Age", "Attrition", "BusinessTravel", "Department", "DistanceFromHome", "Education",
                   "EducationField", "EmployeeCount", "Gender", "JobLevel", "JobRole", "MaritalStatus",
                   "MonthlyIncome", "NumCompaniesWorked", "Over18", "PercentSalaryHike", "StandardHours",
                   "StockOptionLevel", "TotalWorkingYears", "TrainingTimesLastYear", "YearsAtCompany",
                   "YearsSinceLastPromotion", "YearsWithCurrManager", "AvgHrs", "WkDays",
                   "EnvironmentSatisfaction", "JobSatisfaction", "WorkLifeBalance", "JobInvolvement",
                   "PerformanceRating", "MonthlyIncomeCAD"]


def feature_plan(employees: DataFrame, employee_survey: DataFrame, manager_survey: DataFrame,
                 in_panel: DataFrame, out_panel: DataFrame, rate: float = CURRENCY_RATE) -> DataFrame:
    """One coded row per employee: general columns, attendance summary, both surveys, income in CAD."""
    summary = summarize_attendance(attendance_rows(in_panel, out_panel))
    joined = left_join_chain(employees, [summary, employee_survey, manager_survey], ID)
    coded = recode(joined, CATEGORY_CODES, strict=True)
    return coded.withColumn("MonthlyIncomeCAD", convert_currency("MonthlyIncome", rate)).select(*FEATURE_COLUMNS)


def source_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, t) for t in WORKFORCE_SOURCES]


def employee_feature_frame(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The employee feature table as a stage table: the wide panels are read once per version of the sources."""
    return staged_table(spark, "employee_features", source_paths(data_dir),
                        lambda: feature_plan(*(read_table(spark, data_dir, t) for t in WORKFORCE_SOURCES)), work_dir)


def employee_features(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Store and return the employee feature table; an unlisted category level fails the job."""
    f = employee_feature_frame(spark, data_dir, work_dir)
    return store_table(f, work_path(spark, "workforce", "employee_features", work_dir=work_dir))


def numeric_columns(f: DataFrame, exclude=(ID,)) -> list[str]:
    kinds = ("integer", "long", "double")
    return [x.name for x in f.schema.fields if x.dataType.typeName() in kinds and x.name not in exclude]


# --------------------------------------------------------------- profiles
def employee_table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_info(employee_feature_frame(spark, data_dir))


def employee_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_profile(employee_feature_frame(spark, data_dir))


def employee_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    f = employee_feature_frame(spark, data_dir)
    return profile.duplicate_check(f, {"all_columns": f.columns, "without_id": [c for c in f.columns if c != ID]})


def employee_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.cardinality_profile(employee_feature_frame(spark, data_dir))


def employee_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    f = employee_feature_frame(spark, data_dir)
    return profile.describe_numeric(f, numeric_columns(f))


def employee_categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_categorical(employee_feature_frame(spark, data_dir), CATEGORICAL_FEATURES)


def _plotted_long(f: DataFrame) -> DataFrame:
    return profile.long_values(f, PLOTTED_FEATURES, group_label=LABEL, group_prefix="attrition_")


def employee_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    return profile.histogram(_plotted_long(employee_feature_frame(spark, data_dir)), bins)


def employee_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.box_stats(_plotted_long(employee_feature_frame(spark, data_dir)))


def employee_skewness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.skewness_profile(_plotted_long(employee_feature_frame(spark, data_dir)))


def employee_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    f = employee_feature_frame(spark, data_dir)
    return profile.correlation_matrix(f, numeric_columns(f))


def attrition_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    f = employee_feature_frame(spark, data_dir)
    return profile.correlation_with_target(f, numeric_columns(f, (ID, LABEL)), LABEL)


def collinear_feature_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    f = employee_feature_frame(spark, data_dir)
    cols = numeric_columns(f, (ID, LABEL))
    return profile.collinear_pairs(profile.correlation_matrix(f, cols),
                                   profile.correlation_with_target(f, cols, LABEL), threshold)


def density_curves(long: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density per feature and group with Scott's bandwidth s * n^(-1/5).

    The grid runs from min - 3h to max + 3h; groups with fewer than two values
    or no spread give no rows.
    """
    v = long.filter(F.col("value").isNotNull())
    p = v.groupBy("grp", "column_name").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
                                            F.min("value").alias("mn"), F.max("value").alias("mx"))
    p = p.filter((F.col("n") >= 2) & (F.col("s") > 0)) \
         .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    p = p.select("grp", "column_name", "n", "h", (F.col("mn") - 3 * F.col("h")).alias("lo"),
                 (F.col("mx") + 3 * F.col("h")).alias("hi"))
    d = profile.kernel_density(v, ["grp", "column_name"], p, points)
    return d.select("column_name", "grp", F.col("k").cast("int"), "x", "density")


def employee_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    return density_curves(_plotted_long(employee_feature_frame(spark, data_dir)), points)


def employee_pair_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    return profile.pair_grid(employee_feature_frame(spark, data_dir), PLOTTED_FEATURES, bins)


def attrition_chi_square(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    f = employee_feature_frame(spark, data_dir)
    return hypothesis.chi_square_test(f, CATEGORICAL_FEATURES, LABEL, alpha, level_type="bigint") \
        .orderBy("column_name")


def attrition_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    f = employee_feature_frame(spark, data_dir)
    t = agg.crosstab(f, CATEGORICAL_FEATURES, LABEL, level_type="bigint")
    return t.select("column_name", F.col("level").cast("string").alias("level"),
                    F.col(LABEL).cast("int").alias("attrition"), "count")


def attrition_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    e = recode(read_table(spark, data_dir, "employees").select(LABEL), {LABEL: ATTRITION_CODES})
    return agg.class_balance(e, LABEL, "attrition").select(
        F.col("attrition").cast("int"), F.col("count").cast("bigint"), "share")


# ---------------------------------------------------- hours as a score
def hours_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with known average hours: actual label, score AvgHrs, predicted = AvgHrs > 8."""
    e = recode(read_table(spark, data_dir, "employees").select(ID, LABEL), {LABEL: ATTRITION_CODES})
    s = attendance_summary(spark, data_dir).filter(F.col("AvgHrs").isNotNull())
    return e.join(s, ID).select(ID, F.col(LABEL).alias("actual"), "AvgHrs",
                                (F.col("AvgHrs") > STANDARD_HOURS).cast("int").alias("predicted"))


def attrition_hours_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_counts(hours_scored(spark, data_dir))


def attrition_hours_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(hours_scored(spark, data_dir), "AvgHrs")


def attrition_hours_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(hours_scored(spark, data_dir), "AvgHrs")


def attrition_hours_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.cumulative_gains(hours_scored(spark, data_dir), "AvgHrs", ID)


def attrition_hours_lift(spark: SparkSession, data_dir: str, value: str = "actual") -> DataFrame:
    return ev.decile_lift(hours_scored(spark, data_dir), "AvgHrs", ID, value)


# ------------------------------------------------ reference SQL (DuckDB)
def _case(col: str, codes: dict[str, int]) -> str:
    whens = " ".join(f"WHEN {col} = '{k}' THEN {v}" for k, v in codes.items())
    return f"CAST(CASE {whens} END AS INTEGER) AS {col}"


ATTENDANCE_LONG_SQL = """
WITH i AS (SELECT * FROM in_time UNPIVOT INCLUDE NULLS (t FOR d IN (COLUMNS(* EXCLUDE (EmployeeID))))),
o AS (SELECT * FROM out_time UNPIVOT INCLUDE NULLS (t FOR d IN (COLUMNS(* EXCLUDE (EmployeeID))))),
j AS (
  SELECT i.EmployeeID, CAST(strptime(substr(i.d, 2), '%Y_%m_%d') AS DATE) AS Date,
         try_strptime(i.t, '%Y-%m-%d %H:%M:%S') AS inTime, try_strptime(o.t, '%Y-%m-%d %H:%M:%S') AS outTime
  FROM i LEFT JOIN o ON i.EmployeeID = o.EmployeeID AND i.d = o.d)
SELECT EmployeeID, Date, inTime, outTime,
       CAST(((CAST(floor((epoch_us(outTime) - epoch_us(inTime)) / 1000000.0) AS BIGINT) % 86400) + 86400) % 86400
            AS DOUBLE) / 3600.0 AS WorkHrs
FROM j
"""

ATTENDANCE_SUMMARY_SQL = f"""
SELECT EmployeeID, avg(WorkHrs) AS AvgHrs, count(WorkHrs) AS WkDays
FROM ({ATTENDANCE_LONG_SQL}) a GROUP BY EmployeeID
"""

EMPLOYEE_FEATURES_SQL = f"""
WITH s AS ({ATTENDANCE_SUMMARY_SQL})
SELECT e.EmployeeID, e.Age, {_case('Attrition', ATTRITION_CODES)}, {_case('BusinessTravel', BUSINESS_TRAVEL_CODES)},
       {_case('Department', DEPARTMENT_CODES)}, e.DistanceFromHome, e.Education,
       {_case('EducationField', EDUCATION_FIELD_CODES)}, e.EmployeeCount, {_case('Gender', GENDER_CODES)},
       e.JobLevel, {_case('JobRole', JOB_ROLE_CODES)}, {_case('MaritalStatus', MARITAL_STATUS_CODES)},
       e.MonthlyIncome, e.NumCompaniesWorked, e.Over18, e.PercentSalaryHike, e.StandardHours, e.StockOptionLevel,
       e.TotalWorkingYears, e.TrainingTimesLastYear, e.YearsAtCompany, e.YearsSinceLastPromotion,
       e.YearsWithCurrManager, s.AvgHrs, s.WkDays, es.EnvironmentSatisfaction, es.JobSatisfaction,
       es.WorkLifeBalance, ms.JobInvolvement, ms.PerformanceRating,
       CAST(e.MonthlyIncome AS DOUBLE) * {CURRENCY_RATE} AS MonthlyIncomeCAD
FROM employees e LEFT JOIN s ON e.EmployeeID = s.EmployeeID
LEFT JOIN employee_survey es ON e.EmployeeID = es.EmployeeID
LEFT JOIN manager_survey ms ON e.EmployeeID = ms.EmployeeID
"""

_NUMERIC = [c for c in FEATURE_COLUMNS if c not in ("EmployeeID", "Over18")]


def _long_sql(cols: list[str], with_groups: bool = False) -> str:
    sel = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
    lst = ", ".join(cols)
    base = f"SELECT * FROM (SELECT Attrition AS _lbl, {sel} FROM ({EMPLOYEE_FEATURES_SQL}) f) " \
           f"UNPIVOT INCLUDE NULLS (value FOR column_name IN ({lst}))"
    if not with_groups:
        return f"SELECT column_name, value FROM ({base}) u"
    return (f"SELECT 'all' AS grp, column_name, value FROM ({base}) u UNION ALL "
            f"SELECT 'attrition_' || CAST(_lbl AS VARCHAR), column_name, value FROM ({base}) u2 "
            f"WHERE _lbl IS NOT NULL")


EMPLOYEE_NUMERIC_SUMMARY_SQL = f"""
SELECT column_name, count(value) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM ({_long_sql(_NUMERIC)}) l GROUP BY column_name
"""

EMPLOYEE_MISSING_PROFILE_SQL = f"""
WITH f AS ({EMPLOYEE_FEATURES_SQL}),
l AS (SELECT * FROM (SELECT {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in FEATURE_COLUMNS)} FROM f)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(FEATURE_COLUMNS)})))
SELECT column_name, count(*) FILTER (WHERE value IS NULL OR value = 'nan') AS missing_count,
       CAST(count(*) FILTER (WHERE value IS NULL OR value = 'nan') AS DOUBLE) / count(*) AS missing_ratio
FROM l GROUP BY column_name
"""

EMPLOYEE_CATEGORICAL_SUMMARY_SQL = f"""
WITH l AS ({_long_sql(CATEGORICAL_FEATURES)}),
f AS (SELECT column_name, value, count(*) AS c FROM l WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY c DESC, value) AS rn FROM f)
SELECT column_name, sum(c) AS count, count(*) AS levels,
       CAST(CAST(max(value) FILTER (WHERE rn = 1) AS BIGINT) AS VARCHAR) AS top,
       max(c) FILTER (WHERE rn = 1) AS freq
FROM r GROUP BY column_name
"""

EMPLOYEE_SKEWNESS_PROFILE_SQL = f"""
SELECT column_name, grp, count(value) AS n,
       CASE WHEN count(value) >= 3 AND var_pop(value) > 0 THEN skewness(value) END AS skewness
FROM ({_long_sql(PLOTTED_FEATURES, True)}) l WHERE value IS NOT NULL GROUP BY column_name, grp
"""

EMPLOYEE_HISTOGRAMS_SQL = f"""
WITH l AS (SELECT * FROM ({_long_sql(PLOTTED_FEATURES, True)}) z WHERE value IS NOT NULL),
r AS (SELECT grp, column_name, min(value) AS lo, max(value) AS hi FROM l GROUP BY ALL),
e AS (SELECT r.*, CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 50.0) AS lower, lo + (i + 1) * ((hi - lo) / 50.0) AS upper
      FROM r, range(50) t(i)),
b AS (SELECT l.grp, l.column_name, e.bin FROM l JOIN e ON l.grp = e.grp AND l.column_name = e.column_name
      AND CASE WHEN e.hi = e.lo THEN e.bin = 0 ELSE l.value >= e.lower AND (l.value < e.upper OR e.bin = 49) END),
c AS (SELECT grp, column_name, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT r.*, CAST(i AS INTEGER) AS bin FROM r, range(50) t(i))
SELECT g.column_name, g.grp, g.bin, g.lo + g.bin * ((g.hi - g.lo) / 50.0) AS lower,
       g.lo + (g.bin + 1) * ((g.hi - g.lo) / 50.0) AS upper, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c USING (grp, column_name, bin)
"""

EMPLOYEE_BOX_STATS_SQL = f"""
WITH l AS (SELECT * FROM ({_long_sql(PLOTTED_FEATURES, True)}) z WHERE value IS NOT NULL),
q AS (SELECT grp, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM l GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.column_name, f.grp, f.q1, f.median, f.q3, min(l.value) FILTER (WHERE l.value >= f.lf) AS lower_whisker,
       max(l.value) FILTER (WHERE l.value <= f.uf) AS upper_whisker,
       count(*) FILTER (WHERE l.value < f.lf OR l.value > f.uf) AS outliers
FROM l JOIN f USING (grp, column_name) GROUP BY f.column_name, f.grp, f.q1, f.median, f.q3
"""

ATTRITION_CROSSTAB_SQL = f"""
WITH l AS (SELECT * FROM ({_long_sql(CATEGORICAL_FEATURES, True)}) z WHERE grp <> 'all' AND value IS NOT NULL),
c AS (SELECT column_name, CAST(CAST(value AS BIGINT) AS VARCHAR) AS level,
             CAST(substr(grp, 11) AS INTEGER) AS attrition, count(*) AS n FROM l GROUP BY ALL),
lv AS (SELECT DISTINCT column_name, level FROM c),
cl AS (SELECT DISTINCT Attrition AS attrition FROM ({EMPLOYEE_FEATURES_SQL}) f WHERE Attrition IS NOT NULL)
SELECT lv.column_name, lv.level, cl.attrition, coalesce(c.n, 0) AS count
FROM lv, cl LEFT JOIN c ON c.column_name = lv.column_name AND c.level = lv.level AND c.attrition = cl.attrition
"""

ATTRITION_CLASS_BALANCE_SQL = f"""
SELECT {_case('Attrition', ATTRITION_CODES).replace(' AS Attrition', ' AS attrition')}, count(*) AS count,
       count(*) / sum(count(*)) OVER () AS share
FROM employees GROUP BY 1
"""

_HOURS_SCORED_SQL = f"""
SELECT e.EmployeeID, CASE e.Attrition WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS actual, s.AvgHrs,
       CASE WHEN s.AvgHrs > {STANDARD_HOURS} THEN 1 ELSE 0 END AS predicted
FROM employees e JOIN ({ATTENDANCE_SUMMARY_SQL}) s ON e.EmployeeID = s.EmployeeID WHERE s.AvgHrs IS NOT NULL
"""

ATTRITION_HOURS_CONFUSION_SQL = f"""
WITH c AS (SELECT count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp,
                  count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
                  count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn,
                  count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn FROM ({_HOURS_SCORED_SQL}) s),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r FROM c)
SELECT tp, fp, fn, tn, round((tp + tn) / (tp + fp + fn + tn), 8) AS accuracy, round(p, 8) AS precision,
       round(r, 8) AS recall, round(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END, 8) AS f1
FROM m
"""

ATTRITION_HOURS_AUC_SQL = f"""
WITH s AS ({_HOURS_SCORED_SQL})
SELECT round(CAST(sum(CASE WHEN a.AvgHrs > b.AvgHrs THEN 1.0 WHEN a.AvgHrs = b.AvgHrs THEN 0.5 ELSE 0 END) AS DOUBLE)
             / (count(*)), 8) AS auc
FROM s a JOIN s b ON a.actual = 1 AND b.actual = 0
"""

ATTRITION_HOURS_ROC_SQL = f"""
WITH s AS ({_HOURS_SCORED_SQL}), t AS (SELECT count(*) FILTER (WHERE actual = 1) AS P,
                                               count(*) FILTER (WHERE actual = 0) AS N FROM s),
d AS (SELECT DISTINCT AvgHrs FROM s)
SELECT NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT d.AvgHrs, (SELECT count(*) FROM s WHERE actual = 0 AND AvgHrs >= d.AvgHrs) / t.N,
       (SELECT count(*) FROM s WHERE actual = 1 AND AvgHrs >= d.AvgHrs) / t.P
FROM d, t
"""

ATTRITION_HOURS_GAINS_SQL = f"""
WITH s AS ({_HOURS_SCORED_SQL}),
r AS (SELECT EmployeeID, actual, row_number() OVER (ORDER BY AvgHrs DESC, EmployeeID) AS rank FROM s)
SELECT rank, EmployeeID, sum(actual) OVER (ORDER BY rank) AS positives_found,
       rank * (SELECT sum(actual) FROM s) / (SELECT count(*) FROM s) AS baseline
FROM r
"""

ATTRITION_HOURS_LIFT_SQL = f"""
WITH s AS ({_HOURS_SCORED_SQL}),
r AS (SELECT actual, row_number() OVER (ORDER BY AvgHrs DESC, EmployeeID) AS rank, count(*) OVER () AS n FROM s)
SELECT CAST(floor(10 * (rank - 1) / n) AS INTEGER) AS decile, count(*) AS rows, avg(actual) AS mean_value,
       avg(actual) / (SELECT avg(actual) FROM s) AS lift
FROM r GROUP BY 1
"""
