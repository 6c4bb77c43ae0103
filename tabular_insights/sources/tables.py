"""Declared schemas of the source tables and a reader that applies them.

Every source is one Parquet dataset named after its table inside a data
folder.  Reading under a declared schema keeps column types stable whatever
the files say, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("base_msrp", T.DecimalType(18, 2)),
        T.StructField("production_start_date", _TS),
    ]),
    "purchases": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("sales_transaction_date", _TS),
        T.StructField("sales_amount", T.DecimalType(18, 2)),
        T.StructField("channel", T.StringType()),
        T.StructField("dealership_id", T.IntegerType()),
    ]),
    "emails": T.StructType([
        T.StructField("email_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("email_subject", T.StringType()),
        T.StructField("sent_date", _TS),
        T.StructField("opened", T.StringType()),
        T.StructField("bounced", T.StringType()),
    ]),
    "employees": T.StructType(
        [T.StructField("EmployeeID", T.LongType()),
         T.StructField("Age", T.IntegerType()),
         T.StructField("Attrition", T.StringType()),
         T.StructField("BusinessTravel", T.StringType()),
         T.StructField("Department", T.StringType()),
         T.StructField("DistanceFromHome", T.IntegerType()),
         T.StructField("Education", T.IntegerType()),
         T.StructField("EducationField", T.StringType()),
         T.StructField("EmployeeCount", T.IntegerType()),
         T.StructField("Gender", T.StringType()),
         T.StructField("JobLevel", T.IntegerType()),
         T.StructField("JobRole", T.StringType()),
         T.StructField("MaritalStatus", T.StringType()),
         T.StructField("MonthlyIncome", T.LongType()),
         T.StructField("NumCompaniesWorked", T.IntegerType()),
         T.StructField("Over18", T.StringType()),
         T.StructField("PercentSalaryHike", T.IntegerType()),
         T.StructField("StandardHours", T.IntegerType()),
         T.StructField("StockOptionLevel", T.IntegerType()),
         T.StructField("TotalWorkingYears", T.IntegerType()),
         T.StructField("TrainingTimesLastYear", T.IntegerType()),
         T.StructField("YearsAtCompany", T.IntegerType()),
         T.StructField("YearsSinceLastPromotion", T.IntegerType()),
         T.StructField("YearsWithCurrManager", T.IntegerType())]
    ),
    "employee_survey": T.StructType([
        T.StructField("EmployeeID", T.LongType()),
        T.StructField("EnvironmentSatisfaction", T.IntegerType()),
        T.StructField("JobSatisfaction", T.IntegerType()),
        T.StructField("WorkLifeBalance", T.IntegerType()),
    ]),
    "manager_survey": T.StructType([
        T.StructField("EmployeeID", T.LongType()),
        T.StructField("JobInvolvement", T.IntegerType()),
        T.StructField("PerformanceRating", T.IntegerType()),
    ]),
    "auctions": T.StructType([
        T.StructField("auction_id", T.LongType()),
        T.StructField("Category", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("seller_rating", T.LongType()),
        T.StructField("Duration", T.IntegerType()),
        T.StructField("endDay", T.StringType()),
        T.StructField("ClosePrice", T.DoubleType()),
        T.StructField("OpenPrice", T.DoubleType()),
        T.StructField("Competitive", T.IntegerType()),
    ]),
    "country_savings": T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("sr", T.DoubleType()),
        T.StructField("pop15", T.DoubleType()),
        T.StructField("pop75", T.DoubleType()),
        T.StructField("dpi", T.DoubleType()),
        T.StructField("ddpi", T.DoubleType()),
    ]),
}

# Attendance panels: an id column followed by one text column per working day.
PANEL_TABLES = ("in_time", "out_time")
PANEL_ID = "EmployeeID"


def table_path(data_dir: str, name: str) -> str:
    """Location of a source table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table under its declared schema.

    Attendance panels keep their day columns as text: the id is cast to
    BIGINT and every other column to STRING, whatever the file stores.
    """
    path = table_path(data_dir, name)
    if name in SCHEMAS:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    df = spark.read.parquet(path)
    if name in PANEL_TABLES:
        return df.select(
            F.col(PANEL_ID).cast("bigint").alias(PANEL_ID),
            *[F.col(c).cast("string").alias(c) for c in df.columns if c != PANEL_ID],
        )
    return df


def stream_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path a file stream can watch for a table.

    A table stored as a folder is watched as is.  A table stored as a single
    file is watched through a glob that matches only that file, because a
    streaming file source needs a folder to list.
    """
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path
