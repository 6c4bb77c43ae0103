"""Loading jobs: read sources under declared schemas, validate rows, store the
good ones as work tables and quarantine the rest with a reason.

Each check is a column expression (or, for key uniqueness and references, a
join on the key), so one pass tags every row.  A rerun writes a new version
of each stored table and readers take the newest, so running a load twice
leaves the same tables, never doubled rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.profile import column_ranges
from ..workspace import store_table, work_path, write_version
from .io import read_csv
from .tables import PANEL_ID, PANEL_TABLES, SCHEMAS, read_table

FLAG_VALUES = ("t", "f")
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _reasons(checks: Sequence[tuple[Column, str]]) -> Column:
    """'; '-joined reasons of the failed checks, NULL when every check passes."""
    parts = F.array_compact(F.array(*[F.when(bad, F.lit(text)) for bad, text in checks]))
    return F.when(F.size(parts) > 0, F.array_join(parts, "; "))


def store_checked(spark: SparkSession, name: str, tagged: DataFrame, work_dir: str | None) -> tuple[int, int, int]:
    """Write good rows to the work table and bad rows (with ``reason``) to the quarantine table."""
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    good_path = write_version(good, work_path(spark, "tables", name, work_dir=work_dir))
    bad_path = write_version(bad, work_path(spark, "quarantine", name, work_dir=work_dir))
    stored = spark.read.parquet(good_path).count()
    quarantined = spark.read.parquet(bad_path).count()
    return stored + quarantined, stored, quarantined


def _summary(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_stored bigint, "
                                       "rows_quarantined bigint")


def load_sales_sources(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Products, purchases and emails: validated, stored and quarantined; one count row per source."""
    products = read_table(spark, data_dir, "products")
    purchases = read_table(spark, data_dir, "purchases")
    emails = read_table(spark, data_dir, "emails")
    tagged = {
        "products": products.withColumn("reason", F.lit(None).cast("string")),
        "purchases": purchases.withColumn("reason", _reasons([
            (F.col("customer_id").isNull(), "customer_id is NULL"),
            (F.col("product_id").isNull(), "product_id is NULL"),
            (F.col("sales_transaction_date").isNull(), "sales_transaction_date is NULL")])),
        "emails": emails.withColumn("reason", _reasons([
            (F.col("customer_id").isNull(), "customer_id is NULL"),
            (F.col("sent_date").isNull(), "sent_date is NULL"),
            (F.col("opened").isNotNull() & ~F.col("opened").isin(*FLAG_VALUES), "opened is not 't' or 'f'"),
            (F.col("bounced").isNotNull() & ~F.col("bounced").isin(*FLAG_VALUES), "bounced is not 't' or 'f'")])),
    }
    rows = []
    for name, df in tagged.items():
        read = read_table(spark, data_dir, name).count()
        total, stored, bad = store_checked(spark, name, df, work_dir)
        if total != read:
            raise RuntimeError(f"{name}: {read} rows read but {total} written")
        rows.append((name, read, stored, bad))
    return _summary(spark, rows)


def _key_checks(df: DataFrame, key: str, known: DataFrame | None) -> DataFrame:
    """Tag NULL, repeated and (optionally) unknown keys."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
    out = df.join(counts, key, "left")
    checks = [(F.col(key).isNull(), f"{key} is NULL"), (F.col("_copies") > 1, f"{key} repeats")]
    if known is not None:
        out = out.join(known.select(key).distinct().withColumn("_known", F.lit(True)), key, "left")
        checks.append((F.col(key).isNotNull() & F.col("_known").isNull(), f"{key} not in employees"))
    return out.withColumn("_key_reason", _reasons(checks)).drop("_copies", "_known")


def load_workforce_sources(spark: SparkSession, data_dir: str, levels: dict[str, Sequence[str]] | None = None,
                           work_dir: str | None = None) -> DataFrame:
    """Employees, both surveys and both attendance panels: keys, references, category levels and
    timestamp text checked; good rows stored, bad rows quarantined."""
    if levels is None:
        from ..plans.workforce import CATEGORY_CODES
        levels = {c: list(v) for c, v in CATEGORY_CODES.items()}
    employees = read_table(spark, data_dir, "employees")
    emp = _key_checks(employees, PANEL_ID, None)
    level_checks = [(F.col(c).isNotNull() & ~F.col(c).isin(*lv), f"{c} has an unlisted level")
                    for c, lv in levels.items()]
    emp = emp.withColumn("reason", _reasons([(F.col("_key_reason").isNotNull(), "key")] + level_checks)) \
             .withColumn("reason", F.when(F.col("reason").isNotNull(),
                                          F.concat_ws("; ", F.col("_key_reason"),
                                                      _reasons(level_checks)))).drop("_key_reason")
    known = employees.filter(F.col(PANEL_ID).isNotNull())
    tagged = {"employees": emp}
    for name in ("employee_survey", "manager_survey", *PANEL_TABLES):
        df = read_table(spark, data_dir, name)
        checked = _key_checks(df, PANEL_ID, known)
        checks = [(F.col("_key_reason").isNotNull(), "key")]
        if name in PANEL_TABLES:
            cells = [c for c in df.columns if c != PANEL_ID]
            bad_cells = [(F.col(c).isNotNull() & (~F.col(c).rlike(TIMESTAMP_TEXT) |
                                                  F.col(c).try_cast("timestamp_ntz").isNull()), c) for c in cells]
            cell_reason = F.array_compact(F.array(*[F.when(b, F.lit(c)) for b, c in bad_cells]))
            checked = checked.withColumn("_cells", cell_reason)
            checks.append((F.size("_cells") > 0, "cell"))
        reason = F.concat_ws("; ", F.col("_key_reason"),
                             *([F.when(F.size("_cells") > 0, F.concat(F.lit("unparseable time in "),
                                                                      F.array_join("_cells", ", ")))]
                               if name in PANEL_TABLES else []))
        checked = checked.withColumn("reason", F.when(_reasons(checks).isNotNull(), reason)) \
                         .drop("_key_reason", "_cells")
        tagged[name] = checked
    rows = []
    for name, df in tagged.items():
        read = read_table(spark, data_dir, name).count()
        total, stored, bad = store_checked(spark, name, df, work_dir)
        if total != read:
            raise RuntimeError(f"{name}: {read} rows read but {total} written")
        rows.append((name, read, stored, bad))
    return _summary(spark, rows)


def import_workforce_csv(spark: SparkSession, csv_dir: str, work_dir: str | None = None) -> DataFrame:
    """Import the five workforce exports, each a CSV dataset in ``csv_dir`` named after its table.

    Each is read under its declared types (day columns of the attendance panels
    are text), stored as a new version of its work table and read back for one
    profile row per column.
    """
    out = None
    for name in ("employees", "employee_survey", "manager_survey", *PANEL_TABLES):
        types = SCHEMAS.get(name) or T.StructType([T.StructField(PANEL_ID, T.LongType())])
        rows = read_csv(spark, f"{csv_dir.rstrip('/')}/{name}", types, blank_header=PANEL_ID)
        stored = store_table(rows, work_path(spark, "imports", name, work_dir=work_dir))
        profile = column_ranges(stored).select(F.lit(name).alias("table_name"), "*")
        out = profile if out is None else out.unionByName(profile)
    return out


LOAD_SALES_SOURCES_SQL = """
SELECT 'products' AS table_name, count(*) AS rows_read, count(*) AS rows_stored, 0::BIGINT AS rows_quarantined
FROM products
UNION ALL
SELECT 'purchases', count(*),
       count(*) FILTER (WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND sales_transaction_date IS NOT NULL),
       count(*) FILTER (WHERE customer_id IS NULL OR product_id IS NULL OR sales_transaction_date IS NULL)
FROM purchases
UNION ALL
SELECT 'emails', count(*), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad)
FROM (SELECT customer_id IS NULL OR sent_date IS NULL
             OR (opened IS NOT NULL AND opened NOT IN ('t', 'f'))
             OR (bounced IS NOT NULL AND bounced NOT IN ('t', 'f')) AS bad FROM emails) e
"""
