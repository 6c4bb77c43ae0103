"""Sales growth after a product launch.

The jobs here take the product catalogue and the raw purchase log and answer
one question per scooter product: how long after launch did weekly growth of
cumulative sales first fall under 10%?  Along the way they store a scooter
sales table laid out in one named partition per product, a daily sales table
and a growth table.

Plan shape: the scooter catalogue is validated against a fixed partition list,
which bounds it to seven rows, so it is broadcast into the purchase scan.  The
daily aggregate combines map-side, so the fleet customer and burst days are
combined inside each task before the shuffle on (product, day).  The three
windows then run over the daily table, whose size is bounded by products
times calendar days rather than by purchases.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import local_time
from ..operators import aggregates as agg
from ..sources.tables import read_table, table_path
from ..workspace import latest_version, source_fingerprint, store_table, work_path, write_version

# Scooter product ids that have a named partition in the stored sales table.
SCOOTER_PARTITION_IDS = (1, 2, 3, 5, 7, 8, 12)

SCOOTER_SALES_COLUMNS = [
    "model", "product_type", "product_id", "customer_id", "sales_transaction_date", "sale_date",
    "sales_amount", "channel", "dealership_id", "partition_name",
]


def scooter_dimension(products: DataFrame, partition_ids: Iterable[int] = SCOOTER_PARTITION_IDS) -> DataFrame:
    """Scooter products with their partition name, validated against the partition list.

    ``partition_name`` is the model with blanks turned into '_', followed by
    '_' and the launch year when another scooter shares the model.  A scooter
    whose id has no partition fails the job rather than being dropped.
    """
    ids = [int(i) for i in partition_ids]
    scooters = products.filter(F.col("product_type") == "scooter")
    same_model = Window.partitionBy("model")
    base = F.regexp_replace(F.col("model"), " ", "_")
    named = scooters.withColumn(
        "partition_name",
        F.when(F.count(F.lit(1)).over(same_model) > 1,
               F.concat(base, F.lit("_"), F.year("production_start_date").cast("string")))
        .otherwise(base))
    # The check sits in the join key, which no plan can drop.
    checked = named.withColumn(
        "product_id",
        F.when(F.col("product_id").isin(ids), F.col("product_id"))
        .otherwise(F.raise_error(F.concat(F.lit("scooter without a partition: product_id "),
                                          F.col("product_id").cast("string"))).cast("bigint")))
    return checked


def build_scooter_sales(products: DataFrame, purchases: DataFrame,
                        partition_ids: Iterable[int] = SCOOTER_PARTITION_IDS) -> DataFrame:
    """One row per purchase of a scooter, with the product columns and the partition name."""
    dim = scooter_dimension(products, partition_ids).select(
        "product_id", "model", "product_type", "partition_name")
    # The dimension is at most len(partition_ids) rows once validated.
    sales = purchases.join(F.broadcast(dim), "product_id", "inner")
    return sales.select(
        "model", "product_type", "product_id", "customer_id", "sales_transaction_date",
        F.to_date("sales_transaction_date").alias("sale_date"),
        "sales_amount", "channel", "dealership_id", "partition_name")


def scooter_sales_folder(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> str:
    """Folder of the stored scooter sales made from the present source files."""
    sources = source_fingerprint(spark, [table_path(data_dir, t) for t in ("products", "purchases")])
    return work_path(spark, "sales", f"scooter_sales_{sources}", work_dir=work_dir)


def write_scooter_sales(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> str:
    """Store a new version of scooter sales partitioned by ``partition_name``; return its path."""
    df = build_scooter_sales(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "purchases"))
    return write_version(df, scooter_sales_folder(spark, data_dir, work_dir), ["partition_name"])


def read_scooter_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored scooter sales; the partition column is always text."""
    schema = build_scooter_sales_schema()
    return spark.read.schema(schema).parquet(path).select(*SCOOTER_SALES_COLUMNS)


def build_scooter_sales_schema():
    from pyspark.sql import types as T
    from ..sources.tables import SCHEMAS
    p = {f.name: f for f in SCHEMAS["purchases"].fields}
    return T.StructType([
        T.StructField("model", T.StringType()), T.StructField("product_type", T.StringType()),
        p["product_id"], p["customer_id"], p["sales_transaction_date"],
        T.StructField("sale_date", T.DateType()), p["sales_amount"], p["channel"], p["dealership_id"],
        T.StructField("partition_name", T.StringType()),
    ])


def scooter_sales(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Join scooters to their purchases and store one named partition per product."""
    return read_scooter_sales(spark, write_scooter_sales(spark, data_dir, work_dir))


def summarize_products(sales: DataFrame) -> DataFrame:
    """Sales count, rounded revenue and latest sale date per product."""
    return sales.groupBy("product_id", "model", "partition_name").agg(
        F.count(F.lit(1)).alias("number_of_sales"),
        F.round(F.sum("sales_amount"), 2).cast("decimal(28,2)").alias("total_revenue"),
        F.max("sale_date").alias("latest_sale_date"))


def product_sales_summary(spark: SparkSession, data_dir: str, partition_names: Iterable[str] | None = None,
                          work_dir: str | None = None) -> DataFrame:
    """Per scooter product: number of sales, total revenue and latest sale date.

    Reads the stored scooter sales and stores them first only where no version
    made from the present sources exists.  With ``partition_names`` only those
    partitions are read.
    """
    stored = latest_version(spark, scooter_sales_folder(spark, data_dir, work_dir))
    sales = read_scooter_sales(spark, stored or write_scooter_sales(spark, data_dir, work_dir))
    if partition_names is not None:
        sales = sales.filter(F.col("partition_name").isin(list(partition_names)))
    return summarize_products(sales)


def daily_table(sales: DataFrame) -> DataFrame:
    """Daily sales count and rounded revenue per scooter product."""
    return agg.daily_sales(sales, ["product_id", "model"], "sales_transaction_date", "sales_amount")


def daily_product_sales(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Store and return the daily sales table of scooter products."""
    sales = scooter_sales(spark, data_dir, work_dir)
    return store_table(daily_table(sales), work_path(spark, "sales", "daily_product_sales", work_dir=work_dir))


def growth_table(daily: DataFrame) -> DataFrame:
    """Cumulative sales, 7-row trailing sales and week-over-week growth per product.

    A week is seven sale rows; days without sales are not filled.  Each stage
    is rounded to 2 places before the next one uses it.
    """
    out = agg.cumulative_sum(daily, "daily_sales", "sale_date", ["product_id"], "cumulative_sales")
    out = agg.rolling_sum(out, "daily_sales", "sale_date", ["product_id"], "cumu_sales_7_days", rows=7)
    out = out.withColumns({"cumulative_sales": F.col("cumulative_sales").cast("decimal(38,2)"),
                           "cumu_sales_7_days": F.col("cumu_sales_7_days").cast("decimal(38,2)")})
    return agg.lag_growth(out, "cumulative_sales", "sale_date", ["product_id"],
                          "pct_weekly_increase_cumu_sales", offset=7)


def launch_growth_daily(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Store and return the daily growth table of scooter products."""
    daily = daily_product_sales(spark, data_dir, work_dir)
    return store_table(growth_table(daily), work_path(spark, "sales", "launch_growth_daily", work_dir=work_dir))


def first_crossing(growth: DataFrame, scooters: DataFrame, threshold: float = 10.0) -> DataFrame:
    """First sale date with rounded growth strictly under ``threshold``, and days since launch."""
    crossings = agg.first_below(growth, "sale_date", "pct_weekly_increase_cumu_sales", threshold,
                                by=["product_id"], out="first_date_below_10", value_out="growth_that_day")
    dim = scooters.select("product_id", "model", "production_start_date")
    # One crossing row per scooter: at most the validated partition list.
    out = agg.days_to_threshold(crossings, dim, ["product_id"], "first_date_below_10",
                                "production_start_date", "days_to_below_10", broadcast_crossings=True)
    return out.select("product_id", "model", "first_date_below_10", "growth_that_day",
                      F.col("days_to_below_10").cast("int"))


def launch_growth_plan(products: DataFrame, purchases: DataFrame, threshold: float = 10.0) -> DataFrame:
    """The whole growth analysis as one lazy plan over the two sources."""
    sales = build_scooter_sales(products, purchases)
    growth = growth_table(daily_table(sales))
    return first_crossing(growth, scooter_dimension(products), threshold)


def launch_growth(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """For each scooter, when weekly growth first falls under the threshold and how long after launch."""
    return launch_growth_plan(read_table(spark, data_dir, "products"),
                              read_table(spark, data_dir, "purchases"), threshold)


def launch_comparison(spark: SparkSession, data_dir: str, sale_days: int = 14) -> DataFrame:
    """Every two scooter launches side by side: second-week growth, days until growth fell under 10 %, and price.

    The second week ends with the 14th day with sales on or after the launch
    date; growth is NULL for a product with fewer.
    """
    products = read_table(spark, data_dir, "products")
    scooters = scooter_dimension(products)
    growth = growth_table(daily_table(build_scooter_sales(products, read_table(spark, data_dir, "purchases"))))
    nth = F.row_number().over(Window.partitionBy("product_id").orderBy("sale_date"))
    week2 = (growth.join(F.broadcast(scooters.select("product_id", "production_start_date")), "product_id")
             .where(F.col("sale_date") >= F.to_date("production_start_date")).withColumn("nth", nth).where(F.col("nth") == sale_days)
             .select("product_id", F.col("pct_weekly_increase_cumu_sales").alias("week2_growth")))
    below = first_crossing(growth, scooters).select("product_id", "days_to_below_10")
    # One row per scooter, so at most as many as there are partitions; stored, as both sides of a pair read it.
    launches = store_table(scooters.select("product_id", "model", "base_msrp").join(week2, "product_id", "left").join(below, "product_id", "left"),
                           work_path(spark, "sales", "launches"))
    a, b = (launches.select(F.col("product_id").alias(f"product_{x}"), *[F.col(c).alias(f"{c}_{x}") for c in launches.columns[1:]]) for x in "ab")
    both = a.join(F.broadcast(b), F.col("product_a") < F.col("product_b"))
    return both.withColumn("growth_ratio", F.round(F.try_divide("week2_growth_a", "week2_growth_b"), 2)).select(
        "product_a", "product_b", "model_a", "model_b", "base_msrp_a", "base_msrp_b", "week2_growth_a", "week2_growth_b",
        "growth_ratio", "days_to_below_10_a", "days_to_below_10_b")


def one_product_sales(spark: SparkSession, data_dir: str, product_id: int = 7, work_dir: str | None = None) -> DataFrame:
    """All stored sales of one scooter, read from its own partition only.

    An id that no partition is meant for is an error; a scooter without sales gives no rows.
    """
    if product_id not in SCOOTER_PARTITION_IDS:
        raise ValueError(f"product_id {product_id} has no partition; those that have: {SCOOTER_PARTITION_IDS}")
    named = scooter_dimension(read_table(spark, data_dir, "products")).where(F.col("product_id") == product_id).select("partition_name").first()
    stored = latest_version(spark, scooter_sales_folder(spark, data_dir, work_dir)) or write_scooter_sales(spark, data_dir, work_dir)
    return read_scooter_sales(spark, stored).where((F.col("partition_name") == (named and named[0])) & (F.col("product_id") == product_id))


def channel_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales count and revenue per product and channel, whose case and outer white space don't matter."""
    blank = r"(?U)^\s+|(?<!\s)\s+$"
    return (read_table(spark, data_dir, "purchases")
            .groupBy("product_id", F.to_date("sales_transaction_date").alias("sale_date"), F.lower(F.regexp_replace("channel", blank, "")).alias("channel"))
            .agg(F.count(F.lit(1)).alias("sales_count"), F.sum("sales_amount").cast("decimal(28,2)").alias("revenue")))


def local_sale_time(spark: SparkSession, data_dir: str, zone: str = "-04:00") -> DataFrame:
    """Each purchase's instant and date in the reporting zone (fixed offset, no daylight saving)."""
    p = read_table(spark, data_dir, "purchases")
    local = local_time("sales_transaction_date", zone)
    return p.select("customer_id", "product_id", "sales_transaction_date",
                    local.alias("local_transaction_time"), F.to_date(local).alias("local_sale_date"))


def approx_distinct_buyers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per product, with the exact row count.

    The sketch is a fixed-size buffer per product, so memory does not grow with
    the table; a relative standard deviation of 1% keeps estimates well within 5%.
    """
    p = read_table(spark, data_dir, "purchases")
    return p.groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_buyers"),
        F.count(F.lit(1)).alias("exact_rows"))


def approx_sales_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of sale amounts per product from a bounded-size quantile sketch."""
    p = read_table(spark, data_dir, "purchases")
    q = F.percentile_approx("sales_amount", [0.25, 0.5, 0.75], accuracy)
    return (p.groupBy("product_id")
             .agg(F.count("sales_amount").alias("n"), q.alias("_q"))
             .select("product_id", "n",
                     *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["q1", "q2", "q3"])]))


# Reference SQL (DuckDB) for the results above, over tables named as the sources.
SCOOTER_SALES_SQL = """
WITH s AS (
  SELECT product_id, model, product_type,
         CASE WHEN count(*) OVER (PARTITION BY model) > 1
              THEN replace(model, ' ', '_') || '_' || CAST(year(production_start_date) AS VARCHAR)
              ELSE replace(model, ' ', '_') END AS partition_name
  FROM products WHERE product_type = 'scooter')
SELECT s.model, s.product_type, p.product_id, p.customer_id, p.sales_transaction_date,
       CAST(p.sales_transaction_date AS DATE) AS sale_date, p.sales_amount, p.channel,
       p.dealership_id, s.partition_name
FROM purchases p JOIN s ON p.product_id = s.product_id
"""

PRODUCT_SALES_SUMMARY_SQL = f"""
WITH ss AS ({SCOOTER_SALES_SQL})
SELECT product_id, model, partition_name, count(*) AS number_of_sales,
       CAST(round(sum(sales_amount), 2) AS DECIMAL(28,2)) AS total_revenue,
       max(sale_date) AS latest_sale_date
FROM ss GROUP BY product_id, model, partition_name
"""

DAILY_PRODUCT_SALES_SQL = f"""
WITH ss AS ({SCOOTER_SALES_SQL})
SELECT product_id, model, sale_date, count(*) AS daily_sales_count,
       CAST(round(sum(sales_amount), 2) AS DECIMAL(28,2)) AS daily_sales
FROM ss GROUP BY product_id, model, sale_date
"""

LAUNCH_GROWTH_DAILY_SQL = f"""
WITH d AS ({DAILY_PRODUCT_SALES_SQL}),
c AS (
  SELECT *,
    CAST(round(sum(daily_sales) OVER (PARTITION BY product_id ORDER BY sale_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DECIMAL(38,2)) AS cumulative_sales,
    CAST(round(sum(daily_sales) OVER (PARTITION BY product_id ORDER BY sale_date
         ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 2) AS DECIMAL(38,2)) AS cumu_sales_7_days
  FROM d),
g AS (
  SELECT *, CAST((cumulative_sales - lag(cumulative_sales, 7) OVER w) * 100 AS HUGEINT) AS num_cents,
            CAST(lag(cumulative_sales, 7) OVER w * 100 AS HUGEINT) AS den_cents
  FROM c WINDOW w AS (PARTITION BY product_id ORDER BY sale_date))
SELECT product_id, model, sale_date, daily_sales_count, daily_sales, cumulative_sales, cumu_sales_7_days,
  CASE WHEN den_cents IS NULL OR den_cents = 0 THEN NULL
       ELSE CAST(sign(num_cents) * sign(den_cents)
                 * ((abs(num_cents) * 20000 + abs(den_cents)) // (2 * abs(den_cents))) AS DOUBLE) / 100
  END AS pct_weekly_increase_cumu_sales
FROM g
"""

LAUNCH_GROWTH_SQL = f"""
WITH g AS ({LAUNCH_GROWTH_DAILY_SQL}),
f AS (
  SELECT product_id, min(sale_date) FILTER (WHERE pct_weekly_increase_cumu_sales < 10) AS first_date_below_10,
         arg_min(pct_weekly_increase_cumu_sales, sale_date) FILTER (WHERE pct_weekly_increase_cumu_sales < 10)
           AS growth_that_day
  FROM g GROUP BY product_id)
SELECT p.product_id, p.model, f.first_date_below_10, f.growth_that_day,
       CAST(datediff('day', CAST(p.production_start_date AS DATE), f.first_date_below_10) AS INTEGER)
         AS days_to_below_10
FROM products p LEFT JOIN f ON p.product_id = f.product_id
WHERE p.product_type = 'scooter'
"""

LAUNCH_COMPARISON_SQL = f"""
WITH n AS (
  SELECT g.product_id, pct_weekly_increase_cumu_sales AS growth,
         row_number() OVER (PARTITION BY g.product_id ORDER BY sale_date) AS nth
  FROM ({LAUNCH_GROWTH_DAILY_SQL}) g JOIN products p ON p.product_id = g.product_id
  WHERE sale_date >= CAST(production_start_date AS DATE)),
l AS (
  SELECT p.product_id, p.model, p.base_msrp, n.growth, c.days_to_below_10
  FROM products p LEFT JOIN n ON n.product_id = p.product_id AND nth = 14
  LEFT JOIN ({LAUNCH_GROWTH_SQL}) c ON c.product_id = p.product_id
  WHERE p.product_type = 'scooter')
SELECT a.product_id AS product_a, b.product_id AS product_b, a.model AS model_a, b.model AS model_b,
       a.base_msrp AS base_msrp_a, b.base_msrp AS base_msrp_b, a.growth AS week2_growth_a, b.growth AS week2_growth_b,
       CASE WHEN b.growth <> 0 THEN round(a.growth / b.growth, 2) END AS growth_ratio,
       a.days_to_below_10 AS days_to_below_10_a, b.days_to_below_10 AS days_to_below_10_b
FROM l a JOIN l b ON a.product_id < b.product_id
"""

ONE_PRODUCT_SALES_SQL = f"SELECT * FROM ({SCOOTER_SALES_SQL}) WHERE product_id = 7"

CHANNEL_DAILY_SALES_SQL = r"""
SELECT product_id, CAST(sales_transaction_date AS DATE) AS sale_date,
       lower(regexp_replace(channel, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS channel,
       count(*) AS sales_count, CAST(sum(sales_amount) AS DECIMAL(28,2)) AS revenue
FROM purchases GROUP BY ALL
"""

LOCAL_SALE_TIME_SQL = """
SELECT customer_id, product_id, sales_transaction_date,
       sales_transaction_date - INTERVAL 4 HOUR AS local_transaction_time,
       CAST(sales_transaction_date - INTERVAL 4 HOUR AS DATE) AS local_sale_date
FROM purchases
"""
