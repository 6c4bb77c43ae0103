"""Email-to-purchase funnel for scooter products.

Every scooter sale is paired with the emails its buyer received.  For a
product, the relevant emails are those sent in the 30 days before the sale,
minus general promotions recognised by subject patterns.  The funnel counts
those pairs, their opens and the share of buyers reached.

Plan shape: the pair join is an equi-join on customer_id.  One fleet customer
holds a large share of all sales, so hot customers are found with one
aggregation pass and their sales are spread over several salt values (the
matching emails are copied per salt), which keeps every task bounded.  The
lookback join also matches on windows of time, so a sale only meets emails
sent shortly before it, however many years of them there are.  Distinct buyer counts deduplicate (product,
customer) map-side before they shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.aggregates import distinct_count
from ..operators.relational import like_any, lookback_condition, salted_join
from ..sources.tables import read_table
from ..workspace import work_path, write_version
from .sales import SCOOTER_SALES_SQL, build_scooter_sales

PAIR_COLUMNS = ["sales_transaction_date", "product_id", "email_id", "customer_id", "email_subject",
                "sent_date", "opened", "bounced"]

# Subject patterns of general promotions left out of each product's funnel
# (SQL LIKE patterns, matched case-insensitively).
PROMOTION_PATTERNS: dict[int, list[str]] = {
    7: ["%Black Friday%", "%25% off all EVs%", "%It's a Christmas Miracle!%",
        "%A New Year, And Some New EVs%"],
    3: ["%25% off all EVs%", "%Like a Bat out of Heaven%", "%Save the Planet%", "%An Electric Car%",
        "%We cut you a deal%", "%Black Friday. Green Cars.%", "%Zoom%"],
}

LOOKBACK_DAYS = 30


def pair_sales_with_emails(sales: DataFrame, emails: DataFrame, lookback_days: int | None = None) -> DataFrame:
    """Pair each sale row with each email row of the same customer.

    With ``lookback_days`` only emails strictly before the sale and at most
    that many calendar days earlier are kept.  Time is cut into windows as long
    as the lookback, and a sale joins the emails of its own window and the one
    before.  Repeated rows multiply, as in any join.
    """
    s = sales.select("customer_id", "product_id", "sales_transaction_date")
    if lookback_days is None:
        return salted_join(s, emails, ["customer_id"]).select(*PAIR_COLUMNS)

    def window_of(ts: str) -> Column:
        return F.floor(F.unix_date(F.to_date(ts)) / (lookback_days + 1))
    own = window_of("sales_transaction_date")
    joined = salted_join(s.withColumn("_window", F.explode(F.array(own - 1, own))),
                         emails.withColumn("_window", window_of("sent_date")), ["customer_id", "_window"])
    in_range = lookback_condition(F.col("sent_date"), F.col("sales_transaction_date"), lookback_days)
    return joined.filter(in_range).select(*PAIR_COLUMNS)


def credit_last_emails(sales: DataFrame, emails: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Each sale with the last email its buyer got before it, as the struct ``email``.

    ``email`` is NULL where none was sent in the ``lookback_days`` calendar days
    before.  Sales and emails of a customer pass by in order of time, one day
    at a time, and each day starts with the last email of the days before: no
    pairs arise, and a task never holds more than a day of a large customer.
    """
    email = F.struct("sent_date", "email_id", "email_subject", "opened")
    sent = emails.select("customer_id", F.to_date("sent_date").alias("day"), F.col("sent_date").alias("at"), email.alias("email"), F.lit(None).alias("sale"))
    sold = sales.select("customer_id", F.to_date("sales_transaction_date").alias("day"), F.col("sales_transaction_date").alias("at"),
                        F.lit(None).alias("email"), F.struct(*sales.columns).alias("sale"))
    days = sold.select("customer_id", "day", "email").unionByName(sent.select("customer_id", "day", "email")).groupBy("customer_id", "day").agg(F.max("email").alias("last"))
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (days.withColumn("email", F.last("last", ignorenulls=True).over(earlier)).where("email is not null")
               .select("customer_id", "day", F.col("email.sent_date").alias("at"), "email", F.lit(None).alias("sale")))
    # A sale comes before an email of the same moment, and of such emails the one with the largest id comes last.
    so_far = Window.partitionBy("customer_id", "day").orderBy("at", F.col("email").isNotNull(), "email.email_id").rowsBetween(Window.unboundedPreceding, 0)
    found = sold.unionByName(sent).unionByName(carried).withColumn("email", F.last("email", ignorenulls=True).over(so_far)).where("sale is not null")
    recent = F.datediff("sale.sales_transaction_date", "email.sent_date") <= lookback_days
    return found.select("sale.*", F.when(recent, F.col("email")).alias("email"))


def email_sales_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, buyers and revenue per product and subject of the last delivered email before the sale."""
    sales = build_scooter_sales(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "purchases"))
    credited = credit_last_emails(sales.select("product_id", "customer_id", "sales_transaction_date", "sales_amount"),
                                  read_table(spark, data_dir, "emails").where("bounced = 'f'"))
    return credited.groupBy("product_id", F.col("email").isNotNull().alias("emailed"), F.col("email.email_subject").alias("email_subject")).agg(
        F.count(F.lit(1)).alias("sales_count"), F.count_distinct("customer_id").alias("buyers"),
        F.count_if(F.col("email.opened") == "t").alias("opened_sales"), F.sum("sales_amount").cast("decimal(28,2)").alias("revenue"))


def sales_email_pairs(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Store every scooter sale paired with every email to the same customer.

    Stored partitioned by product and range-ordered by send date, so filters on
    product and date skip most files and row groups.
    """
    sales = build_scooter_sales(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "purchases"))
    pairs = pair_sales_with_emails(sales, read_table(spark, data_dir, "emails"))
    path = work_path(spark, "funnel", "sales_email_pairs", work_dir=work_dir)
    laid_out = pairs.repartitionByRange("product_id", "sent_date").sortWithinPartitions("product_id", "sent_date")
    version = write_version(laid_out, path, ["product_id"])
    return spark.read.schema(pairs.schema).parquet(version).select(*PAIR_COLUMNS)


def exclusion_filter(patterns: Mapping[int, Sequence[str]]) -> Column:
    """Keep a pair when its subject is present and matches none of its product's patterns."""
    subject = F.col("email_subject")
    keep = None
    for product, pats in patterns.items():
        cond = ~like_any(subject, pats)
        keep = F.when(F.col("product_id") == product, cond) if keep is None else \
            keep.when(F.col("product_id") == product, cond)
    return subject.isNotNull() & keep.otherwise(F.lit(True))


def relevant_emails_plan(products: DataFrame, purchases: DataFrame, emails: DataFrame,
                         patterns: Mapping[int, Sequence[str]] = PROMOTION_PATTERNS,
                         lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Pairs sent in the lookback window before a sale of the listed products, minus promotions."""
    sales = build_scooter_sales(products, purchases).filter(F.col("product_id").isin(list(patterns)))
    pairs = pair_sales_with_emails(sales, emails, lookback_days)
    return pairs.filter(exclusion_filter(patterns))


def relevant_product_emails(spark: SparkSession, data_dir: str,
                            patterns: Mapping[int, Sequence[str]] = PROMOTION_PATTERNS,
                            lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Relevant sale-email pairs for products 7 and 3."""
    return relevant_emails_plan(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "purchases"),
                                read_table(spark, data_dir, "emails"), patterns, lookback_days)


def funnel_plan(products: DataFrame, purchases: DataFrame, emails: DataFrame,
                patterns: Mapping[int, Sequence[str]] = PROMOTION_PATTERNS,
                lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per product: pairs, opens, open rate, buyers and the share of buyers reached."""
    spark = products.sparkSession
    pairs = relevant_emails_plan(products, purchases, emails, patterns, lookback_days)
    sales = build_scooter_sales(products, purchases).filter(F.col("product_id").isin(list(patterns)))
    wanted = spark.createDataFrame([(int(p),) for p in patterns], "product_id bigint")
    counts = pairs.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("relevant_emails"),
        F.count_if(F.col("opened") == "t").alias("opened_emails"))
    buyers = distinct_count(sales, "customer_id", ["product_id"], "buyers")
    received = distinct_count(pairs.filter(F.col("bounced") == "f"), "customer_id", ["product_id"], "_received")
    opened = distinct_count(pairs.filter(F.col("opened") == "t"), "customer_id", ["product_id"], "_opened")
    j = (wanted.join(counts, "product_id", "left").join(buyers, "product_id", "left")
               .join(received, "product_id", "left").join(opened, "product_id", "left"))
    rel = F.coalesce(F.col("relevant_emails"), F.lit(0))
    opn = F.coalesce(F.col("opened_emails"), F.lit(0))
    b = F.coalesce(F.col("buyers"), F.lit(0))

    def pct(num: Column, den: Column) -> Column:
        return F.round(F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double"))) * 100, 2)

    return j.select(
        "product_id", rel.alias("relevant_emails"), opn.alias("opened_emails"),
        pct(opn, rel).alias("open_rate_pct"), b.alias("buyers"),
        pct(F.coalesce(F.col("_received"), F.lit(0)), b).alias("pct_buyers_received"),
        pct(F.coalesce(F.col("_opened"), F.lit(0)), b).alias("pct_buyers_opened"))


def email_funnel(spark: SparkSession, data_dir: str,
                 patterns: Mapping[int, Sequence[str]] = PROMOTION_PATTERNS,
                 lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Email funnel for products 7 and 3."""
    return funnel_plan(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "purchases"),
                       read_table(spark, data_dir, "emails"), patterns, lookback_days)


def _sql_exclusions(patterns: Mapping[int, Sequence[str]]) -> str:
    parts = []
    for product, pats in patterns.items():
        likes = " OR ".join("email_subject ILIKE '" + p.replace("'", "''") + "'" for p in pats)
        parts.append(f"(product_id = {product} AND NOT ({likes}))")
    return " OR ".join(parts)


_SCOOTER_SALES_CORE = """
SELECT p.customer_id, p.product_id, p.sales_transaction_date
FROM purchases p JOIN products s ON p.product_id = s.product_id WHERE s.product_type = 'scooter'
"""

SALES_EMAIL_PAIRS_SQL = f"""
SELECT s.sales_transaction_date, s.product_id, e.email_id, e.customer_id, e.email_subject,
       e.sent_date, e.opened, e.bounced
FROM ({_SCOOTER_SALES_CORE}) s JOIN emails e ON s.customer_id = e.customer_id
"""

RELEVANT_PRODUCT_EMAILS_SQL = f"""
SELECT * FROM ({SALES_EMAIL_PAIRS_SQL}) x
WHERE product_id IN (7, 3) AND sent_date < sales_transaction_date
  AND datediff('day', CAST(sent_date AS DATE), CAST(sales_transaction_date AS DATE)) <= 30
  AND email_subject IS NOT NULL AND ({_sql_exclusions(PROMOTION_PATTERNS)})
"""

EMAIL_FUNNEL_SQL = f"""
WITH r AS ({RELEVANT_PRODUCT_EMAILS_SQL}),
s AS (SELECT * FROM ({_SCOOTER_SALES_CORE}) z WHERE product_id IN (7, 3)),
w AS (SELECT * FROM (VALUES (7), (3)) t(product_id)),
c AS (SELECT product_id, count(*) AS n, count(*) FILTER (WHERE opened = 't') AS o,
             count(DISTINCT customer_id) FILTER (WHERE bounced = 'f') AS rb,
             count(DISTINCT customer_id) FILTER (WHERE opened = 't') AS ob
      FROM r GROUP BY product_id),
b AS (SELECT product_id, count(DISTINCT customer_id) AS buyers FROM s GROUP BY product_id)
SELECT CAST(w.product_id AS BIGINT) AS product_id,
       CAST(coalesce(c.n, 0) AS BIGINT) AS relevant_emails,
       CAST(coalesce(c.o, 0) AS BIGINT) AS opened_emails,
       round(CAST(coalesce(c.o, 0) AS DOUBLE) / nullif(coalesce(c.n, 0), 0) * 100, 2) AS open_rate_pct,
       CAST(coalesce(b.buyers, 0) AS BIGINT) AS buyers,
       round(CAST(coalesce(c.rb, 0) AS DOUBLE) / nullif(coalesce(b.buyers, 0), 0) * 100, 2) AS pct_buyers_received,
       round(CAST(coalesce(c.ob, 0) AS DOUBLE) / nullif(coalesce(b.buyers, 0), 0) * 100, 2) AS pct_buyers_opened
FROM w LEFT JOIN c ON w.product_id = c.product_id LEFT JOIN b ON w.product_id = b.product_id
"""

EMAIL_SALES_CREDIT_SQL = f"""
WITH s AS (SELECT *, row_number() OVER () AS sale_no FROM ({SCOOTER_SALES_SQL})),
m AS (
  SELECT s.sale_no, arg_max({{'subject': e.email_subject, 'opened': e.opened}}, (e.sent_date, e.email_id)) AS email
  FROM s JOIN emails e ON e.customer_id = s.customer_id AND e.bounced = 'f' AND e.sent_date < s.sales_transaction_date
    AND datediff('day', CAST(e.sent_date AS DATE), CAST(s.sales_transaction_date AS DATE)) <= 30
  GROUP BY s.sale_no)
SELECT s.product_id, m.sale_no IS NOT NULL AS emailed, m.email.subject AS email_subject, count(*) AS sales_count,
       count(DISTINCT s.customer_id) AS buyers, count(*) FILTER (WHERE m.email.opened = 't') AS opened_sales,
       CAST(sum(s.sales_amount) AS DECIMAL(28,2)) AS revenue
FROM s LEFT JOIN m ON m.sale_no = s.sale_no GROUP BY ALL
"""
