"""Emails each scooter buyer received in the 30 days before a purchase, as purchases stream in.

Purchases arrive as a stream; the product catalogue and the emails are
tables.  Each micro-batch is joined to the emails by customer and window of
time, so years of older emails never pair up.  Inside a micro-batch the join finds
hot customers and salts them, so a fleet customer does not land in one task.
Each epoch's pairs go to a fresh folder under the epoch; readers take one
committed write per epoch, so a replayed epoch after a stop never adds
duplicates, and late purchases are matched like any other.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.funnel import pair_sales_with_emails
from ..plans.sales import scooter_dimension
from ..sources.tables import SCHEMAS, read_table, stream_path
from ..workspace import work_path

TOUCH_COLUMNS = ["product_id", "customer_id", "sales_transaction_date", "email_id", "sent_date",
                 "opened", "bounced"]
TOUCH_SCHEMA = ("product_id bigint, customer_id bigint, sales_transaction_date timestamp_ntz, "
                "email_id bigint, sent_date timestamp_ntz, opened string, bounced string")


def touches(purchases: DataFrame, products: DataFrame, emails: DataFrame, days: int = 30) -> DataFrame:
    """Scooter purchases paired with the buyer's emails of the preceding ``days`` days."""
    dim = scooter_dimension(products).select("product_id")
    sales = purchases.join(F.broadcast(dim), "product_id").select(
        "product_id", "customer_id", "sales_transaction_date")
    return pair_sales_with_emails(sales, emails, days).select(*TOUCH_COLUMNS)


def run_touch_stream(spark: SparkSession, source: str, products: DataFrame, emails: DataFrame, state_dir: str,
                     days: int = 30, max_files_per_trigger: int | None = None) -> None:
    """Process every purchase file not yet seen under ``source`` and stop."""
    reader = spark.readStream.schema(SCHEMAS["purchases"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    out_dir = f"{state_dir}/pairs"

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        from ..workspace import new_version_name
        touches(batch, products, emails, days).write.mode("errorifexists").parquet(
            f"{out_dir}/epoch={epoch:012d}/{new_version_name()}")

    (stream.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint")
           .foreachBatch(write_epoch).trigger(availableNow=True).start().awaitTermination())


def read_touches(spark: SparkSession, state_dir: str) -> DataFrame:
    """All pairs emitted so far."""
    from ..workspace import latest_version, list_children
    out_dir = f"{state_dir}/pairs"
    # One committed write per epoch: a replayed epoch wrote the same pairs again.
    paths = [p for p in (latest_version(spark, f"{out_dir}/{n}") for n in list_children(spark, out_dir)
                         if n.startswith("epoch=")) if p is not None]
    if not paths:
        return spark.createDataFrame([], TOUCH_SCHEMA)
    return spark.read.schema(TOUCH_SCHEMA).parquet(*paths).select(*TOUCH_COLUMNS)


def email_touch_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None, days: int = 30,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the purchases of a data folder and return every pair emitted."""
    source = stream_path(spark, data_dir, "purchases")
    tag = hashlib.md5(source.encode("utf-8")).hexdigest()[:12]
    state_dir = work_path(spark, "streams", f"email_touch_{tag}_{days}", work_dir=work_dir)
    run_touch_stream(spark, source, read_table(spark, data_dir, "products"), read_table(spark, data_dir, "emails"),
                     state_dir, days, max_files_per_trigger)
    return read_touches(spark, state_dir)


EMAIL_TOUCH_SQL = """
SELECT p.product_id, p.customer_id, p.sales_transaction_date, e.email_id, e.sent_date, e.opened, e.bounced
FROM purchases p JOIN products s ON p.product_id = s.product_id AND s.product_type = 'scooter'
JOIN emails e ON p.customer_id = e.customer_id
WHERE e.sent_date < p.sales_transaction_date
  AND datediff('day', CAST(e.sent_date AS DATE), CAST(p.sales_transaction_date AS DATE)) <= 30
"""
