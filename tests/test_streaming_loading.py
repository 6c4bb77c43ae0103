import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tabular_insights.sources import loading
from tabular_insights.streaming import email_touch
from tabular_insights.workspace import latest_version


def _split_purchases(src: str, dest: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), p)
        paths.append(p)
    return paths


def test_touch_stream_matches_batch(spark, sf001, tmp_path):
    out = email_touch.email_touch_stream(spark, sf001, work_dir=str(tmp_path))
    again = email_touch.email_touch_stream(spark, sf001, work_dir=str(tmp_path))
    p = spark.read.parquet(os.path.join(sf001, "purchases.parquet"))
    batch = email_touch.touches(p, spark.read.parquet(os.path.join(sf001, "products.parquet")),
                                spark.read.parquet(os.path.join(sf001, "emails.parquet")))
    assert sorted(out.collect()) == sorted(batch.collect()) == sorted(again.collect())


def test_sales_loader_quarantines_bad_rows(spark, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    # Made-up rows for the test: one good purchase, one without a customer; one email with a bad flag.
    spark.createDataFrame([(1, "M", "scooter", "100.00", "2020-01-01 00:00:00")],
                          "product_id long, model string, product_type string, b string, t string") \
        .select("product_id", "model", "product_type", F.col("b").cast("decimal(18,2)").alias("base_msrp"),
                F.to_timestamp_ntz("t").alias("production_start_date")) \
        .write.parquet(str(data / "products.parquet"))
    spark.createDataFrame([(1, 1, "2020-01-02 00:00:00"), (None, 1, "2020-01-02 00:00:00")],
                          "customer_id long, product_id long, t string") \
        .select("customer_id", "product_id", F.to_timestamp_ntz("t").alias("sales_transaction_date"),
                F.lit(None).cast("decimal(18,2)").alias("sales_amount"), F.lit("internet").alias("channel"),
                F.lit(None).cast("int").alias("dealership_id")) \
        .write.parquet(str(data / "purchases.parquet"))
    spark.createDataFrame([(1, 1, "hi", "2020-01-01 00:00:00", "t", "f"), (2, 1, "hi", "2020-01-01 00:00:00", "x", "f")],
                          "email_id long, customer_id long, email_subject string, t string, opened string, bounced string") \
        .select("email_id", "customer_id", "email_subject", F.to_timestamp_ntz("t").alias("sent_date"), "opened",
                "bounced").write.parquet(str(data / "emails.parquet"))
    work = str(tmp_path / "work")
    for _ in range(2):
        out = {r["table_name"]: r for r in loading.load_sales_sources(spark, str(data), work).collect()}
    assert (out["purchases"]["rows_stored"], out["purchases"]["rows_quarantined"]) == (1, 1)
    assert (out["emails"]["rows_stored"], out["emails"]["rows_quarantined"]) == (1, 1)
    assert spark.read.parquet(latest_version(spark, work + "/tables/purchases")).count() == 1
    reasons = [r["reason"] for r in spark.read.parquet(latest_version(spark, work + "/quarantine/emails")).collect()]
    assert reasons == ["opened is not 't' or 'f'"]
