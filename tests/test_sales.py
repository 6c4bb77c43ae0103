import re

import pytest
from pyspark.sql import functions as F

from tabular_insights.plans import funnel, sales
from tabular_insights.operators import aggregates as agg
from tabular_insights.workspace import list_children
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name", ["sf001", "sf01", "odd_dir"])
def test_launch_growth_matches_sql(spark, request, name):
    d = request.getfixturevalue(name)
    n = assert_matches_sql(sales.launch_growth(spark, d), sales.LAUNCH_GROWTH_SQL, d)
    assert n == 7


def test_growth_tables_match_sql(spark, sf01, work_dir):
    assert_matches_sql(sales.scooter_sales(spark, sf01, work_dir), sales.SCOOTER_SALES_SQL, sf01)
    assert_matches_sql(sales.product_sales_summary(spark, sf01, work_dir=work_dir),
                       sales.PRODUCT_SALES_SUMMARY_SQL, sf01)
    assert_matches_sql(sales.daily_product_sales(spark, sf01, work_dir), sales.DAILY_PRODUCT_SALES_SQL, sf01)
    assert_matches_sql(sales.launch_growth_daily(spark, sf01, work_dir), sales.LAUNCH_GROWTH_DAILY_SQL, sf01)


def test_single_product_reads_one_partition(spark, sf001, work_dir):
    names = [r[0] for r in sales.scooter_sales(spark, sf001, work_dir).select("partition_name").distinct().collect()]
    folder = sales.scooter_sales_folder(spark, sf001, work_dir)
    stored = list_children(spark, folder)
    one = sales.product_sales_summary(spark, sf001, [names[0]], work_dir=work_dir)
    assert list_children(spark, folder) == stored  # nothing is written again
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*partition_name", plan)
    assert one.count() == 1


def test_unlisted_scooter_fails(spark):
    products = spark.createDataFrame(
        [(99, "Odd", "scooter", None)], "product_id bigint, model string, product_type string, production_start_date timestamp_ntz")
    with pytest.raises(Exception):
        sales.scooter_dimension(products).collect()


def test_week_is_seven_rows(spark):
    # Sales of 10 on each of 8 non-consecutive days.
    rows = [(1, f"2024-01-{2 * i + 1:02d}", "10.00") for i in range(8)]
    daily = spark.createDataFrame(rows, "product_id bigint, d string, a string").select(
        "product_id", F.to_date("d").alias("sale_date"), F.col("a").cast("decimal(28,2)").alias("daily_sales"))
    out = sales.growth_table(daily).orderBy("sale_date").collect()
    assert float(out[-1]["cumulative_sales"]) == 80.0
    assert float(out[-1]["cumu_sales_7_days"]) == 70.0
    assert out[-1]["pct_weekly_increase_cumu_sales"] == 700.0
    assert all(r["pct_weekly_increase_cumu_sales"] is None for r in out[:-1])


def test_rounded_growth_is_not_a_crossing(spark):
    df = spark.createDataFrame([(1, 1, 9.996), (1, 2, 10.0)], "p int, d int, g double")
    df = df.withColumn("g", F.round("g", 2))
    row = agg.first_below(df, "d", "g", 10.0, by=["p"]).first()
    assert row["first_below"] is None


@pytest.mark.parametrize("name", ["sf001", "sf01"])
def test_funnel_matches_sql(spark, request, name):
    d = request.getfixturevalue(name)
    assert_matches_sql(funnel.email_funnel(spark, d), funnel.EMAIL_FUNNEL_SQL, d)
    assert_matches_sql(funnel.relevant_product_emails(spark, d), funnel.RELEVANT_PRODUCT_EMAILS_SQL, d)


def test_pairs_match_sql(spark, sf001, work_dir):
    assert_matches_sql(funnel.sales_email_pairs(spark, sf001, work_dir), funnel.SALES_EMAIL_PAIRS_SQL, sf001)


def test_lookback_edges(spark):
    sales_df = spark.createDataFrame([(1, 7, "2024-01-31 12:00:00")], "customer_id bigint, product_id bigint, t string") \
        .select("customer_id", "product_id", F.to_timestamp_ntz("t").alias("sales_transaction_date"))
    emails = spark.createDataFrame(
        [(1, 1, "s", "2024-01-31 12:00:00"), (2, 1, "s", "2024-01-01 00:00:00"), (3, 1, "s", "2023-12-31 23:59:00")],
        "email_id bigint, customer_id bigint, email_subject string, t string") \
        .select("email_id", "customer_id", "email_subject", F.to_timestamp_ntz("t").alias("sent_date"),
                F.lit("t").alias("opened"), F.lit("f").alias("bounced"))
    kept = funnel.pair_sales_with_emails(sales_df, emails, 30).collect()
    assert [r["email_id"] for r in kept] == [2]


def test_like_patterns_case_insensitive(spark):
    df = spark.createDataFrame([(7, "25 dollars OFF ALL EVS"), (7, None), (7, "Hello")], "product_id bigint, email_subject string")
    kept = df.filter(funnel.exclusion_filter({7: ["%25% off all EVs%"]})).collect()
    assert [r["email_subject"] for r in kept] == ["Hello"]


@pytest.mark.parametrize("name", ["sf01", "odd_dir"])
def test_comparisons_channels_and_credits_match_sql(spark, request, name, work_dir):
    d = request.getfixturevalue(name)
    assert assert_matches_sql(sales.launch_comparison(spark, d), sales.LAUNCH_COMPARISON_SQL, d) == 21
    assert_matches_sql(sales.channel_daily_sales(spark, d), sales.CHANNEL_DAILY_SALES_SQL, d)
    assert_matches_sql(sales.one_product_sales(spark, d, 7, work_dir), sales.ONE_PRODUCT_SALES_SQL, d)
    assert_matches_sql(funnel.email_sales_credit(spark, d), funnel.EMAIL_SALES_CREDIT_SQL, d)


def test_one_product_reads_its_partition_and_fails_for_unlisted_ids(spark, sf001, work_dir):
    plan = sales.one_product_sales(spark, sf001, 3, work_dir)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*partition_name", plan)
    with pytest.raises(ValueError):
        sales.one_product_sales(spark, sf001, 13, work_dir)


def test_last_email_before_a_sale_gets_the_credit(spark):
    emails = spark.sql("""SELECT customer_id, email_id, email_subject, cast(sent AS timestamp_ntz) AS sent_date, 't' AS opened FROM VALUES
        (1, 1, 'a', '2024-01-01 10:00:00'), (1, 2, 'b', '2024-01-31 09:00:00'), (1, 3, 'c', '2024-01-31 09:00:00'), (2, 4, 'd', '2024-01-01 23:59:59')
        AS t(customer_id, email_id, email_subject, sent)""")
    sold = spark.sql("""SELECT customer_id, cast(sold AS timestamp_ntz) AS sales_transaction_date FROM VALUES (1, '2024-01-01 10:00:00'), (1, '2024-01-31 09:00:00'),
        (1, '2024-01-31 09:00:01'), (1, '2024-03-02 00:00:00'), (2, '2024-02-01 00:00:00'), (2, '2024-01-31 23:00:00'), (3, '2024-01-31 23:00:00')
        AS t(customer_id, sold)""")
    found = funnel.credit_last_emails(sold.union(sold), emails).selectExpr("customer_id", "cast(sales_transaction_date as string)", "email.email_id").collect()
    wanted = [(1, "2024-01-01 10:00:00", None), (1, "2024-01-31 09:00:00", 1), (1, "2024-01-31 09:00:01", 3), (1, "2024-03-02 00:00:00", None),
              (2, "2024-01-31 23:00:00", 4), (2, "2024-02-01 00:00:00", None), (3, "2024-01-31 23:00:00", None)]
    assert sorted(map(tuple, found), key=str) == sorted(wanted * 2, key=str)
