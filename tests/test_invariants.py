"""Invariants that hold for any input: open versions, shares, fact row counts."""

from pyspark.sql import functions as F

from martkit.plans import dashboard as db
from martkit.plans import order_analytics as oa
from martkit.plans import warehouse as wh
from martkit.plans import warehouse_jobs as wj


def test_each_history_has_one_open_version(spark, sf):
    rows = wh.with_validity(wh.product_rows(spark.read.parquet(f"{sf}/crm_prd_info.parquet")))
    open_per_key = rows.groupBy("source_key").agg(F.count_if(F.col("prd_end_dt").isNull()).alias("open"))
    assert open_per_key.where(F.col("open") != 1).count() == 0


def test_channel_shares_sum_to_one(spark, sf):
    page = db.executive_job(spark, sf)
    total = page.where((F.col("sheet") == "revenue_by_channel") & (F.col("measure") == "share")).agg(F.sum("value")).first()[0]
    assert abs(total - 1.0) < 1e-9


def test_category_percentages_sum_to_a_hundred(spark, sf):
    pct = oa.revenue_share_by_category_job(spark, sf).agg(F.sum("pct")).first()[0]
    groups = oa.revenue_share_by_category_job(spark, sf).count()
    assert abs(float(pct) - 100.0) <= 0.005 * groups


def test_fact_keeps_its_rows_when_dimension_keys_are_unique(spark, sf):
    silver = wj.SilverFrames(spark, sf)
    customers = wh.dim_customers(silver.customers, silver.demographics, silver.locations)
    products = wh.dim_products(silver.products, silver.categories)
    unique_products = products.dropDuplicates(["product_number"])
    unique_customers = customers.dropDuplicates(["customer_id"])
    fact = wh.fact_sales(silver.sales, unique_products, unique_customers)
    assert fact.count() == silver.sales.count()
    keys = customers.select("customer_key")
    assert keys.distinct().count() == keys.count()
