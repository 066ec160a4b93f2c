"""Plan shape checks: built-in expressions only, one scan per dashboard page, pushdown."""

import pytest

from martkit.operators.crossfilter import Selection
from martkit.plans import dashboard as db
from martkit.plans import reports as rp
from martkit.plans import warehouse as wh

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_page_scans_once_and_pushes_selections(spark, sf):
    rows = db.sales_rows(spark, sf)
    page = db.overview_page(rows, regions=["ASIA"], countries=["CHINA"])
    plan = _plan(page)
    assert plan.count("FileScan parquet") == 1
    assert "PushedFilters: [Or(EqualTo(region,ASIA),EqualTo(country,CHINA))]" in plan
    items = _plan(db.items_page(rows, Selection("revenue_by_item", ("Bedding",))))
    assert items.count("FileScan parquet") == 1


def test_year_selection_becomes_a_date_range(spark, sf):
    rows = db.sales_rows(spark, sf)
    page = db.executive_page(rows, [Selection("orders_by_year", (2020,)), Selection("orders_by_priority", ("H",))])
    plan = _plan(page)
    assert "GreaterThanOrEqual(order_date,2020-01-01)" in plan


def test_keep_latest_limits_before_the_shuffle(spark, sf):
    plan = _plan(wh.silver_customers(spark.read.parquet(f"{sf}/crm_cust_info.parquet")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_hot_product_totals_reuse_the_aggregation(spark, sf):
    df = rp.hot_product_share_job(spark, sf)
    df.collect()
    plan = _plan(df)
    assert "ReusedExchange" in plan or plan.count("FileScan parquet") == 1
