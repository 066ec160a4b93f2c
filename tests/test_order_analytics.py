import pytest
from pyspark.sql import functions as F

from martkit.plans import order_analytics as oa
from tests.oracle import assert_same, rows_of_spark

EXACT = [
    (oa.kpis_job, oa.KPIS_SQL, False),
    (oa.orders_by_weekday_job, oa.ORDERS_BY_WEEKDAY_SQL, False),
    (oa.orders_by_month_job, oa.ORDERS_BY_MONTH_SQL, False),
    (oa.revenue_share_by_category_job, oa.REVENUE_SHARE_BY_CATEGORY_SQL, True),
    (oa.revenue_share_by_size_job, oa.REVENUE_SHARE_BY_SIZE_SQL, True),
    (oa.quantity_count_by_category_job, oa.QUANTITY_COUNT_BY_CATEGORY_SQL, True),
    (oa.top5_by_revenue_job, oa.TOP5_BY_REVENUE_SQL, True),
    (oa.bottom5_by_revenue_job, oa.BOTTOM5_BY_REVENUE_SQL, True),
    (oa.top5_by_quantity_job, oa.TOP5_BY_QUANTITY_SQL, True),
    (oa.bottom5_by_quantity_job, oa.BOTTOM5_BY_QUANTITY_SQL, True),
    (oa.top5_by_orders_job, oa.TOP5_BY_ORDERS_SQL, True),
    (oa.bottom5_by_orders_job, oa.BOTTOM5_BY_ORDERS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", EXACT, ids=[j.__name__ for j, _, _ in EXACT])
def test_matches_expected_sql(spark, sf, job, sql, ordered):
    assert_same(job(spark, sf), sf, sql, ordered=ordered)


def test_count_is_not_sum(spark):
    lines = spark.createDataFrame(
        [(1, "Classic", 3), (2, "Classic", 1), (3, "Classic", None)],
        "order_id bigint, pizza_category string, quantity bigint",
    )
    assert oa.quantity_count_by_category(lines).collect()[0]["quantity_count"] == 2


def test_kpis_on_odd_rows(spark):
    # Made-up order lines for the test, with nulls.
    lines = spark.createDataFrame(
        [(1, 3, "10.00"), (1, 1, "5.00"), (2, None, None), (None, 2, "1.005")],
        "order_id bigint, quantity bigint, total_price string",
    ).withColumn("total_price", F.col("total_price").cast("decimal(18,2)"))
    row = oa.kpis(lines).collect()[0]
    assert row["total_orders"] == 2
    assert row["total_units"] == 6
    assert float(row["units_per_order"]) == 3.0
    assert float(row["total_revenue"]) == 16.01


def test_approx_months_within_bound(spark, sf):
    exact = dict(rows_of_spark(oa.orders_by_month_job(spark, sf)))
    approx = dict(rows_of_spark(oa.orders_by_month_approx_job(spark, sf)))
    assert exact.keys() == approx.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_store_all_results(spark, small):
    out = {r["result_name"]: r["result_rows"] for r in oa.order_analytics_job(spark, small).collect()}
    assert len(out) == 12
    assert out["pizza_kpis"] == 1
    assert out["pizza_top5_by_revenue"] <= 5
    again = {r["result_name"]: r["result_rows"] for r in oa.order_analytics_job(spark, small).collect()}
    assert again == out


def test_orders_by_hour_matches_expected_sql(spark, sf):
    assert_same(oa.orders_by_hour_job(spark, sf), sf, oa.ORDERS_BY_HOUR_SQL)


def test_units_sold_sums_quantities_and_ranks_both_ways(spark):
    # Made-up order lines for the test.
    rows = [("Veg", "B", 3), ("Veg", "B", 1), ("Veg", "B", None), ("Veg", "A", 4), (None, None, 4), ("Old", "C", None)]
    lines = spark.createDataFrame(rows, "pizza_category string, pizza_name string, quantity bigint")
    assert {tuple(r) for r in oa.units_sold(lines).collect()} == {
        ("category", "Veg", 8, 1), ("category", None, 4, 2), ("category", "Old", 0, 3),
        ("pizza", None, 4, 1), ("pizza", "A", 4, 2), ("pizza", "B", 4, 3), ("pizza", "C", 0, 4),
    }


def test_bought_together_matches_expected_sql(spark, small):
    assert_same(oa.bought_together_job(spark, small), small, oa.BOUGHT_TOGETHER_SQL)


def test_bought_together_counts_each_order_once(spark):
    # Made-up order lines for the test: a repeated line, lines without an order or a name.
    rows = [(1, "A"), (1, "B"), (1, "B"), (2, "A"), (3, "B"), (3, "A"), (4, "C"), (None, "A"), (None, "C"), (5, None)]
    found = oa.bought_together(spark.createDataFrame(rows, "order_id bigint, pizza_name string")).collect()
    assert [(r.name_a, r.name_b, r.orders, r.share) for r in found] == [("A", "B", 2, 0.5)]
    assert found[0].lift == pytest.approx(0.5 / (3 / 4 * 2 / 4))
