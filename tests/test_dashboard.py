import pytest
from pyspark.sql import functions as F

from martkit.operators.crossfilter import Selection
from martkit.plans import dashboard as db
from tests.oracle import assert_same, rows_of_spark, rows_of_sql

CASES = [
    (db.overview_job, db.OVERVIEW_SQL),
    (db.executive_job, db.EXECUTIVE_SQL),
    (db.revenue_trend_job, db.REVENUE_TREND_SQL),
    (db.items_job, db.ITEMS_SQL),
    (db.items_cross_filter_job, db.ITEMS_CROSS_FILTER_SQL),
    (db.value_counts_job, db.VALUE_COUNTS_SQL),
    (db.overview_busiest_region_job, db.OVERVIEW_BUSIEST_REGION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_expected_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


def _rows(spark):
    # Made-up regional sales rows for the test, with nulls and a ship date before the order.
    return db.with_row_measures(
        spark.createDataFrame(
            [
                ("Asia", "India", "Fruits", "Online", "H", "2020-01-05", 1, "2020-01-03", 2, 10.0, 4.0),
                ("Asia", "Japan", "Fruits", "Offline", "L", "2021-02-01", 2, "2021-02-11", 3, 5.0, None),
                (None, "Chad", None, None, None, "2021-03-01", 3, None, 4, 7.0, 1.0),
                ("Europe", None, "Meat", "Online", "M", None, None, "2020-06-01", None, None, 2.0),
            ],
            "region string, country string, item_type string, sales_channel string, order_priority string, "
            "order_date string, order_id bigint, ship_date string, units_sold bigint, total_revenue double, "
            "total_cost double",
        )
        .withColumn("order_date", F.to_date("order_date"))
        .withColumn("ship_date", F.to_date("ship_date"))
    )


def _as_dict(df):
    return {(r.sheet, r.member, r.measure): r.value for r in df.collect()}


def test_profit_is_summed_per_row(spark):
    page = _as_dict(db.overview_page(_rows(spark)))
    assert page[("kpi_profit", None, "profit")] == 6.0 + 6.0
    assert page[("kpi_revenue", None, "revenue")] == 22.0
    assert ("profit_by_region", None, "profit") not in page
    assert ("profit_by_country", None, "profit") in page


def test_region_selection_narrows_other_sheets_only(spark):
    page = _as_dict(db.overview_page(_rows(spark), regions=["Asia"]))
    assert page[("kpi_revenue", None, "revenue")] == 15.0
    assert page[("profit_by_region", "Europe", "profit")] is None
    assert ("profit_by_country", "Chad", "profit") not in page
    nulls = _as_dict(db.overview_page(_rows(spark), regions=[None]))
    assert nulls[("kpi_revenue", None, "revenue")] == 7.0


def test_year_selection_and_share(spark):
    page = _as_dict(db.executive_page(_rows(spark), [Selection("orders_by_year", (2021,))]))
    assert page[("orders_by_year", "2020", "orders")] == 1.0
    assert page[("revenue_by_channel", "Offline", "share")] == pytest.approx(5.0 / 12.0)
    assert page[("shipments_by_year", "2021", "orders")] == 1.0


def test_item_selection_keeps_own_sheet_whole(spark):
    page = _as_dict(db.items_page(_rows(spark), Selection("profit_by_item", ("Meat",))))
    assert page[("profit_by_item", "Fruits", "profit")] == 6.0
    assert ("revenue_by_item", "Fruits", "revenue") not in page
    assert page[("orders_by_item", "Meat", "orders")] == 0.0


def test_approx_orders_within_bound(spark, sf):
    approx = dict(rows_of_spark(db.orders_by_country_approx_job(spark, sf)))
    exact = dict(rows_of_sql(sf, "SELECT country, count(DISTINCT order_id) FROM world_sales GROUP BY 1"))
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_refresh_reports_every_sheet(spark, small):
    report = dict(rows_of_spark(db.refresh_job(spark, small)))
    assert len(report) == 15 and report["kpi_profit"] == 1


def test_sheet_positions_with_ties_and_nulls(spark):
    # Made-up sales for the test: equal to the cent, a null measure, a null member.
    sales = [("b", 5.001, 1.0), ("a", 5.004, 1.0), ("c", 7.0, 1.0), ("d", None, 1.0), ("e", -2.0, 1.0), (None, 99.0, 1.0)]
    rows = spark.createDataFrame(sales, "item_type string, total_revenue double, total_cost double").selectExpr(
        "*", "item_type region", "total_revenue - total_cost profit", "1L order_id"
    )
    found = {}
    for r in db.sheet_order(rows).orderBy("sheet", "position").collect():
        found.setdefault(r.sheet, []).append((r.position, r.member))
    by_value = [(1, "c"), (2, "a"), (3, "b"), (4, "e"), (5, "d")]
    by_name = list(enumerate("abcde", 1))
    assert found == {
        "revenue_by_item": by_value, "profit_by_item": by_value, "profit_by_region": by_value,
        "cost_by_item": by_name, "orders_by_item": by_name,
    }
