import pytest
from pyspark.sql import functions as F
from martkit.plans import reports as rp
from martkit.plans import warehouse_jobs as wj
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def tables(spark, sf):
    """The cleansed tables, the dimensions and the fact, which the expected-result SQL reads."""
    silver = wj.SilverFrames(spark, sf)
    fact, customers, products = wj.fact_and_dimensions(spark, sf, keep_natural_keys=True)
    frames = {"fact": fact, "dim_customers": customers, "dim_products": products}
    frames |= {f"silver_{name}": getattr(silver, name) for name in ("customers", "products", "sales", "demographics", "locations")}
    return {name: frame.toArrow() for name, frame in frames.items()}


ADDED = [
    (rp.yearly_sales_growth_job, rp.YEARLY_SALES_GROWTH_SQL),
    (rp.monthly_running_sales_job, rp.MONTHLY_RUNNING_SALES_SQL),
    (rp.customer_segments_job, rp.CUSTOMER_SEGMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", ADDED, ids=[j.__name__ for j, _ in ADDED])
def test_gold_analyses_match_expected_sql(spark, sf, tables, job, sql):
    assert_same(job(spark, sf), sf, sql, tables=tables)


RAW_SALES = (
    "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt bigint, sls_ship_dt bigint, "
    "sls_due_dt bigint, sls_sales bigint, sls_quantity bigint, sls_price bigint"
)


def test_retention_follows_each_cohort(spark):
    # Made-up lines for the test: two customers start in 2020, one in 2021; the last three rows don't count.
    rows = [
        (1, "2020-05-01", 10), (1, "2020-06-01", 5), (2, "2020-01-01", None), (1, "2022-01-01", 3), (3, "2021-12-31", 8),
        (2, "2022-02-02", 4), (2, "2021-02-02", None), (None, "2020-01-01", 9), (3, None, 9), (3, "2050-01-02", 9),
    ]
    sales = spark.createDataFrame(rows, "sls_cust_id bigint, day string, sls_sales bigint").selectExpr(
        "sls_cust_id", "cast(day as date) AS sls_order_dt", "sls_sales"
    )
    assert {tuple(r) for r in rp.retention_by_cohort(sales).collect()} == {
        (2020, 2020, 2, 1.0, 15), (2020, 2021, 1, 0.5, None), (2020, 2022, 2, 1.0, 7), (2021, 2021, 1, 1.0, 8),
    }


def test_margin_uses_the_cost_valid_on_the_order_date(spark):
    # Made-up rows for the test: the cost of p rises in 2021; q has an unknown category, r no version.
    dated = lambda rows, schema, *days: spark.createDataFrame(rows, schema).withColumns({d: F.col(d).cast("date") for d in days})
    products = dated(
        [(1, "c1", "p", 2, "2020-01-01", "2020-12-31"), (2, "c1", "p", 3, "2021-01-01", None), (3, "c9", "q", 1, "2020-01-01", None)],
        "prd_id int, cat_id string, prd_key string, prd_cost int, prd_start_dt string, prd_end_dt string", "prd_start_dt", "prd_end_dt",
    )
    sales = dated(
        [("p", "2020-05-01", 10, 2), ("p", "2021-05-01", 10, 2), ("p", "2021-05-01", 7, None), ("q", "2021-01-01", 4, 1), ("r", "2021-01-01", 5, 1), ("r", None, None, 1)],
        "sls_prd_key string, sls_order_dt string, sls_sales bigint, sls_quantity bigint", "sls_order_dt",
    )
    categories = spark.createDataFrame([("c1", "Bikes"), ("c1", "Bikes")], "id string, cat string")
    assert {tuple(r) for r in rp.margin_by_category(sales, products, categories).collect()} == {
        ("Bikes", 2020, 10, 10, 4, 6, 0.6), ("Bikes", 2021, 17, 10, 6, 4, 0.4), (None, 2021, 9, 4, 1, 3, 0.75), (None, None, 0, 0, 0, 0, None),
    }
