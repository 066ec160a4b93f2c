import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.plans import warehouse as wh
from martkit.plans import warehouse_jobs as wj
from martkit.sources import catalog


def test_erp_rules(spark):
    # Made-up ERP rows for the test: prefixed and hyphenated keys, free spellings, a future birth date.
    demo = spark.createDataFrame(
        [("NASCU1", dt.date(1990, 1, 1), " f"), ("CU2", dt.date(2030, 1, 1), "MALE"), (None, None, "?")],
        "cid string, bdate date, gen string",
    )
    found = wh.silver_demographics(demo).drop("dwh_create_date").collect()
    assert [tuple(r) for r in found] == [("CU1", dt.date(1990, 1, 1), "Female"), ("CU2", None, "Male"), (None, None, "n/a")]
    spellings = {" DE": "Germany", "usa": "United States", "US": "United States", " ": "n/a", None: "n/a", " Chile ": "Chile"}
    loc = spark.createDataFrame([("CU-1", c) for c in spellings], "cid string, cntry string")
    assert [(r.cid, r.cntry) for r in wh.silver_locations(loc).collect()] == [("CU1", c) for c in spellings.values()]


def test_fact_keeps_lines_without_a_dimension_row(spark):
    # Made-up order lines and dimension rows for the test.
    lines = spark.createDataFrame(
        [("S1", "P1", 7), ("S2", "P9", 7), ("S3", "P1", None), ("S4", None, 8)], "n string, p string, c bigint"
    )
    day, one = F.lit(dt.date(2024, 1, 1)), F.lit(1).cast("bigint")
    sales = lines.select(
        F.col("n").alias("sls_ord_num"), F.col("p").alias("sls_prd_key"), F.col("c").alias("sls_cust_id"),
        *[day.alias(f"sls_{d}_dt") for d in ("order", "ship", "due")],
        *[one.alias(f"sls_{m}") for m in ("sales", "quantity", "price")],
    )
    products = spark.createDataFrame([(1, "P1"), (2, "P1"), (3, None)], "product_key bigint, product_number string")
    customers = spark.createDataFrame([(5, 7), (6, None)], "customer_key bigint, customer_id bigint")
    fact = wh.fact_sales(sales, products, customers).select("order_number", "product_key", "customer_key")
    assert {tuple(r) for r in fact.collect()} == {
        ("S1", 1, 5), ("S1", 2, 5), ("S2", None, 5), ("S3", 1, None), ("S3", 2, None), ("S4", None, None)
    }
    assert fact.count() == 6


def test_surrogate_keys_do_not_depend_on_partitioning(spark, sf):
    silver = wj.SilverFrames(spark, sf)
    a = wh.dim_products(silver.products, silver.categories)
    b = wh.dim_products(silver.products.repartition(3), silver.categories)
    rows_a = sorted(a.collect())
    assert rows_a == sorted(b.collect())
    keys = [r["product_key"] for r in rows_a]
    assert sorted(keys) == list(range(1, len(keys) + 1))


SALES_REPAIR = [
    # sales, quantity, price, sales out, price out (hand-made rows)
    (50, 2, 25, 50, 25),
    (None, 2, 25, 50, 25),
    (-50, 2, 25, 50, 25),
    (40, 2, 25, 50, 25),
    (50, 2, None, 50, 25),
    (50, 2, -25, 50, 25),
    (40, 2, -25, 50, 20),
    (50, 2, 0, 0, 25),
    (7, 2, None, 7, 3),
    (-7, 2, None, None, -3),
    (50, 0, None, 50, None),
    (None, 2, None, None, None),
]


def test_sales_repair_truth_table(spark):
    # Made-up order lines for the test, one per repair case above.
    raw = spark.createDataFrame(
        [("SO1", "P", 1, 20230228, 20230230, 0, s, q, p) for s, q, p, _, _ in SALES_REPAIR],
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt bigint, sls_ship_dt bigint, "
        "sls_due_dt bigint, sls_sales bigint, sls_quantity bigint, sls_price bigint",
    ).coalesce(1)
    out = wh.sales_rows(raw).collect()
    assert [(r.sls_sales, r.sls_price) for r in out] == [(so, po) for *_, so, po in SALES_REPAIR]
    assert out[0].sls_order_dt == dt.date(2023, 2, 28)
    assert out[0].sls_ship_dt is None and out[0].sls_due_dt is None


def test_customer_rules(spark):
    # Made-up customer rows for the test: padded names, mixed-case codes, null ids.
    raw = spark.createDataFrame(
        [
            (10, "K1", " Ann ", "x", "m", " f", dt.date(2020, 1, 1)),
            (10, "K1", "Ann", "x", "S", "M", dt.date(2020, 1, 5)),
            (10, "K1", "Old", "x", "S", "M", None),
            (None, "K2", "A", "y", None, "X", dt.date(2020, 1, 1)),
            (None, "K3", "B", "y", "", None, dt.date(2021, 1, 1)),
        ],
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, "
        "cst_gndr string, cst_create_date date",
    )
    rows = {r.cst_id: r for r in wh.silver_customers(raw).collect()}
    assert len(rows) == 2
    assert rows[10].cst_create_date == dt.date(2020, 1, 5)
    assert (rows[10].cst_marital_status, rows[10].cst_gndr) == ("Single", "Male")
    assert rows[None].cst_key == "K3" and rows[None].cst_gndr == "n/a"


def test_validity_histories_are_separate(spark):
    # Made-up product versions for the test.
    raw = spark.createDataFrame(
        [
            (1, "AA-BB-X", dt.datetime(2020, 1, 1), dt.datetime(2000, 1, 1)),
            (2, "AA-BB-X", dt.datetime(2020, 3, 1), None),
            (3, "CC-DD-X", dt.datetime(2020, 2, 1), None),
        ],
        "prd_id bigint, prd_key string, prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz",
    ).select("prd_id", "prd_key", F.lit("n").alias("prd_nm"), F.lit(None).cast("bigint").alias("prd_cost"),
             F.lit("r ").alias("prd_line"), "prd_start_dt", "prd_end_dt")
    rows = {r.prd_id: r for r in wh.silver_products(raw).collect()}
    assert rows[1].prd_end_dt == dt.date(2020, 2, 29)
    assert rows[2].prd_end_dt is None and rows[3].prd_end_dt is None
    assert rows[1].prd_line == "Road" and rows[1].prd_cost == 0 and rows[1].cat_id == "AA_BB" and rows[1].prd_key == "X"


def test_first_key_drop_rules(spark):
    # Made-up customers and ERP rows for the test.
    cust = spark.createDataFrame(
        [(None, "K0", "n/a"), (10, "K10", "Male"), (11, "K11", "n/a")], "cst_id bigint, cst_key string, cst_gndr string"
    ).select("cst_id", "cst_key", F.lit("a").alias("cst_firstname"), F.lit("b").alias("cst_lastname"),
             F.lit("n/a").alias("cst_marital_status"), "cst_gndr", F.lit(None).cast("date").alias("cst_create_date"))
    demo = spark.createDataFrame([("K11", None, "Female")], "cid string, bdate date, gen string")
    loc = spark.createDataFrame([("K10", "Germany")], "cid string, cntry string")
    first = {r.customer_id: r for r in wh.dim_customers(cust, demo, loc).collect()}
    assert set(first) == {10, 11} and first[10].customer_key == 2 and first[11].gender == "Female"
    by_null = wh.dim_customers(cust.where("cst_id is not null"), demo, loc, drop="null_id").collect()
    assert sorted(r.customer_id for r in by_null) == [10, 11]


def test_refresh_is_repeatable(spark, small):
    first = sorted(wj.warehouse_refresh_job(spark, small).collect())
    second = sorted(wj.warehouse_refresh_job(spark, small).collect())
    assert first == second
    assert len(first) == 15
    audit = wj.load_audit_job(spark, small).collect()
    assert len(audit) == 14 and all(r.status == "ok" and r.seconds >= 0 for r in audit)


def test_end_dates_follow_start_then_id(spark):
    rows = [("a", 3, "2020-01-05"), ("a", 1, "2020-01-05"), ("a", 2, None), ("a", 4, "2020-03-01"), (None, 5, "2021-01-01"), (None, 6, "2021-01-03")]
    df = spark.createDataFrame(rows, "source_key string, prd_id long, d string").selectExpr(
        "source_key", "prd_id", "cast(d as date) prd_start_dt", "date'1999-01-01' prd_end_dt"
    )
    ends = {r.prd_id: str(r.prd_end_dt) for r in wh.with_validity(df).collect()}
    assert ends == {2: "2020-01-04", 1: "2020-01-04", 3: "2020-02-29", 4: "None", 5: "2021-01-02", 6: "None"}


def test_failed_load_keeps_rows_and_readers_keep_their_version(spark):
    load = lambda df: catalog.truncate_reload(df, "silver", "versions_test", "id bigint")
    load(spark.range(3))
    before = spark.table("silver.versions_test")
    with pytest.raises(Exception, match="made up"):
        load(spark.range(5).selectExpr("if(id = 4, raise_error('made up'), id) id"))
    assert spark.table("silver.versions_test").count() == 3
    load(spark.range(7))
    assert sorted(r.id for r in before.collect()) == [0, 1, 2]
    assert spark.table("silver.versions_test").count() == 7


def test_stored_fact_has_the_nine_published_columns(spark, small):
    assert wj.gold_fact_sales_job(spark, small).columns == list(wh.FACT_COLUMNS)
    assert spark.table("gold.fact_sales").columns == list(wh.FACT_COLUMNS)


def test_restart_after_a_stop_gives_the_same_tables(spark, small):
    clean = sorted(wj.warehouse_refresh_job(spark, small).collect())
    wh.load_bronze(spark, wh.source_paths(small), "parquet", None)
    wh.load_silver(spark)
    restarted = sorted(wj.warehouse_refresh_job(spark, small).collect())
    assert restarted == clean
