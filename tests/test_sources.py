import os
import tempfile

import pytest
from pyspark.sql import functions as F

from martkit.plans import dashboard as db
from martkit.plans import reports
from martkit.plans import warehouse as wh
from martkit.session import run_id
from martkit.sources import catalog
from martkit.sources.readers import read_typed_csv, read_utf16_tsv
from martkit.sources.schemas import SALES_FEED_COLUMNS, WAREHOUSE_SOURCES
from martkit.sources.versions import current_folder, replace_folder
from martkit.sources.writers import write_csv

# Made-up source rows for the test, one small CSV per source table.
CSV_ROWS = {
    "crm_cust_info": ["cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
                      "1,K1, Ann ,Lee,M,F,2020-01-01", "1,K1,Ann,Lee,S,F,2020-02-01", ",K9,X,Y,,,"],
    "crm_prd_info": ["prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
                     "1,AA-BB-P1,Bike,10,M ,2020-01-01,2019-01-01", "2,AA-BB-P1,Bike,,R ,2021-01-01,"],
    "crm_sales_details": ["sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price",
                          "SO1,P1,1,20210105,20210110,20210201,20,2,10", "SO2,P1,1,0,20230230,20210201,,2,-10"],
    "erp_cust_az12": ["cid,bdate,gen", "NASK1,1980-01-01, f", "K2,2090-01-01,"],
    "erp_loc_a101": ["cid,cntry", "K-1,DE", "K-2,  "],
    "erp_px_cat_g1v2": ["id,cat,subcat,maintenance", "AA_BB, Bikes,Road,Yes"],
}


def _write_sources(folder, rows=CSV_ROWS):
    paths = {}
    for name, lines in rows.items():
        path = os.path.join(folder, f"{name}.csv")
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\r\n".join(lines) + "\r\n")
        paths[name] = path
    return paths


def test_csv_sources_load_then_reload_identically(spark):
    paths = _write_sources(tempfile.mkdtemp(prefix="bronze-csv-"))
    audit = wh.LoadAudit(spark, run_id(), namespace="audit_test")
    first = wh.load_bronze(spark, paths, "csv", audit, namespace="bronze_csv")
    second = wh.load_bronze(spark, paths, "csv", None, namespace="bronze_csv")
    assert first == second == {n: len(CSV_ROWS[n]) - 1 for n in WAREHOUSE_SOURCES}
    rows = audit.frame().collect()
    assert {(r.layer, r.table_name, r.status) for r in rows} == {("bronze", n, "ok") for n in [*WAREHOUSE_SOURCES, "batch"]}
    prd = spark.table("bronze_csv.crm_prd_info").orderBy("prd_id").collect()
    assert prd[1].prd_cost is None and prd[0].prd_line == "M "


def test_malformed_row_fails_and_is_audited(spark):
    bad = dict(CSV_ROWS)
    bad["crm_prd_info"] = CSV_ROWS["crm_prd_info"] + ["3,AA-BB-P2,Bike,not-a-number,M,2020-01-01,"]
    paths = _write_sources(tempfile.mkdtemp(prefix="bronze-bad-"), bad)
    audit = wh.LoadAudit(spark, run_id(), namespace="audit_test")
    with pytest.raises(Exception):
        wh.load_bronze(spark, paths, "csv", audit, namespace="bronze_bad")
    status = {r.table_name: r.status for r in audit.frame().collect()}
    assert status == {"crm_cust_info": "ok", "crm_prd_info": "failed", "batch": "failed"}


def test_failed_load_keeps_all_tables_as_they_were(spark):
    wh.load_bronze(spark, _write_sources(tempfile.mkdtemp(prefix="bronze-good-")), "csv", namespace="bronze_whole")
    before = {n: spark.table(f"bronze_whole.{n}").collect() for n in WAREHOUSE_SOURCES}
    # Only the last table has a row that doesn't fit, and the first one has a new row.
    bad = dict(CSV_ROWS, crm_cust_info=[*CSV_ROWS["crm_cust_info"], "5,K5,New,Row,M,F,2020-01-01"])
    bad["erp_px_cat_g1v2"] = [*CSV_ROWS["erp_px_cat_g1v2"], "CC_DD,Bikes,Road,Yes,surplus"]
    with pytest.raises(Exception):
        wh.load_bronze(spark, _write_sources(tempfile.mkdtemp(prefix="bronze-bad-"), bad), "csv", namespace="bronze_whole")
    assert {n: spark.table(f"bronze_whole.{n}").collect() for n in WAREHOUSE_SOURCES} == before


def test_tables_switch_back_together(spark):
    for name in ("first", "second"):
        catalog.truncate_reload(spark.range(2), "switched", name, "id bigint")
    location, _ = catalog.write_version(spark.range(9), "switched", "first", "id bigint")
    with pytest.raises(Exception):
        catalog.switch_tables(spark, "switched", {"first": ("id bigint", location), "second": ("id bigint", "")})
    assert [spark.table(f"switched.{name}").count() for name in ("first", "second")] == [2, 2]


def test_csv_text_stays_as_it_is(spark):
    # Made-up texts for the test; null and empty text both become an empty field.
    texts = [" padded ", "a,b", 'say "hi"', '"', "two\nlines", "carriage\r\nreturn", "back\\slash\\", "\\\"", "é\u00a0", "#x", None, ""]
    path = f"{tempfile.mkdtemp(prefix='csv-text-')}/texts"
    write_csv(spark.createDataFrame([(i, t, "end") for i, t in enumerate(texts)], "id bigint, text string, last string"), path)
    rows = read_typed_csv(spark, path, "id bigint, text string, last string").orderBy("id").collect()
    assert [(r.text, r.last) for r in rows] == [(t or None, "end") for t in texts]


def test_compressed_csv_is_smaller_and_reads_the_same(spark):
    folder = tempfile.mkdtemp(prefix="csv-packed-")
    df = spark.range(5000).selectExpr("id", "concat('order line ', id) text").coalesce(1)
    write_csv(df, f"{folder}/plain")
    write_csv(df, f"{folder}/packed", "gzip")
    plain, packed = (sum(f.stat().st_size for f in os.scandir(f"{folder}/{name}")) for name in ("plain", "packed"))
    assert packed < plain / 2
    assert sorted(read_typed_csv(spark, f"{folder}/packed", "id bigint, text string").collect()) == sorted(df.collect())


def test_folder_is_replaced_and_readers_keep_their_version(spark):
    path = f"{tempfile.mkdtemp(prefix='versions-')}/numbers"
    put = lambda df: replace_folder(spark, path, lambda folder: df.write.parquet(folder) or 0)[0]
    assert current_folder(spark, path) is None
    first = spark.read.parquet(put(spark.range(3)))
    with pytest.raises(Exception, match="made up"):
        put(spark.range(5).selectExpr("if(id = 4, raise_error('made up'), id) id"))
    assert spark.read.parquet(current_folder(spark, path)).count() == 3
    second = put(spark.range(7))
    assert current_folder(spark, path) == second
    assert (first.count(), spark.read.parquet(second).count()) == (3, 7)


def test_gold_views_show_the_refreshed_warehouse(spark):
    wh.refresh_warehouse(spark, _write_sources(tempfile.mkdtemp(prefix="gold-csv-")), "csv")
    wh.publish_gold_views(spark)
    found = lambda: {tuple(r) for r in reports.sales_by_country_and_category(spark).collect()}
    assert found() == {("Germany", " Bikes", 2021, 20, 2, 1), ("Germany", " Bikes", None, 20, 2, 1)}
    more = dict(CSV_ROWS, crm_cust_info=[*CSV_ROWS["crm_cust_info"], "7,K1,Bo,Ek,M,M,2020-01-01"])
    more["crm_sales_details"] = [*CSV_ROWS["crm_sales_details"], "SO3,P9,7,20220105,20220110,20220201,5,1,5", "SO3,P9,7,20220105,20220110,20220201,5,1,5"]
    wh.refresh_warehouse(spark, _write_sources(tempfile.mkdtemp(prefix="gold-csv-"), more), "csv")
    assert ("Germany", None, 2022, 10, 2, 1) in found()


def test_utf16_feed_is_read_with_declared_types(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    header = "\t".join(h for h, _, _ in SALES_FEED_COLUMNS)
    # Made-up feed rows for the test.
    lines = [header, "Asia\tIndia\tFruits\tOnline\tH\t2020-01-05\t1\t2020-01-03\t2\t10.5\t4.25",
             "\tChad\t\t\t\t2021-03-01\t3\t\t4\t7\t"]
    with open(os.path.join(folder, "feed.txt"), "wb") as f:
        f.write("\r\n".join(lines).encode("utf-16-le"))
    df = read_utf16_tsv(spark, folder, SALES_FEED_COLUMNS, line_sep="\r\n")
    rows = db.with_row_measures(df).orderBy("order_id").collect()
    assert len(rows) == 2
    assert rows[0].region == "Asia" and rows[0].total_cost == 4.25 and rows[0].ship_days == -2
    assert rows[1].region is None and rows[1].ship_date is None and rows[1].profit is None
    assert df.schema["order_date"].dataType.simpleString() == "date"
    assert df.where(F.col("units_sold").isNull()).count() == 0
