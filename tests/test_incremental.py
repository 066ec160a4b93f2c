import os
import tempfile

from pyspark.sql import functions as F

from martkit.plans import incremental as inc
from martkit.plans import warehouse as wh
from tests.oracle import sorted_rows


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="inc-"), name)


def test_any_customer_split_gives_the_full_load(spark, sf):
    raw = spark.read.parquet(os.path.join(sf, "crm_cust_info.parquet"))
    full = sorted_rows(wh.latest_customers(wh.cleanse_customer_rows(raw)))
    for split in ("2015-01-01", "2022-06-30"):
        path = _fresh("c")
        cut = F.col("cst_create_date") < F.lit(split)
        inc.load_customers(raw.where(cut), path)
        inc.upsert_customers(raw.where(~cut | F.col("cst_create_date").isNull()), path)
        inc.upsert_customers(raw.where(~cut | F.col("cst_create_date").isNull()), path)
        assert sorted_rows(inc.stored_customers(spark, path)) == full


def test_product_append_closes_open_versions(spark, sf):
    raw = spark.read.parquet(os.path.join(sf, "crm_prd_info.parquet"))
    full = sorted_rows(wh.silver_products(raw).drop("dwh_create_date"))
    for split in ("2012-01-01", "2013-01-01"):
        path = _fresh("p")
        cut = F.col("prd_start_dt") < F.lit(split)
        inc.load_products(raw.where(cut), path)
        inc.append_product_versions(raw.where(~cut | F.col("prd_start_dt").isNull()), path)
        assert sorted_rows(inc.stored_products(spark, path)) == full
