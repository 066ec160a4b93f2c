"""Warehouse jobs over a folder of raw source tables, and the row counts to expect.

Each ``*_job(spark, source_dir)`` reads the raw sources from ``source_dir``, runs one
warehouse step and returns its result. Steps that the warehouse stores (silver and
gold tables) are written to the catalog and the stored table is returned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from martkit.plans import warehouse as wh
from martkit.session import run_id
from martkit.sources.catalog import replace_table
from martkit.sources.readers import read_table
from martkit.sources.schemas import SILVER_SCHEMAS


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def load_bronze_job(spark: SparkSession, source_dir: str) -> DataFrame:
    audit = wh.LoadAudit(spark, run_id())
    counts = wh.load_bronze(spark, wh.source_paths(source_dir), "parquet", audit)
    return spark.createDataFrame(list(counts.items()), "table_name string, rows_loaded bigint")


def _store_silver(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    stored = replace_table(df, "silver", name, SILVER_SCHEMAS[name])
    return spark.table(stored)


def silver_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store_silver(spark, wh.silver_customers(_raw(spark, source_dir, "crm_cust_info")), "crm_cust_info")


def silver_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store_silver(spark, wh.silver_products(_raw(spark, source_dir, "crm_prd_info")), "crm_prd_info")


def silver_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store_silver(spark, wh.silver_sales(_raw(spark, source_dir, "crm_sales_details")), "crm_sales_details")


def silver_demographics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store_silver(spark, wh.silver_demographics(_raw(spark, source_dir, "erp_cust_az12")), "erp_cust_az12")


def silver_locations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store_silver(spark, wh.silver_locations(_raw(spark, source_dir, "erp_loc_a101")), "erp_loc_a101")


def silver_categories_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store_silver(spark, wh.silver_categories(_raw(spark, source_dir, "erp_px_cat_g1v2")), "erp_px_cat_g1v2")


def load_silver_job(spark: SparkSession, source_dir: str) -> DataFrame:
    audit = wh.LoadAudit(spark, run_id())
    wh.load_bronze(spark, wh.source_paths(source_dir), "parquet", audit)
    counts = wh.load_silver(spark, wh.DEFAULT_AS_OF, audit=audit)
    return spark.createDataFrame(list(counts.items()), "table_name string, rows_written bigint")


class SilverFrames:
    """Silver forms of the raw sources, computed (not stored) for downstream reports."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date = wh.DEFAULT_AS_OF):
        load_ts = dt.datetime.now()

        def raw(name: str) -> DataFrame:
            return _raw(spark, source_dir, name)

        self.customers = wh.silver_customers(raw("crm_cust_info"), load_ts)
        self.products = wh.silver_products(raw("crm_prd_info"), load_ts)
        self.sales = wh.silver_sales(raw("crm_sales_details"), load_ts)
        self.demographics = wh.silver_demographics(raw("erp_cust_az12"), as_of, load_ts)
        self.locations = wh.silver_locations(raw("erp_loc_a101"), load_ts)
        self.categories = wh.silver_categories(raw("erp_px_cat_g1v2"), load_ts)


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return spark.table(replace_table(df, "gold", name, ddl))


def publish_dimensions(spark: SparkSession, silver: SilverFrames) -> tuple[DataFrame, DataFrame]:
    customers = _publish(spark, wh.dim_customers(silver.customers, silver.demographics, silver.locations), "dim_customers")
    products = _publish(spark, wh.dim_products(silver.products, silver.categories), "dim_products")
    return customers, products


def gold_dim_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = SilverFrames(spark, source_dir)
    return _publish(spark, wh.dim_customers(silver.customers, silver.demographics, silver.locations), "dim_customers")


def gold_dim_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = SilverFrames(spark, source_dir)
    return _publish(spark, wh.dim_products(silver.products, silver.categories), "dim_products")


def fact_and_dimensions(spark: SparkSession, source_dir: str, keep_natural_keys: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Publish both dimensions and compute the fact on them; returns (fact, dim_customers, dim_products)."""
    silver = SilverFrames(spark, source_dir)
    customers, products = publish_dimensions(spark, silver)
    return wh.fact_sales(silver.sales, products, customers, keep_natural_keys), customers, products


def gold_fact_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, fact_and_dimensions(spark, source_dir)[0], "fact_sales")


def warehouse_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    audit = wh.LoadAudit(spark, run_id())
    return wh.refresh_warehouse(spark, wh.source_paths(source_dir), "parquet", wh.DEFAULT_AS_OF, audit)


def load_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh bronze and silver with auditing and return the audit rows of that run."""
    audit = wh.LoadAudit(spark, run_id())
    wh.load_bronze(spark, wh.source_paths(source_dir), "parquet", audit)
    wh.load_silver(spark, wh.DEFAULT_AS_OF, audit=audit)
    return audit.frame().select("layer", "table_name", "status", "rows_written", "started_at", "seconds")


# ---- expected-result SQL (DuckDB dialect) ------------------------------------------------------

_SOURCES = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")

LOAD_BRONZE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded FROM {t}" for t in _SOURCES
)
#: Only customers lose rows on the way to silver: one is left for each id.
LOAD_SILVER_SQL = "SELECT 'crm_cust_info' AS table_name, count(DISTINCT coalesce(cst_id, -1)) AS rows_written FROM crm_cust_info\n" + "\n".join(
    f"UNION ALL SELECT '{t}', count(*) FROM {t}" for t in _SOURCES[1:]
)
