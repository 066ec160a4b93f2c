"""Layered warehouse: raw CRM/ERP sources -> bronze -> cleansed silver -> gold star schema.

Bronze keeps the six sources as typed tables. Silver applies the cleansing rules in one
projection per table (plus one window for customers and one for product validity).
Gold joins the silver tables into two dimensions with gap-free surrogate keys and a
sales fact keyed by them. Every load fully replaces its tables, so a rerun, or a rerun
after a stop, ends with the same content.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.cleanse import (
    GENDER_CODES,
    GENDER_SPELLINGS,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    decode_code,
    normalize_country,
    null_after,
    parse_int_date,
    prefer_source,
    remove_chars,
    repaired_price,
    repaired_sales,
    split_category_id,
    split_product_number,
    strip_prefix,
    timestamp_literal,
)
from martkit.operators.lookup import left_join_spreading_nulls
from martkit.operators.windows import assign_surrogate_key, keep_latest, with_next_start
from martkit.sources.catalog import create_namespace, ensure_table, publish_view, replace_counted, switch_tables, write_version
from martkit.sources.readers import read_typed_source, table_path
from martkit.sources.schemas import BRONZE_SCHEMAS, SILVER_SCHEMAS, WAREHOUSE_SOURCES

DEFAULT_AS_OF = dt.date(2025, 1, 1)
AUDIT_SCHEMA = (
    "run_id string, layer string, table_name string, status string, rows_written bigint, "
    "started_at timestamp_ntz, seconds double"
)

# ---- silver: row-level cleansing ------------------------------------------------------


def _stamp(load_ts: dt.datetime | None) -> Column:
    return timestamp_literal(load_ts or dt.datetime.now()).alias("dwh_create_date")


def cleanse_customer_rows(raw: DataFrame) -> DataFrame:
    """Trim names and decode marital status and gender codes, row by row."""
    return raw.select(
        F.col("cst_id").cast("bigint").alias("cst_id"),
        "cst_key",
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        decode_code("cst_marital_status", MARITAL_STATUS_CODES).alias("cst_marital_status"),
        decode_code("cst_gndr", GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
    )


def newest_customer_first() -> list[Column]:
    """Newest create date first (null dates oldest); remaining ties by the cleansed columns."""
    return [
        F.col("cst_create_date").desc_nulls_last(),
        *[
            F.col(c).asc_nulls_first()
            for c in ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
        ],
    ]


def latest_customers(cleansed: DataFrame) -> DataFrame:
    """One cleansed row per customer id (null ids one group), the newest surviving."""
    return keep_latest(cleansed, ["cst_id"], newest_customer_first())


def silver_customers(raw: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    return latest_customers(cleanse_customer_rows(raw)).select("*", _stamp(load_ts))


def product_rows(raw: DataFrame) -> DataFrame:
    """Split keys, default cost, decode line and cast dates (validity not yet rebuilt)."""
    return raw.select(
        F.col("prd_id").cast("bigint").alias("prd_id"),
        split_category_id("prd_key").alias("cat_id"),
        split_product_number("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost").cast("bigint"), F.lit(0).cast("bigint")).alias("prd_cost"),
        decode_code("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("prd_key").alias("source_key"),
    )


def with_validity(rows: DataFrame) -> DataFrame:
    """Rebuild end dates within each history of the full raw key (``source_key``).

    A version ends the day before the next version starts (start nulls first, ties by
    id); the last version stays open. The raw end date is never used.
    """
    return with_next_start(rows, "source_key", "prd_start_dt", [F.col("prd_id").asc_nulls_first()], "prd_end_dt")


PRODUCT_COLUMNS = ("prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt")


def silver_products(raw: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    return with_validity(product_rows(raw)).select(*PRODUCT_COLUMNS, _stamp(load_ts))


def sales_columns() -> dict[str, Column]:
    """Cleansed order-line columns as expressions over the raw columns, in output order."""
    return {
        "sls_ord_num": F.col("sls_ord_num"),
        "sls_prd_key": F.col("sls_prd_key"),
        "sls_cust_id": F.col("sls_cust_id").cast("bigint"),
        "sls_order_dt": parse_int_date("sls_order_dt"),
        "sls_ship_dt": parse_int_date("sls_ship_dt"),
        "sls_due_dt": parse_int_date("sls_due_dt"),
        "sls_sales": repaired_sales("sls_sales", "sls_quantity", "sls_price").cast("bigint"),
        "sls_quantity": F.col("sls_quantity").cast("bigint"),
        "sls_price": repaired_price("sls_sales", "sls_quantity", "sls_price").cast("bigint"),
    }


def sales_rows(raw: DataFrame) -> DataFrame:
    """Parse the three integer dates and repair sales and price from the raw values; drops nothing."""
    return raw.select(*[expr.alias(name) for name, expr in sales_columns().items()])


def silver_sales(raw: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    return sales_rows(raw).select("*", _stamp(load_ts))


def silver_demographics(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF, load_ts: dt.datetime | None = None) -> DataFrame:
    return raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_after("bdate", as_of).alias("bdate"),
        decode_code("gen", GENDER_SPELLINGS).alias("gen"),
        _stamp(load_ts),
    )


def silver_locations(raw: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    return raw.select(
        remove_chars("cid", "-").alias("cid"),
        normalize_country("cntry").alias("cntry"),
        _stamp(load_ts),
    )


def silver_categories(raw: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    return raw.select("id", "cat", "subcat", "maintenance", _stamp(load_ts))


def silver_builders(as_of: dt.date, load_ts: dt.datetime) -> dict[str, Callable[[DataFrame], DataFrame]]:
    return {
        "crm_cust_info": lambda d: silver_customers(d, load_ts),
        "crm_prd_info": lambda d: silver_products(d, load_ts),
        "crm_sales_details": lambda d: silver_sales(d, load_ts),
        "erp_cust_az12": lambda d: silver_demographics(d, as_of, load_ts),
        "erp_loc_a101": lambda d: silver_locations(d, load_ts),
        "erp_px_cat_g1v2": lambda d: silver_categories(d, load_ts),
    }


# ---- gold: star schema ----------------------------------------------------------------

CUSTOMER_DIM_COLUMNS = (
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
    "create_date",
)
PRODUCT_DIM_COLUMNS = (
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
)


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame, drop: str = "first_key") -> DataFrame:
    """Merge CRM customers with ERP demographics and locations and number the rows.

    Left joins on the customer key; repeated ERP rows multiply a customer. Keys run
    1..N ascending by customer id (nulls first). ``drop='first_key'`` removes key 1,
    as the published dimension does; ``drop='null_id'`` instead removes rows with a
    null customer id; ``drop='none'`` keeps all rows.
    """
    demo = demographics.select(F.col("cid").alias("__demo_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("__loc_cid"), "cntry")
    with_demo = left_join_spreading_nulls(customers, demo, "cst_key", "__demo_cid")
    joined = (
        left_join_spreading_nulls(with_demo, loc, "cst_key", "__loc_cid")
        .select(
            F.col("cst_id").alias("customer_id"),
            F.col("cst_key").alias("customer_number"),
            F.col("cst_firstname").alias("first_name"),
            F.col("cst_lastname").alias("last_name"),
            F.col("cntry").alias("country"),
            F.col("cst_marital_status").alias("marital_status"),
            prefer_source("cst_gndr", "gen").alias("gender"),
            F.col("bdate").alias("birthdate"),
            F.col("cst_create_date").alias("create_date"),
        )
    )
    numbered = assign_surrogate_key(joined, [F.col("customer_id").asc_nulls_first()], "customer_key")
    if drop == "first_key":
        numbered = numbered.where(F.col("customer_key") != 1)
    elif drop == "null_id":
        numbered = numbered.where(F.col("customer_id").isNotNull())
    elif drop != "none":
        raise ValueError(f"unknown drop rule {drop!r}")
    return numbered.select("customer_key", *CUSTOMER_DIM_COLUMNS)


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with category attributes, numbered after the filter.

    The planner broadcasts the category lookup as long as its size allows that.
    """
    cats = categories.select(F.col("id").alias("__cat_id"), "cat", "subcat", "maintenance")
    current = products.where(F.col("prd_end_dt").isNull())
    joined = current.join(cats, F.col("cat_id") == F.col("__cat_id"), "left").select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    order = [F.col("start_date").asc_nulls_first(), F.col("product_number").asc_nulls_first()]
    return assign_surrogate_key(joined, order, "product_key").select("product_key", *PRODUCT_DIM_COLUMNS)


FACT_COLUMNS = (
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame, keep_natural_keys: bool = False) -> DataFrame:
    """Cleansed order lines keyed by product and customer surrogate keys.

    Unknown products or customers keep the line with a null key. Both
    dimensions grow with the data, so the planner picks the joins by size and adaptive
    execution splits the partition of a hot product or customer. Lines without a
    customer id are spread rather than hashed to one partition.
    """
    prod = products.select(F.col("product_number").alias("__pn"), "product_key")
    cust = customers.select(F.col("customer_id").alias("__cid"), "customer_key")
    with_product = sales.join(prod, F.col("sls_prd_key") == F.col("__pn"), "left")
    joined = left_join_spreading_nulls(with_product, cust, "sls_cust_id", "__cid")
    cols = [
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    ]
    if keep_natural_keys:
        cols += ["sls_prd_key", "sls_cust_id"]
    return joined.select(*cols)


# ---- stored layers and audit ------------------------------------------------------------


class LoadAudit:
    """Collects status, row count and duration per table and per batch of one refresh."""

    def __init__(self, spark: SparkSession, run: str, namespace: str = "audit", table: str = "load_log"):
        self.spark = spark
        self.run = run
        self.namespace = namespace
        self.table = table
        self.rows: list[tuple] = []

    def record(self, layer: str, table: str, status: str, rows: int | None, started: dt.datetime, seconds: float):
        self.rows.append((self.run, layer, table, status, rows, started, max(seconds, 0.0)))

    def flush(self) -> None:
        """Append the collected rows to the audit table."""
        if not self.rows:
            return
        df = self.spark.createDataFrame(self.rows, AUDIT_SCHEMA)
        name = ensure_table(self.spark, self.namespace, self.table, AUDIT_SCHEMA)
        df.write.insertInto(name)
        self.rows = []

    def frame(self) -> DataFrame:
        return self.spark.table(f"`{self.namespace}`.`{self.table}`").where(F.col("run_id") == self.run)


def _run_layer(
    spark: SparkSession,
    layer: str,
    steps: list[tuple[str, Callable[[], str]]],
    audit: LoadAudit | None,
    publish: Callable[[], None] = lambda: None,
) -> dict[str, int]:
    """Run each (table, load) step in order; record each, stop the layer at the first failure.

    Each load returns (stored table, rows written). ``publish`` runs once all of them are done.
    """
    counts: dict[str, int] = {}
    batch_start = dt.datetime.now()
    t0 = time.monotonic()
    try:
        for table, load in steps:
            started = dt.datetime.now()
            s0 = time.monotonic()
            try:
                _, counts[table] = load()
            except Exception:
                if audit:
                    audit.record(layer, table, "failed", None, started, time.monotonic() - s0)
                raise
            if audit:
                audit.record(layer, table, "ok", counts[table], started, time.monotonic() - s0)
        publish()
        if audit:
            audit.record(layer, "batch", "ok", sum(counts.values()), batch_start, time.monotonic() - t0)
    except Exception:
        if audit:
            audit.record(layer, "batch", "failed", sum(counts.values()), batch_start, time.monotonic() - t0)
            audit.flush()
        raise
    if audit:
        audit.flush()
    return counts


def load_bronze(
    spark: SparkSession,
    sources: Mapping[str, str],
    fmt: str = "parquet",
    audit: LoadAudit | None = None,
    namespace: str = "bronze",
) -> dict[str, int]:
    """Fully refresh the six raw tables from their source files with declared types.

    Sources are read by position. The load takes effect as a whole: the tables switch to their
    new rows once all six are written. A value that does not fit fails its table's load
    (recorded in the audit), the remaining tables of the batch are not loaded, and all tables
    keep their earlier rows.
    """
    create_namespace(spark, namespace)
    versions: dict[str, tuple[str, str]] = {}

    def load(name: str) -> tuple[str, int]:
        ddl = BRONZE_SCHEMAS[name]
        location, rows = write_version(read_typed_source(spark, sources[name], ddl, fmt), namespace, name, ddl)
        versions[name] = (ddl, location)
        return name, rows

    steps = [(name, lambda n=name: load(n)) for name in WAREHOUSE_SOURCES]
    return _run_layer(spark, "bronze", steps, audit, lambda: switch_tables(spark, namespace, versions))


def load_silver(
    spark: SparkSession,
    as_of: dt.date = DEFAULT_AS_OF,
    load_ts: dt.datetime | None = None,
    audit: LoadAudit | None = None,
    source_namespace: str = "bronze",
    namespace: str = "silver",
) -> dict[str, int]:
    """Cleanse the six bronze tables into silver; every row of the run carries one load time."""
    load_ts = load_ts or dt.datetime.now()
    builders = silver_builders(as_of, load_ts)
    create_namespace(spark, namespace)
    steps = [
        (
            name,
            (
                lambda n=name: replace_counted(
                    builders[n](spark.table(f"`{source_namespace}`.`{n}`")), namespace, n, SILVER_SCHEMAS[n]
                )
            ),
        )
        for name in WAREHOUSE_SOURCES
    ]
    return _run_layer(spark, "silver", steps, audit)


def silver_table(spark: SparkSession, name: str, namespace: str = "silver") -> DataFrame:
    return spark.table(f"`{namespace}`.`{name}`")


def build_gold(spark: SparkSession, silver_namespace: str = "silver", namespace: str = "gold") -> dict[str, int]:
    """Store both dimensions, then the fact built from the stored dimensions.

    Storing the dimensions first fixes their surrogate keys, so the fact always refers
    to the keys that were published.
    """
    create_namespace(spark, namespace)

    def s(name: str) -> DataFrame:
        return silver_table(spark, name, silver_namespace)

    customers = dim_customers(s("crm_cust_info"), s("erp_cust_az12"), s("erp_loc_a101"))
    products = dim_products(s("crm_prd_info"), s("erp_px_cat_g1v2"))
    counts = {}
    for name, df in (("dim_customers", customers), ("dim_products", products)):
        counts[name] = _store(df, namespace, name)
    fact = fact_sales(s("crm_sales_details"), spark.table(f"`{namespace}`.`dim_products`"), spark.table(f"`{namespace}`.`dim_customers`"))
    counts["fact_sales"] = _store(fact, namespace, "fact_sales")
    return counts


def _store(df: DataFrame, namespace: str, name: str) -> int:
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return replace_counted(df, namespace, name, ddl)[1]


GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")


def publish_gold_views(spark: SparkSession, namespace: str = "gold", views: str = "reporting") -> list[str]:
    """Views of the three gold tables for reports; they stay valid when the warehouse is refreshed."""
    return [publish_view(spark, f"`{namespace}`.`{name}`", views, name) for name in GOLD_TABLES]


def source_paths(source_dir: str) -> dict[str, str]:
    return {name: table_path(source_dir, name) for name in WAREHOUSE_SOURCES}


def refresh_warehouse(
    spark: SparkSession,
    sources: Mapping[str, str],
    fmt: str = "parquet",
    as_of: dt.date = DEFAULT_AS_OF,
    audit: LoadAudit | None = None,
) -> DataFrame:
    """Bronze, then silver, then gold; returns (layer, table_name, row_count).

    Each layer is built only after the previous one completed in this run, and every
    table is fully replaced, so a run stopped part-way and started again ends with
    the same tables and counts.
    """
    bronze = load_bronze(spark, sources, fmt, audit)
    silver = load_silver(spark, as_of, audit=audit)
    gold = build_gold(spark)
    rows = [("bronze", t, n) for t, n in bronze.items()]
    rows += [("silver", t, n) for t, n in silver.items()]
    rows += [("gold", t, n) for t, n in gold.items()]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")
