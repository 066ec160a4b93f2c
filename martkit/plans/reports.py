"""Reports over the cleansed and gold warehouse tables, and their expected-result SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators.lookup import left_join_spreading_nulls
from martkit.operators.relational import preview_rows
from martkit.plans import quality_jobs as qj
from martkit.plans import warehouse as wh
from martkit.plans import warehouse_jobs as wj
from martkit.session import output_path
from martkit.sources.readers import read_table
from martkit.sources.versions import replace_folder
from martkit.sources.writers import write_partitioned_extract


def customer_360(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Order history per cleansed customer: orders, lines, repaired sales, first and last order.

    Lines are aggregated per customer id before the join (partial aggregation absorbs a
    hot customer), so the join meets one row per customer on each side.
    """
    per_customer = sales.where(F.col("sls_cust_id").isNotNull()).groupBy("sls_cust_id").agg(
        F.count_distinct("sls_ord_num").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_sales").alias("total_sales"),
        F.min("sls_order_dt").alias("first_order_date"),
        F.max("sls_order_dt").alias("last_order_date"),
    )
    known = customers.where(F.col("cst_id").isNotNull()).select("cst_id", "cst_key")
    return known.join(per_customer, F.col("cst_id") == F.col("sls_cust_id"), "left").select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.when(F.col("lines").isNull(), F.lit(0)).otherwise(F.col("total_sales")).cast("bigint").alias("total_sales"),
        "first_order_date",
        "last_order_date",
    )


def hot_product_share(sales: DataFrame) -> DataFrame:
    """Each product number's share of all order lines and of repaired sales.

    One grouped pass with partial aggregation; both totals are scalar subqueries over
    the grouped rows, so there is no join and no single-partition step.
    """
    per_key = sales.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").alias("sales"))
    total_lines = per_key.select(F.sum("lines")).scalar()
    total_sales = per_key.select(F.sum("sales")).scalar()
    return per_key.select(
        "sls_prd_key",
        "lines",
        F.try_divide(F.col("lines").cast("double"), total_lines).alias("line_share"),
        "sales",
        F.try_divide(F.col("sales").cast("double"), total_sales).alias("sales_share"),
    )


def sales_by_country_year(fact: DataFrame, customers: DataFrame) -> DataFrame:
    dim = customers.select(F.col("customer_key").alias("__ck"), "country")
    joined = left_join_spreading_nulls(fact, dim, "customer_key", "__ck")
    return joined.groupBy("country", F.year("order_date").alias("order_year")).agg(
        F.sum("sales_amount").alias("sales_amount"),
        F.sum("quantity").alias("quantity"),
        F.count_distinct("order_number").alias("orders"),
    )


def sales_by_country_and_category(spark: SparkSession, views: str = "reporting") -> DataFrame:
    """Yearly sales, units and orders per customer country and product category, from the published views.

    Lines without a known customer, product or order date count under null.
    """
    country = spark.table(f"{views}.dim_customers").select(F.col("customer_key").alias("__ck"), "country")
    category = spark.table(f"{views}.dim_products").select(F.col("product_key").alias("__pk"), "category")
    lines = left_join_spreading_nulls(spark.table(f"{views}.fact_sales"), country, "customer_key", "__ck")
    joined = left_join_spreading_nulls(lines, category, "product_key", "__pk")
    return joined.groupBy("country", "category", F.year("order_date").alias("order_year")).agg(
        F.sum("sales_amount").alias("sales_amount"),
        F.sum("quantity").alias("quantity"),
        F.count_distinct("order_number").alias("orders"),
    )


def sales_by_category_month(fact: DataFrame, products: DataFrame) -> DataFrame:
    dim = products.select(F.col("product_key").alias("__pk"), "category")
    joined = fact.join(dim, F.col("product_key") == F.col("__pk"), "left")
    return joined.groupBy("category", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("sales_amount").alias("sales_amount"),
        F.sum("quantity").alias("quantity"),
        F.count_distinct("order_number").alias("orders"),
    )


def yearly_extract(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact partitioned by order year, replacing an earlier extract; report rows and sales per year.

    The report is read back from the written extract, so it describes what was stored.
    """
    by_year = fact.withColumn("order_year", F.year("order_date"))
    folder, _ = replace_folder(fact.sparkSession, path, lambda new: write_partitioned_extract(by_year, new, "order_year"))
    stored = fact.sparkSession.read.parquet(folder)
    return stored.groupBy(F.col("order_year").cast("int").alias("order_year")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("sales_amount")
    )


def join_valid_versions(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with product_id, category_id and cost of the product version valid on their order date.

    An equi-join on the product number with the validity range as a join condition;
    lines without a matching version appear once with nulls. Adaptive execution
    splits the partition of a hot product number.
    """
    versions = products.select(
        F.col("prd_key").alias("__pk"),
        F.col("prd_start_dt").alias("__start"),
        F.col("prd_end_dt").alias("__end"),
        F.col("prd_id").alias("product_id"),
        F.col("cat_id").alias("category_id"),
        F.col("prd_cost").alias("cost"),
    )
    cond = (
        (F.col("sls_prd_key") == F.col("__pk"))
        & (F.col("__start") <= F.col("sls_order_dt"))
        & (F.col("__end").isNull() | (F.col("__end") >= F.col("sls_order_dt")))
    )
    return sales.join(versions, cond, "left").drop("__pk", "__start", "__end")


def with_valid_product_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line with the product version valid on its order date (and its cost)."""
    return join_valid_versions(sales, products).select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales"),
        "product_id",
        "cost",
    )


def yearly_sales_growth_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per (category, order year) with the previous present year's sales and growth.

    The window runs over the already aggregated (category, year) rows, a handful per
    category, so it adds no meaningful shuffle.
    """
    dim = products.select(F.col("product_key").alias("__pk"), "category")
    yearly = (
        fact.where(F.col("order_date").isNotNull())
        .join(dim, F.col("product_key") == F.col("__pk"), "left")
        .groupBy("category", F.year("order_date").alias("order_year"))
        .agg(F.sum("sales_amount").alias("sales_amount"))
    )
    prev = F.lag("sales_amount").over(Window.partitionBy("category").orderBy("order_year"))
    return yearly.select(
        "category",
        "order_year",
        "sales_amount",
        prev.alias("previous_sales"),
        F.round(F.try_divide((F.col("sales_amount") - prev) * 100.0, prev), 2).alias("growth_pct"),
    )


def monthly_running_sales(fact: DataFrame) -> DataFrame:
    """Sales per month and their running total within the month's year (dated lines only)."""
    monthly = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("sales_amount").alias("sales_amount"), F.count_distinct("order_number").alias("orders"))
    )
    w = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_sales", F.sum("sales_amount").over(w))


def margin_by_category(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Yearly sales, cost and gross margin per category, at the product cost valid on each order date.

    Margins cover only the lines with a valid version, a quantity and an amount (costed_sales); sales
    covers all. Lines are summed up per category id and year before they meet the category names.
    """
    costed = F.col("product_id").isNotNull() & F.col("sls_quantity").isNotNull() & F.col("sls_sales").isNotNull()
    totals = {
        "sales": F.col("sls_sales"),
        "costed_sales": F.when(costed, F.col("sls_sales")),
        "cost": F.when(costed, F.col("cost") * F.col("sls_quantity")),
    }
    summed = lambda columns: [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in columns.items()]
    by_id = join_valid_versions(sales, products).groupBy("category_id", F.year("sls_order_dt").alias("order_year")).agg(*summed(totals))
    names = categories.select(F.col("id").alias("category_id"), F.col("cat").alias("category")).distinct()
    by_name = by_id.join(names, "category_id", "left").groupBy("category", "order_year").agg(*summed({c: F.col(c) for c in totals}))
    margin = F.col("costed_sales") - F.col("cost")
    return by_name.withColumn("margin", margin).withColumn("margin_rate", F.try_divide(margin.cast("double"), "costed_sales"))


def retention_by_cohort(sales: DataFrame) -> DataFrame:
    """Customers of each first-order year who order in a given year, their share of the cohort, and their sales.

    Lines without a customer or with an order date outside 1900-01-01 to 2050-01-01 are left out.
    Lines are summed up per customer and year first, so a customer with very many orders is a few rows.
    """
    dated = sales.where("sls_cust_id IS NOT NULL AND sls_order_dt BETWEEN DATE'1900-01-01' AND DATE'2050-01-01'")
    yearly = dated.groupBy("sls_cust_id", F.year("sls_order_dt").alias("order_year")).agg(F.sum("sls_sales").alias("sales"))
    first_year = F.min("order_year").over(Window.partitionBy("sls_cust_id"))
    cohorts = (
        yearly.withColumn("cohort_year", first_year)
        .groupBy("cohort_year", "order_year")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("sales").cast("bigint").alias("sales"))
    )
    # in its first year, every customer of the cohort orders
    size = F.max(F.when(F.col("order_year") == F.col("cohort_year"), F.col("customers"))).over(Window.partitionBy("cohort_year"))
    return cohorts.select("cohort_year", "order_year", "customers", (F.col("customers") / size).alias("share"), "sales")


SEGMENT_LIFESPAN_MONTHS = 12
SEGMENT_SPEND = 5000


def customer_segments(fact: DataFrame) -> DataFrame:
    """Customers of the fact grouped into VIP, Regular and New by lifespan and spend.

    Lifespan is the whole months between a customer's first and last order; VIP means
    at least 12 months and more than 5000 in sales, Regular at least 12 months with
    less, New anything shorter. Facts without a customer key or order date are left out.
    Per-customer totals are partially aggregated before their shuffle.
    """
    per_customer = (
        fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("spend"),
        )
    )
    lifespan = F.floor(F.months_between("last_order", "first_order")).cast("int")
    segment = (
        F.when((lifespan >= SEGMENT_LIFESPAN_MONTHS) & (F.col("spend") > SEGMENT_SPEND), "VIP")
        .when(lifespan >= SEGMENT_LIFESPAN_MONTHS, "Regular")
        .otherwise("New")
    )
    return per_customer.groupBy(segment.alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("spend").cast("bigint").alias("sales_amount")
    )


def first_sales_lines(raw_sales: DataFrame, n: int = 5) -> DataFrame:
    order = [F.col(c).asc_nulls_first() for c in qj.RAW_SALES_COLUMNS]
    return preview_rows(raw_sales.select(*qj.RAW_SALES_COLUMNS), order, n)


# ---- entry points over a folder of source tables -------------------------------------


def customer_360_job(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = wj.SilverFrames(spark, source_dir)
    return customer_360(silver.customers, silver.sales)


def hot_product_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return hot_product_share(wh.sales_rows(read_table(spark, source_dir, "crm_sales_details")))


def sales_by_country_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, customers, _ = wj.fact_and_dimensions(spark, source_dir)
    return sales_by_country_year(fact, customers)


def sales_by_category_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, _, products = wj.fact_and_dimensions(spark, source_dir)
    return sales_by_category_month(fact, products)


def yearly_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, _, _ = wj.fact_and_dimensions(spark, source_dir)
    return yearly_extract(fact, output_path(spark, "extracts", "fact_sales_by_year"))


def valid_product_version_job(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = wj.SilverFrames(spark, source_dir)
    return with_valid_product_version(silver.sales, silver.products)


def fact_orphans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, _, _ = wj.fact_and_dimensions(spark, source_dir, keep_natural_keys=True)
    return qj.fact_orphans(fact)


def margin_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = wj.SilverFrames(spark, source_dir)
    return margin_by_category(silver.sales, silver.products, silver.categories)


def multiplied_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, _, _ = wj.fact_and_dimensions(spark, source_dir)
    return qj.multiplied_orders(wh.sales_rows(read_table(spark, source_dir, "crm_sales_details")), fact)


def retention_by_cohort_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention_by_cohort(wh.sales_rows(read_table(spark, source_dir, "crm_sales_details")))


def yearly_sales_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, _, products = wj.fact_and_dimensions(spark, source_dir)
    return yearly_sales_growth_by_category(fact, products)


def monthly_running_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, _, _ = wj.fact_and_dimensions(spark, source_dir)
    return monthly_running_sales(fact)


def customer_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, _, _ = wj.fact_and_dimensions(spark, source_dir)
    return customer_segments(fact)


def preview_sales_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_sales_lines(read_table(spark, source_dir, "crm_sales_details"))


# ---- expected-result SQL (DuckDB dialect) ----------------------------------------------------

# These queries read the cleansed tables (silver_*), both dimensions and the sales fact.
CUSTOMER_360_SQL = """
WITH agg AS (
  SELECT sls_cust_id, count(DISTINCT sls_ord_num) AS orders, count(*) AS lines, sum(sls_sales) AS total_sales,
         min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date
  FROM silver_sales WHERE sls_cust_id IS NOT NULL GROUP BY 1)
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, CAST(coalesce(a.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(a.lines, 0) AS BIGINT) AS lines,
       CAST(CASE WHEN a.lines IS NULL THEN 0 ELSE a.total_sales END AS BIGINT) AS total_sales,
       a.first_order_date, a.last_order_date
FROM silver_customers c LEFT JOIN agg a ON c.cst_id = a.sls_cust_id WHERE c.cst_id IS NOT NULL
"""

HOT_PRODUCT_SHARE_SQL = """
WITH g AS (SELECT sls_prd_key, count(*) AS lines, sum(sls_sales) AS sales FROM silver_sales GROUP BY 1)
SELECT sls_prd_key, CAST(lines AS BIGINT) AS lines, CAST(lines AS DOUBLE) / (SELECT sum(lines) FROM g) AS line_share,
       CAST(sales AS BIGINT) AS sales,
       CAST(sales AS DOUBLE) / NULLIF((SELECT sum(sales) FROM g), 0) AS sales_share
FROM g
"""

SALES_BY_COUNTRY_YEAR_SQL = """
SELECT c.country, CAST(year(f.order_date) AS INTEGER) AS order_year, CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount,
       CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(count(DISTINCT f.order_number) AS BIGINT) AS orders
FROM fact f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2
"""

SALES_BY_CATEGORY_MONTH_SQL = """
SELECT p.category, CAST(date_trunc('month', f.order_date) AS DATE) AS month,
       CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       CAST(count(DISTINCT f.order_number) AS BIGINT) AS orders
FROM fact f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2
"""

YEARLY_EXTRACT_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(sales_amount) AS BIGINT) AS sales_amount
FROM fact GROUP BY 1
"""

FACT_ORPHANS_SQL = """
SELECT 'unknown_product' AS reason, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT sls_prd_key) AS BIGINT) AS distinct_keys FROM fact WHERE product_key IS NULL
UNION ALL
SELECT 'unknown_customer', CAST(count(*) AS BIGINT), CAST(count(DISTINCT sls_cust_id) AS BIGINT)
FROM fact WHERE customer_key IS NULL
"""

VALID_PRODUCT_VERSION_SQL = """
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_order_dt AS order_date,
       s.sls_sales AS sales, p.prd_id AS product_id, p.prd_cost AS cost
FROM silver_sales s LEFT JOIN silver_products p ON s.sls_prd_key = p.prd_key AND p.prd_start_dt <= s.sls_order_dt
     AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)
"""

PREVIEW_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
FROM crm_sales_details
ORDER BY sls_ord_num NULLS FIRST, sls_prd_key NULLS FIRST, sls_cust_id NULLS FIRST, sls_order_dt NULLS FIRST,
         sls_ship_dt NULLS FIRST, sls_due_dt NULLS FIRST, sls_sales NULLS FIRST, sls_quantity NULLS FIRST,
         sls_price NULLS FIRST
LIMIT 5
"""

YEARLY_SALES_GROWTH_SQL = """
WITH y AS (
  SELECT p.category, year(f.order_date) AS order_year, sum(f.sales_amount) AS sales_amount
  FROM fact f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
SELECT category, CAST(order_year AS INTEGER) AS order_year, CAST(sales_amount AS BIGINT) AS sales_amount,
       CAST(lag(sales_amount) OVER (PARTITION BY category ORDER BY order_year) AS BIGINT) AS previous_sales,
       round((sales_amount - lag(sales_amount) OVER (PARTITION BY category ORDER BY order_year)) * 100.0
             / NULLIF(lag(sales_amount) OVER (PARTITION BY category ORDER BY order_year), 0), 2) AS growth_pct
FROM y
"""

MONTHLY_RUNNING_SALES_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales_amount) AS sales_amount,
         count(DISTINCT order_number) AS orders
  FROM fact WHERE order_date IS NOT NULL GROUP BY 1)
SELECT month, CAST(sales_amount AS BIGINT) AS sales_amount, CAST(orders AS BIGINT) AS orders,
       CAST(sum(sales_amount) OVER (PARTITION BY year(month) ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_sales
FROM m
"""

CUSTOMER_SEGMENTS_SQL = """
WITH c AS (
  SELECT customer_key, min(order_date) AS first_order, max(order_date) AS last_order,
         coalesce(sum(sales_amount), 0) AS spend
  FROM fact WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1),
s AS (
  SELECT *, (year(last_order) - year(first_order)) * 12 + month(last_order) - month(first_order)
            - CASE WHEN day(last_order) < day(first_order)
                        AND last_order != last_day(last_order) THEN 1 ELSE 0 END AS lifespan
  FROM c)
SELECT CASE WHEN lifespan >= 12 AND spend > 5000 THEN 'VIP' WHEN lifespan >= 12 THEN 'Regular' ELSE 'New' END
         AS segment,
       CAST(count(*) AS BIGINT) AS customers, CAST(sum(spend) AS BIGINT) AS sales_amount
FROM s GROUP BY 1
"""
