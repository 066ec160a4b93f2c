"""Order analytics over flat order lines (one row per line, several lines per order).

Five headline KPIs and eleven trend, share and ranking results. Every function takes
the order-lines DataFrame and returns a small aggregated DataFrame; the heavy work is a
scan, a partial aggregation before the shuffle and a final aggregation after it.

Column names of the order-lines input: ``order_id``, ``order_date``, ``quantity``,
``total_price`` (decimal), ``pizza_name``, ``pizza_category``, ``pizza_size``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators.ranking import ranked
from martkit.operators.windows import percent_of_total
from martkit.sources.catalog import create_namespace, store_result_counted
from martkit.sources.readers import read_table

MONEY = "decimal(18,2)"
CONCURRENT_JOBS = 4
SKETCH_LG_K = 14  # 2^14 buckets: about 0.8% standard error once the sketch leaves its exact modes


def order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-lines table of a source folder."""
    return read_table(spark, source_dir, "pizza_sales")


def kpis(lines: DataFrame) -> DataFrame:
    """Revenue, average order value, units, distinct orders and units per order, in one row."""
    agg = lines.agg(
        F.sum("total_price").alias("rev"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
    )
    return agg.select(
        F.col("rev").cast(MONEY).alias("total_revenue"),
        F.try_divide(F.col("rev").cast("double"), F.col("orders")).alias("average_order_value"),
        F.col("units").cast("bigint").alias("total_units"),
        F.col("orders").cast("bigint").alias("total_orders"),
        F.round(F.try_divide(F.col("units").cast("decimal(20,0)"), F.col("orders").cast("decimal(20,0)")), 2)
        .cast(MONEY)
        .alias("units_per_order"),
    )


def bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of pizzas that share an order, with how much more often than by chance they do.

    orders counts the orders holding both, share is their part of all orders with a named pizza,
    and lift divides it by what independent choices would give. Repeated lines and quantities
    don't matter. Pairs are summed up where they arise, so only counts are shuffled after the join,
    and adaptive execution splits the pairs of a huge order over several tasks.
    """
    named = F.col("order_id").isNotNull() & F.col("pizza_name").isNotNull()
    baskets = lines.where(named).select("order_id", "pizza_name").distinct()
    total = baskets.select(F.count_distinct("order_id")).scalar()
    of_name = lambda name, count: baskets.groupBy(F.col("pizza_name").alias(name)).agg(F.count(F.lit(1)).alias(count))
    pairs = (
        baskets.select("order_id", F.col("pizza_name").alias("name_a"))
        .join(baskets.select("order_id", F.col("pizza_name").alias("name_b")), "order_id")
        .where("name_a < name_b")
        .groupBy("name_a", "name_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    share = F.col("orders") / total
    by_chance = (F.col("n_a") / total) * (F.col("n_b") / total)
    return (
        pairs.join(of_name("name_a", "n_a"), "name_a")
        .join(of_name("name_b", "n_b"), "name_b")
        .select("name_a", "name_b", "orders", share.alias("share"), (share / by_chance).alias("lift"))
    )


def orders_by_date_name(lines: DataFrame, pattern: str, name: str) -> DataFrame:
    """Distinct orders per formatted date (full weekday or month name); null dates one row.

    Spark pre-aggregates on (name, order_id) before the first shuffle, so a handful of
    names does not funnel all lines into a handful of tasks.
    """
    label = F.date_format("order_date", pattern).alias(name)
    return lines.groupBy(label).agg(F.count_distinct("order_id").alias("orders"))


def orders_by_weekday(lines: DataFrame) -> DataFrame:
    return orders_by_date_name(lines, "EEEE", "weekday")


def orders_by_month(lines: DataFrame) -> DataFrame:
    return orders_by_date_name(lines, "MMMM", "month")


def orders_by_month_approx(lines: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Distinct orders per month name estimated with a mergeable HLL sketch.

    Small months stay in the sketch's practically exact coupon modes; large months use
    2^lg_k buckets. Sketches merge after a per-task partial aggregation, so memory per
    month stays a few kilobytes however many orders it holds.
    """
    label = F.date_format("order_date", "MMMM").alias("month")
    return lines.groupBy(label).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_k)).cast("double").alias("orders_estimate")
    )


def orders_by_hour(lines: DataFrame) -> DataFrame:
    """Distinct orders per hour of the order time (``HH:mm:ss`` text); unreadable times one null row."""
    hour = F.when(F.col("order_time").rlike("^[0-9]{1,2}:"), F.split(F.col("order_time"), ":").getItem(0).cast("int"))
    return lines.groupBy(hour.alias("hour")).agg(F.count_distinct("order_id").alias("orders"))


def revenue_share(lines: DataFrame, dim: str, name: str) -> DataFrame:
    """Revenue per group and its percentage of total revenue, both rounded half up to 2 places.

    The percentage uses the unrounded group sum; rows are sorted by the group label.
    """
    agg = lines.groupBy(F.col(dim).alias(name)).agg(F.sum("total_price").alias("rev"))
    shared = percent_of_total(agg, "rev", "share", scale=100)
    return shared.select(
        name,
        F.col("rev").cast(MONEY).alias("total_revenue"),
        F.round(F.col("share"), 2).cast(MONEY).alias("pct"),
    ).orderBy(F.col(name).asc_nulls_first())


def revenue_share_by_category(lines: DataFrame) -> DataFrame:
    return revenue_share(lines, "pizza_category", "category")


def revenue_share_by_size(lines: DataFrame) -> DataFrame:
    return revenue_share(lines, "pizza_size", "size")


def quantity_count_by_category(lines: DataFrame) -> DataFrame:
    """Lines carrying a quantity per category (a count of lines, not a sum of units)."""
    return (
        lines.groupBy(F.col("pizza_category").alias("category"))
        .agg(F.count("quantity").alias("quantity_count"))
        .orderBy(F.col("category").asc_nulls_first())
    )


def _by_pizza(lines: DataFrame, measure: str) -> DataFrame:
    if measure == "revenue":
        m = F.round(F.sum("total_price"), 2).cast(MONEY)
    elif measure == "quantity":
        m = F.count("quantity")
    elif measure == "orders":
        m = F.count_distinct("order_id")
    else:
        raise ValueError(f"unknown measure {measure!r}")
    return lines.groupBy("pizza_name").agg(m.alias(measure))


def pizzas_ranked(lines: DataFrame, measure: str, highest: bool, k: int = 5) -> DataFrame:
    """The ``k`` pizzas with the highest (or lowest) revenue, line count or distinct orders."""
    return ranked(_by_pizza(lines, measure), measure, "pizza_name", k, highest)


RESULTS = (
    ("pizza_kpis", kpis),
    ("pizza_orders_by_weekday", orders_by_weekday),
    ("pizza_orders_by_month", orders_by_month),
    ("pizza_revenue_share_by_category", revenue_share_by_category),
    ("pizza_revenue_share_by_size", revenue_share_by_size),
    ("pizza_quantity_count_by_category", quantity_count_by_category),
    ("pizza_top5_by_revenue", lambda d: pizzas_ranked(d, "revenue", True)),
    ("pizza_bottom5_by_revenue", lambda d: pizzas_ranked(d, "revenue", False)),
    ("pizza_top5_by_quantity", lambda d: pizzas_ranked(d, "quantity", True)),
    ("pizza_bottom5_by_quantity", lambda d: pizzas_ranked(d, "quantity", False)),
    ("pizza_top5_by_orders", lambda d: pizzas_ranked(d, "orders", True)),
    ("pizza_bottom5_by_orders", lambda d: pizzas_ranked(d, "orders", False)),
)


def store_order_analytics(lines: DataFrame, namespace: str = "analytics") -> DataFrame:
    """Compute every KPI and trend result and store each as its own table, replacing earlier ones.

    Returns (result_name, result_rows), counted from the stored tables. Each result
    rescans only the columns it needs instead of caching the whole input, which would
    not fit in executor memory for very large order histories.
    """
    spark = lines.sparkSession

    def store(item):
        name, build = item
        return name, store_result_counted(build(lines), namespace, name)[1]

    # The results are small, independent jobs: submitting them together keeps all
    # executor slots busy instead of running one small job at a time.
    create_namespace(spark, namespace)
    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        report = list(pool.map(store, RESULTS))
    return spark.createDataFrame(report, "result_name string, result_rows bigint")


# ---- entry points over a folder of source tables -------------------------------------


def kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis(order_lines(spark, source_dir))


def orders_by_weekday_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_by_weekday(order_lines(spark, source_dir))


def orders_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_by_month(order_lines(spark, source_dir))


def orders_by_month_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_by_month_approx(order_lines(spark, source_dir))


def units_sold(lines: DataFrame) -> DataFrame:
    """Units sold per category and per pizza, each ranked by units (ties by name, nulls first).

    One pass groups the lines both ways; the ranking only meets one row for each name.
    """
    grouped = lines.groupingSets([["pizza_category"], ["pizza_name"]], "pizza_category", "pizza_name").agg(
        F.grouping("pizza_name").alias("is_category"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units")
    )
    named = grouped.select(
        F.when(F.col("is_category") == 1, "category").otherwise("pizza").alias("dimension"),
        F.when(F.col("is_category") == 1, F.col("pizza_category")).otherwise(F.col("pizza_name")).alias("name"),
        "units",
    )
    order = Window.partitionBy("dimension").orderBy(F.col("units").desc(), F.col("name").asc_nulls_first())
    return named.withColumn("position", F.row_number().over(order).cast("bigint"))


def units_sold_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return units_sold(order_lines(spark, source_dir))


def orders_by_hour_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_by_hour(order_lines(spark, source_dir))


def revenue_share_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_share_by_category(order_lines(spark, source_dir))


def revenue_share_by_size_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_share_by_size(order_lines(spark, source_dir))


def quantity_count_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quantity_count_by_category(order_lines(spark, source_dir))


def top5_by_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return pizzas_ranked(order_lines(spark, source_dir), "revenue", True)


def bottom5_by_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return pizzas_ranked(order_lines(spark, source_dir), "revenue", False)


def top5_by_quantity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return pizzas_ranked(order_lines(spark, source_dir), "quantity", True)


def bottom5_by_quantity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return pizzas_ranked(order_lines(spark, source_dir), "quantity", False)


def top5_by_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return pizzas_ranked(order_lines(spark, source_dir), "orders", True)


def bottom5_by_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return pizzas_ranked(order_lines(spark, source_dir), "orders", False)


def bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bought_together(order_lines(spark, source_dir))


def order_analytics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_order_analytics(order_lines(spark, source_dir))


# ---- expected-result SQL (DuckDB dialect) for the exact results ----------------------------

KPIS_SQL = """
SELECT CAST(SUM(total_price) AS DECIMAL(18,2)) AS total_revenue,
       CAST(SUM(total_price) AS DOUBLE) / NULLIF(COUNT(DISTINCT order_id), 0) AS average_order_value,
       CAST(SUM(quantity) AS BIGINT) AS total_units,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(ROUND(CAST(SUM(quantity) AS DECIMAL(38,6)) / NULLIF(COUNT(DISTINCT order_id), 0), 2) AS DECIMAL(18,2))
         AS units_per_order
FROM pizza_sales
"""

ORDERS_BY_WEEKDAY_SQL = """
SELECT dayname(order_date) AS weekday, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM pizza_sales GROUP BY 1
"""

ORDERS_BY_HOUR_SQL = """
SELECT CASE WHEN regexp_matches(order_time, '^[0-9]{1,2}:') THEN CAST(split_part(order_time, ':', 1) AS INTEGER) END
         AS hour,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM pizza_sales GROUP BY 1
"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, pizza_name FROM pizza_sales WHERE order_id IS NOT NULL AND pizza_name IS NOT NULL),
     n AS (SELECT pizza_name, COUNT(*)::DOUBLE AS baskets FROM b GROUP BY 1),
     t AS (SELECT COUNT(DISTINCT order_id)::DOUBLE AS total FROM b),
     p AS (SELECT x.pizza_name AS name_a, y.pizza_name AS name_b, COUNT(*) AS orders
           FROM b x JOIN b y ON x.order_id = y.order_id AND x.pizza_name < y.pizza_name GROUP BY 1, 2)
SELECT name_a, name_b, orders, orders / total AS share, orders * total / (na.baskets * nb.baskets) AS lift
FROM p JOIN n na ON na.pizza_name = name_a JOIN n nb ON nb.pizza_name = name_b, t
"""

ORDERS_BY_MONTH_SQL = """
SELECT monthname(order_date) AS month, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM pizza_sales GROUP BY 1
"""

REVENUE_SHARE_BY_CATEGORY_SQL = """
WITH g AS (SELECT pizza_category AS category, SUM(total_price) AS rev FROM pizza_sales GROUP BY 1),
     t AS (SELECT SUM(total_price) AS total FROM pizza_sales)
SELECT category, CAST(rev AS DECIMAL(18,2)) AS total_revenue,
       CAST(ROUND(CAST(rev AS DECIMAL(38,2)) * 100 / NULLIF(total, 0), 2) AS DECIMAL(18,2)) AS pct
FROM g, t ORDER BY category NULLS FIRST
"""

REVENUE_SHARE_BY_SIZE_SQL = """
WITH g AS (SELECT pizza_size AS size, SUM(total_price) AS rev FROM pizza_sales GROUP BY 1),
     t AS (SELECT SUM(total_price) AS total FROM pizza_sales)
SELECT size, CAST(rev AS DECIMAL(18,2)) AS total_revenue,
       CAST(ROUND(CAST(rev AS DECIMAL(38,2)) * 100 / NULLIF(total, 0), 2) AS DECIMAL(18,2)) AS pct
FROM g, t ORDER BY size NULLS FIRST
"""

QUANTITY_COUNT_BY_CATEGORY_SQL = """
SELECT pizza_category AS category, CAST(COUNT(quantity) AS BIGINT) AS quantity_count
FROM pizza_sales GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def _ranked_sql(measure_sql: str, name: str, highest: bool) -> str:
    direction = "DESC NULLS LAST" if highest else "ASC NULLS FIRST"
    return f"""
SELECT pizza_name, {measure_sql} AS {name}
FROM pizza_sales GROUP BY pizza_name
ORDER BY {name} {direction}, pizza_name ASC NULLS FIRST LIMIT 5
"""


TOP5_BY_REVENUE_SQL = _ranked_sql("CAST(ROUND(SUM(total_price), 2) AS DECIMAL(18,2))", "revenue", True)
BOTTOM5_BY_REVENUE_SQL = _ranked_sql("CAST(ROUND(SUM(total_price), 2) AS DECIMAL(18,2))", "revenue", False)
TOP5_BY_QUANTITY_SQL = _ranked_sql("CAST(COUNT(quantity) AS BIGINT)", "quantity", True)
BOTTOM5_BY_QUANTITY_SQL = _ranked_sql("CAST(COUNT(quantity) AS BIGINT)", "quantity", False)
TOP5_BY_ORDERS_SQL = _ranked_sql("CAST(COUNT(DISTINCT order_id) AS BIGINT)", "orders", True)
BOTTOM5_BY_ORDERS_SQL = _ranked_sql("CAST(COUNT(DISTINCT order_id) AS BIGINT)", "orders", False)

_RESULT_SQL = {
    "pizza_kpis": KPIS_SQL,
    "pizza_orders_by_weekday": ORDERS_BY_WEEKDAY_SQL,
    "pizza_orders_by_month": ORDERS_BY_MONTH_SQL,
    "pizza_revenue_share_by_category": REVENUE_SHARE_BY_CATEGORY_SQL,
    "pizza_revenue_share_by_size": REVENUE_SHARE_BY_SIZE_SQL,
    "pizza_quantity_count_by_category": QUANTITY_COUNT_BY_CATEGORY_SQL,
    "pizza_top5_by_revenue": TOP5_BY_REVENUE_SQL,
    "pizza_bottom5_by_revenue": BOTTOM5_BY_REVENUE_SQL,
    "pizza_top5_by_quantity": TOP5_BY_QUANTITY_SQL,
    "pizza_bottom5_by_quantity": BOTTOM5_BY_QUANTITY_SQL,
    "pizza_top5_by_orders": TOP5_BY_ORDERS_SQL,
    "pizza_bottom5_by_orders": BOTTOM5_BY_ORDERS_SQL,
}
ORDER_ANALYTICS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS result_name, CAST(count(*) AS BIGINT) AS result_rows FROM ({sql})"
    for name, sql in _RESULT_SQL.items()
)
