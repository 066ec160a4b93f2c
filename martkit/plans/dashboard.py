"""Regional sales dashboard: typed feed, columnar extract and four cross-filtered pages.

Pages (sheets):

- overview: kpi_profit, kpi_revenue, kpi_ship_days, kpi_units, profit_by_country,
  profit_by_region; region and country selections cross-filter.
- executive: revenue_by_channel (with share), orders_by_year, shipments_by_year,
  orders_by_priority; every one of them can cross-filter the others.
- revenue: revenue and mean ship days per order year.
- items: revenue, profit, cost and order count per item type; an item selection on
  one sheet filters the other three.

Each page is one scan and one aggregation (see ``martkit.operators.crossfilter``).
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.cleanse import day_span, profit
from martkit.operators.crossfilter import Measure, Selection, Sheet, count_of, evaluate_page, mean_of, sum_of, with_share
from martkit.operators.relational import long_format, sort_by_measure
from martkit.session import output_path
from martkit.sources.catalog import create_namespace, row_count, store_result
from martkit.sources.readers import read_table, read_utf16_tsv
from martkit.sources.schemas import SALES_FEED_COLUMNS
from martkit.sources.versions import replace_folder
from martkit.sources.writers import write_partitioned_extract

SKETCH_LG_K = 14  # 2^14 buckets: about 0.8% standard error once the sketch leaves its exact modes
FEED_COLUMNS = [name for _, name, _ in SALES_FEED_COLUMNS]
EXTRACT_COLUMNS = [*FEED_COLUMNS, "profit", "ship_days"]
CATEGORICAL_COLUMNS = ("region", "country", "item_type", "sales_channel", "order_priority")


def load_sales_feed(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """The tab-separated UTF-16LE regional sales feed, typed by position."""
    return read_utf16_tsv(spark, path, SALES_FEED_COLUMNS, line_sep)


def with_row_measures(sales: DataFrame) -> DataFrame:
    """Add row-level profit (revenue - cost) and ship days (ship date - order date)."""
    return sales.select(
        *FEED_COLUMNS,
        profit("total_revenue", "total_cost").alias("profit"),
        day_span("order_date", "ship_date").alias("ship_days"),
    )


def write_extract(rows: DataFrame, path: str) -> DataFrame:
    """Store the rows as a Parquet extract partitioned by order year, replacing an earlier one; return the stored rows."""
    by_year = rows.withColumn("order_year", F.year("order_date"))
    folder, _ = replace_folder(rows.sparkSession, path, lambda new: write_partitioned_extract(by_year, new, "order_year"))
    return rows.sparkSession.read.parquet(folder).select(*EXTRACT_COLUMNS)


def _year_text(c):
    return F.lpad(c.cast("string"), 4, "0")


def overview_sheets() -> list[Sheet]:
    p, r = F.col("profit"), F.col("total_revenue")
    return [
        Sheet("kpi_profit", None, (Measure("profit", p, sum_of),)),
        Sheet("kpi_revenue", None, (Measure("revenue", r, sum_of),)),
        Sheet("kpi_ship_days", None, (Measure("ship_days", F.col("ship_days"), mean_of),)),
        Sheet("kpi_units", None, (Measure("units", F.col("units_sold"), sum_of),)),
        Sheet("profit_by_country", F.col("country"), (Measure("profit", p, sum_of),)),
        Sheet("profit_by_region", F.col("region"), (Measure("profit", p, sum_of),), hide_null=True),
    ]


def executive_sheets() -> list[Sheet]:
    orders = Measure("orders", F.col("order_id"), count_of)
    return [
        Sheet("revenue_by_channel", F.col("sales_channel"), (Measure("revenue", F.col("total_revenue"), sum_of),)),
        Sheet("orders_by_year", F.year("order_date"), (orders,), member_text=_year_text, year_of=F.col("order_date")),
        Sheet("shipments_by_year", F.year("ship_date"), (orders,), member_text=_year_text, year_of=F.col("ship_date")),
        Sheet("orders_by_priority", F.col("order_priority"), (orders,), hide_null=True),
    ]


def items_sheets() -> list[Sheet]:
    item = F.col("item_type")
    return [
        Sheet("revenue_by_item", item, (Measure("revenue", F.col("total_revenue"), sum_of),), hide_null=True),
        Sheet("profit_by_item", item, (Measure("profit", F.col("profit"), sum_of),), hide_null=True),
        Sheet("cost_by_item", item, (Measure("cost", F.col("total_cost"), sum_of),), hide_null=True),
        Sheet("orders_by_item", item, (Measure("orders", F.col("order_id"), count_of),), hide_null=True),
    ]


def overview_page(rows: DataFrame, regions: Sequence[object] | None = None, countries: Sequence[object] | None = None) -> DataFrame:
    """KPIs, profit by country and by region; ``regions``/``countries`` are selections."""
    selections = []
    if regions is not None:
        selections.append(Selection("profit_by_region", tuple(regions)))
    if countries is not None:
        selections.append(Selection("profit_by_country", tuple(countries)))
    return evaluate_page(rows, overview_sheets(), selections)


def busiest_region(rows: DataFrame) -> object:
    """The non-null region with the most rows (ties by name); a single value reaches the driver."""
    top = (
        rows.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("region").asc())
        .first()
    )
    return top["region"] if top else None


def overview_for_busiest_region(rows: DataFrame) -> DataFrame:
    """The overview page with the busiest region selected on the region sheet.

    KPIs and profit by country narrow to that region; profit by region stays whole.
    """
    region = busiest_region(rows)
    return overview_page(rows, regions=[region] if region is not None else [])


def executive_page(rows: DataFrame, selections: Sequence[Selection] = ()) -> DataFrame:
    """Revenue and share by channel; order counts by order year, ship year and priority."""
    page = evaluate_page(rows, executive_sheets(), selections)
    return with_share(page, "revenue_by_channel", "revenue")


def items_page(rows: DataFrame, selection: Selection | None = None) -> DataFrame:
    """Revenue, profit, cost and order count per item type; one item selection filters the others."""
    return evaluate_page(rows, items_sheets(), [selection] if selection else [])


def sheet_order(rows: DataFrame) -> DataFrame:
    """Members of the sheets that are sorted by their measure, with the position that each sheet shows them at."""
    region = next(s for s in overview_sheets() if s.name == "profit_by_region")
    page = evaluate_page(rows, [region, *items_sheets()])
    return sort_by_measure(page, "sheet", "value", "member").select("sheet", "member", "position", "value")


def revenue_trend(rows: DataFrame) -> DataFrame:
    """Revenue and mean ship days per order year (null dates one row)."""
    return rows.groupBy(F.year("order_date").cast("int").alias("order_year")).agg(
        F.sum("total_revenue").alias("revenue"), F.avg("ship_days").alias("ship_days")
    )


def distinct_orders_by_country_approx(rows: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Distinct order ids per country, estimated with a mergeable HLL sketch.

    Small groups stay in the sketch's coupon-list modes, which are practically exact;
    large groups switch to 2^lg_k buckets. Sketches are partially aggregated per task,
    so a country holding a large share of rows moves one sketch per task.
    """
    return rows.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_k)).cast("double").alias("orders_estimate")
    )


def value_counts(rows: DataFrame, cols: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Rows per non-null value of each categorical column, from one scan."""
    values = long_format(rows, "column_name", {c: F.col(c) for c in cols})
    return values.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )


PAGES = ("overview", "executive", "revenue", "items")


def refresh_dashboard(feed: DataFrame, extract_path: str, namespace: str = "dashboard") -> DataFrame:
    """Rebuild the extract and all four pages, storing each page; report rows per sheet.

    Pages are computed from the stored extract, not from the feed, as a BI extract is.
    """
    spark = feed.sparkSession
    rows = write_extract(with_row_measures(feed), extract_path)
    pages = {
        "overview": overview_page(rows),
        "executive": executive_page(rows),
        "revenue": revenue_trend(rows),
        "items": items_page(rows),
    }
    sheets_of = {"overview": overview_sheets, "executive": executive_sheets, "items": items_sheets}

    def store(item):
        page, df = item
        table = store_result(df, namespace, f"page_{page}")
        if page == "revenue":
            return [("revenue_trend", row_count(spark, table))]
        stored = spark.table(table)
        counts = {r["sheet"]: r["rows"] for r in stored.groupBy("sheet").agg(F.count(F.lit(1)).alias("rows")).collect()}
        return [(s.name, int(counts.get(s.name, 0))) for s in sheets_of[page]()]

    # Pages are independent jobs over the same extract; storing them together keeps
    # every executor slot busy.
    create_namespace(spark, namespace)
    with ThreadPoolExecutor(max_workers=len(pages)) as pool:
        report = [row for rows in pool.map(store, pages.items()) for row in rows]
    return spark.createDataFrame(report, "sheet string, rows bigint")


# ---- entry points over a folder of source tables -------------------------------------


def sales_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional sales with row profit and ship days, read from the source folder."""
    return with_row_measures(read_table(spark, source_dir, "world_sales"))


def overview_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview_page(sales_rows(spark, source_dir))


def overview_busiest_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview_for_busiest_region(sales_rows(spark, source_dir))


def executive_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return executive_page(sales_rows(spark, source_dir))


def revenue_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_trend(sales_rows(spark, source_dir))


def items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return items_page(sales_rows(spark, source_dir))


def sheet_order_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sheet_order(sales_rows(spark, source_dir))


def items_cross_filter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item sheets after selecting 'Bedding' on the revenue sheet."""
    return items_page(sales_rows(spark, source_dir), Selection("revenue_by_item", ("Bedding",)))


def orders_by_country_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_orders_by_country_approx(read_table(spark, source_dir, "world_sales"))


def value_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return value_counts(read_table(spark, source_dir, "world_sales"))


def refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the extract from the regional sales table and store every page."""
    feed = read_table(spark, source_dir, "world_sales").select(*FEED_COLUMNS)
    return refresh_dashboard(feed, output_path(spark, "extracts", "regional_sales"))


# ---- expected-result SQL (DuckDB dialect), pages without selections -------------------------

_ROWS = """
WITH s AS (SELECT *, total_revenue - total_cost AS profit, datediff('day', order_date, ship_date) AS ship_days
           FROM world_sales)
"""

OVERVIEW_SQL = _ROWS + """
SELECT 'kpi_profit' AS sheet, CAST(NULL AS VARCHAR) AS member, 'profit' AS measure, CAST(sum(profit) AS DOUBLE) AS value FROM s
UNION ALL SELECT 'kpi_revenue', NULL, 'revenue', CAST(sum(total_revenue) AS DOUBLE) FROM s
UNION ALL SELECT 'kpi_ship_days', NULL, 'ship_days', CAST(avg(ship_days) AS DOUBLE) FROM s
UNION ALL SELECT 'kpi_units', NULL, 'units', CAST(sum(units_sold) AS DOUBLE) FROM s
UNION ALL SELECT 'profit_by_country', country, 'profit', CAST(sum(profit) AS DOUBLE) FROM s GROUP BY country
UNION ALL SELECT 'profit_by_region', region, 'profit', CAST(sum(profit) AS DOUBLE) FROM s
          WHERE region IS NOT NULL GROUP BY region
"""

OVERVIEW_BUSIEST_REGION_SQL = _ROWS + """,
top AS (SELECT region FROM world_sales WHERE region IS NOT NULL GROUP BY region ORDER BY count(*) DESC, region LIMIT 1),
f AS (SELECT * FROM s WHERE region = (SELECT region FROM top))
SELECT 'kpi_profit' AS sheet, CAST(NULL AS VARCHAR) AS member, 'profit' AS measure, CAST(sum(profit) AS DOUBLE) AS value
FROM f HAVING count(*) > 0
UNION ALL SELECT 'kpi_revenue', NULL, 'revenue', CAST(sum(total_revenue) AS DOUBLE) FROM f HAVING count(*) > 0
UNION ALL SELECT 'kpi_ship_days', NULL, 'ship_days', CAST(avg(ship_days) AS DOUBLE) FROM f HAVING count(*) > 0
UNION ALL SELECT 'kpi_units', NULL, 'units', CAST(sum(units_sold) AS DOUBLE) FROM f HAVING count(*) > 0
UNION ALL SELECT 'profit_by_country', country, 'profit', CAST(sum(profit) AS DOUBLE) FROM f GROUP BY country
UNION ALL SELECT 'profit_by_region', region, 'profit', CAST(sum(profit) AS DOUBLE) FROM s
          WHERE region IS NOT NULL GROUP BY region
"""

EXECUTIVE_SQL = _ROWS + """,
ch AS (SELECT sales_channel AS member, sum(total_revenue) AS revenue FROM s GROUP BY 1)
SELECT 'revenue_by_channel' AS sheet, member, 'revenue' AS measure, CAST(revenue AS DOUBLE) AS value FROM ch
UNION ALL SELECT 'revenue_by_channel', member, 'share', CAST(revenue / (SELECT sum(revenue) FROM ch) AS DOUBLE) FROM ch
UNION ALL SELECT 'orders_by_year', lpad(CAST(year(order_date) AS VARCHAR), 4, '0'), 'orders', CAST(count(order_id) AS DOUBLE)
          FROM s GROUP BY 2
UNION ALL SELECT 'shipments_by_year', lpad(CAST(year(ship_date) AS VARCHAR), 4, '0'), 'orders', CAST(count(order_id) AS DOUBLE)
          FROM s GROUP BY 2
UNION ALL SELECT 'orders_by_priority', order_priority, 'orders', CAST(count(order_id) AS DOUBLE) FROM s
          WHERE order_priority IS NOT NULL GROUP BY 2
"""

REVENUE_TREND_SQL = _ROWS + """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(total_revenue) AS DOUBLE) AS revenue,
       CAST(avg(ship_days) AS DOUBLE) AS ship_days
FROM s GROUP BY 1
"""


def _items_sql(filter_others: str) -> str:
    return _ROWS + f"""
SELECT 'revenue_by_item' AS sheet, item_type AS member, 'revenue' AS measure, CAST(sum(total_revenue) AS DOUBLE) AS value
FROM s WHERE item_type IS NOT NULL GROUP BY 2
UNION ALL SELECT 'profit_by_item', item_type, 'profit', CAST(sum(profit) AS DOUBLE) FROM s
          WHERE item_type IS NOT NULL AND {filter_others} GROUP BY 2
UNION ALL SELECT 'cost_by_item', item_type, 'cost', CAST(sum(total_cost) AS DOUBLE) FROM s
          WHERE item_type IS NOT NULL AND {filter_others} GROUP BY 2
UNION ALL SELECT 'orders_by_item', item_type, 'orders', CAST(count(order_id) AS DOUBLE) FROM s
          WHERE item_type IS NOT NULL AND {filter_others} GROUP BY 2
"""


ITEMS_SQL = _items_sql("TRUE")
ITEMS_CROSS_FILTER_SQL = _items_sql("item_type = 'Bedding'")

VALUE_COUNTS_SQL = """
SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 'region' AS column_name, region AS value FROM world_sales
  UNION ALL SELECT 'country', country FROM world_sales
  UNION ALL SELECT 'item_type', item_type FROM world_sales
  UNION ALL SELECT 'sales_channel', sales_channel FROM world_sales
  UNION ALL SELECT 'order_priority', order_priority FROM world_sales)
WHERE value IS NOT NULL GROUP BY 1, 2
"""

_PAGE_SHEETS = {
    "overview": ("kpi_profit", "kpi_revenue", "kpi_ship_days", "kpi_units", "profit_by_country", "profit_by_region"),
    "executive": ("revenue_by_channel", "orders_by_year", "shipments_by_year", "orders_by_priority"),
    "items": ("revenue_by_item", "profit_by_item", "cost_by_item", "orders_by_item"),
}
_PAGE_SQL = {"overview": OVERVIEW_SQL, "executive": EXECUTIVE_SQL, "items": ITEMS_SQL}
DASHBOARD_REFRESH_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{sheet}' AS sheet, CAST((SELECT count(*) FROM ({_PAGE_SQL[page]}) p WHERE p.sheet = '{sheet}') AS BIGINT) AS rows"
        for page, sheets in _PAGE_SHEETS.items()
        for sheet in sheets
    ]
    + [f"SELECT 'revenue_trend', CAST(count(*) AS BIGINT) FROM ({REVENUE_TREND_SQL})"]
)
