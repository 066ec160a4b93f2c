"""Profiles of every input table: shape, columns and exact duplicates, and their expected-result SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import profile as pr
from martkit.operators.relational import long_format
from martkit.sources.readers import read_inferred_csv, read_table

PROFILED_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
    "pizza_sales",
    "world_sales",
    "match_results",
    "batting_summary",
    "bowling_summary",
    "player_info",
)


def _each(spark: SparkSession, source_dir: str, build) -> DataFrame:
    frames = [build(read_table(spark, source_dir, t), t) for t in PROFILED_TABLES]
    return reduce(DataFrame.unionByName, frames)


def profile_shape_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _each(spark, source_dir, pr.profile_shape)


def profile_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _each(spark, source_dir, pr.profile_columns)


def duplicate_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _each(spark, source_dir, pr.duplicate_rows)


PROFILE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS columns FROM {t}"
    for t in PROFILED_TABLES
)

DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows, "
    f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS duplicates FROM {t}"
    for t in PROFILED_TABLES
)


def profile_purchases(purchases: DataFrame, date_col: str = "purchase_date", categorical=("product_category", "payment_method", "gender")) -> DataFrame:
    """Profile of a purchase file as (metric, column_name, value, count) rows.

    Metrics: ``rows``; ``missing`` per column (NaN counts as missing); ``duplicate_rows``
    (n identical rows count n - 1); ``value`` rows per non-null value of each categorical
    column (its domain with counts, gender counts included); ``parsed_dates``, plus the
    earliest and latest parsed date as ``first_date`` and ``last_date``. Three passes:
    one aggregate, one grouped count of values and one grouping on whole rows.
    """
    parsed = F.to_timestamp_ntz(F.col(date_col).cast("string"))
    nulls = pr.profile_columns(purchases, "purchases")
    stats = purchases.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(parsed).alias("parsed"),
        F.min(parsed).cast("string").alias("first"),
        F.max(parsed).cast("string").alias("last"),
    ).select(
        F.inline(
            F.array(
                _metric("rows", None, None, F.col("rows")),
                _metric("parsed_dates", date_col, None, F.col("parsed")),
                _metric("first_date", date_col, F.col("first"), None),
                _metric("last_date", date_col, F.col("last"), None),
            )
        )
    )
    missing = nulls.select(
        F.lit("missing").alias("metric"), "column_name", F.lit(None).cast("string").alias("value"), F.col("missing").alias("count")
    )
    values = (
        long_format(purchases, "column_name", {c: F.col(c) for c in categorical})
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit("value").alias("metric"), "column_name", "value", "count")
    )
    dups = pr.duplicate_rows(purchases, "purchases").select(
        F.lit("duplicate_rows").alias("metric"), F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("value"), F.col("duplicates").alias("count"),
    )
    return reduce(DataFrame.unionByName, [stats, missing, values, dups])


def profile_purchase_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a purchase CSV with inferred types and profile it."""
    return profile_purchases(read_inferred_csv(spark, path))


def _metric(metric: str, column: str | None, value: Column | None, count: Column | None) -> Column:
    return F.struct(
        F.lit(metric).alias("metric"),
        F.lit(column).cast("string").alias("column_name"),
        (value if value is not None else F.lit(None)).cast("string").alias("value"),
        (count if count is not None else F.lit(None)).cast("bigint").alias("count"),
    )


# Column types of the profiled tables, as Spark reads them (used by the expected-result SQL).
_MATCH_ENTRY = (
    "struct<team1:string,team2:string,winner:string,margin:string,ground:string,matchDate:string,scorecard:string>"
)
_BATTING_ENTRY = (
    "struct<match:string,teamInnings:string,battingPos:string,batsmanName:string,runs:string,balls:string,"
    "4s:string,6s:string,SR:string,dismissal:string>"
)
_BOWLING_ENTRY = (
    "struct<match:string,bowlingTeam:string,bowlerName:string,overs:string,maiden:string,runs:string,"
    "wickets:string,economy:string,0s:string,4s:string,6s:string,wides:string,noBalls:string>"
)
PROFILED_COLUMN_TYPES = {
    "crm_cust_info": [
        ("cst_id", "bigint"), ("cst_key", "string"), ("cst_firstname", "string"), ("cst_lastname", "string"),
        ("cst_marital_status", "string"), ("cst_gndr", "string"), ("cst_create_date", "date"),
    ],
    "crm_prd_info": [
        ("prd_id", "bigint"), ("prd_key", "string"), ("prd_nm", "string"), ("prd_cost", "bigint"),
        ("prd_line", "string"), ("prd_start_dt", "timestamp_ntz"), ("prd_end_dt", "timestamp_ntz"),
    ],
    "crm_sales_details": [
        ("sls_ord_num", "string"), ("sls_prd_key", "string"), ("sls_cust_id", "bigint"), ("sls_order_dt", "bigint"),
        ("sls_ship_dt", "bigint"), ("sls_due_dt", "bigint"), ("sls_sales", "bigint"), ("sls_quantity", "bigint"),
        ("sls_price", "bigint"),
    ],
    "erp_cust_az12": [("cid", "string"), ("bdate", "date"), ("gen", "string")],
    "erp_loc_a101": [("cid", "string"), ("cntry", "string")],
    "erp_px_cat_g1v2": [("id", "string"), ("cat", "string"), ("subcat", "string"), ("maintenance", "string")],
    "pizza_sales": [
        ("pizza_id", "bigint"), ("order_id", "bigint"), ("pizza_name_id", "string"), ("quantity", "bigint"),
        ("order_date", "date"), ("order_time", "string"), ("unit_price", "decimal(18,2)"),
        ("total_price", "decimal(18,2)"), ("pizza_size", "string"), ("pizza_category", "string"),
        ("pizza_ingredients", "string"), ("pizza_name", "string"),
    ],
    "world_sales": [
        ("region", "string"), ("country", "string"), ("item_type", "string"), ("sales_channel", "string"),
        ("order_priority", "string"), ("order_date", "date"), ("order_id", "bigint"), ("ship_date", "date"),
        ("units_sold", "bigint"), ("total_revenue", "double"), ("total_cost", "double"),
    ],
    "match_results": [("seq", "bigint"), ("matchSummary", f"array<{_MATCH_ENTRY}>")],
    "batting_summary": [("seq", "bigint"), ("battingSummary", f"array<{_BATTING_ENTRY}>")],
    "bowling_summary": [("seq", "bigint"), ("bowlingSummary", f"array<{_BOWLING_ENTRY}>")],
    "player_info": [
        ("name", "string"), ("team", "string"), ("battingStyle", "string"), ("bowlingStyle", "string"),
        ("playingRole", "string"), ("description", "string"),
    ],
}


def _missing_sql(col: str, dtype: str) -> str:
    if dtype == "double":
        return f'count(*) FILTER (WHERE "{col}" IS NULL OR isnan("{col}"))'
    return f'count(*) FILTER (WHERE "{col}" IS NULL)'


PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{dtype}' AS data_type, "
    f"CAST(count(*) - {_missing_sql(c, dtype)} AS BIGINT) AS non_null, CAST({_missing_sql(c, dtype)} AS BIGINT) AS missing "
    f"FROM {t}"
    for t, cols in PROFILED_COLUMN_TYPES.items()
    for c, dtype in cols
)
