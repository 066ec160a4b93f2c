"""Profiling operators: shape, per-column fill, exact duplicates and value counts.

Each profile of a table is one aggregation over one scan; profiles of several tables
are unioned into one result, so one Spark job covers all tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def profile_shape(df: DataFrame, table: str) -> DataFrame:
    """Row count and top-level column count of a table."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
    )


def _missing(df: DataFrame, name: str):
    c = F.col(f"`{name}`")
    field = df.schema[name]
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Type, filled count and missing count (nulls, and NaN for floats) of every top-level column."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(_missing(df, c)).alias(f"__miss_{i}") for i, c in enumerate(df.columns)]
    one_row = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                (F.col("__rows") - F.col(f"__miss_{i}")).alias("non_null"),
                F.col(f"__miss_{i}").alias("missing"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return one_row.select(F.inline(entries)).select(F.lit(table).alias("table_name"), "*")


def duplicate_rows(df: DataFrame, table: str) -> DataFrame:
    """Distinct rows and exact repeats (n identical rows count n - 1) in one grouped pass.

    Grouping on every column is partially aggregated per task, so a row repeated a great
    many times shrinks to one row per task before the shuffle. Nested values compare
    element by element; nulls compare equal.
    """
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("__n").alias("__rows")).select(
        F.lit(table).alias("table_name"),
        "distinct_rows",
        (F.coalesce(F.col("__rows"), F.lit(0)) - F.col("distinct_rows")).alias("duplicates"),
    )


def duplicate_copies(df: DataFrame) -> DataFrame:
    """Every copy of a whole row after the first (n identical rows give n - 1 rows)."""
    return df.exceptAll(df.distinct())


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-null value of one column."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
