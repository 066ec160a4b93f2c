"""Data-quality checks: each returns the offending rows, so an empty result is a pass."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.relational import long_format


def check_duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "copies") -> DataFrame:
    """Keys seen more than once, with their row counts; null keys form one group.

    The count is partially aggregated before the shuffle, so a hot key costs one row
    per task on the wire.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def check_whitespace(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Values that differ from themselves trimmed of spaces, counted per (table, column, value)."""
    values = long_format(df, "column_name", {c: F.col(c) for c in cols})
    flagged = values.where(F.col("value") != F.trim(F.col("value")))
    return flagged.groupBy(F.lit(table).alias("table_name"), "column_name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )


def check_null_or_negative(df: DataFrame, col: str) -> DataFrame:
    return df.where((F.col(col) < 0) | F.col(col).isNull())


def check_inverted_interval(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose start is later than their end; nulls are not flagged."""
    return df.where(F.col(start) > F.col(end))


def check_int_date_shape(df: DataFrame, col: str) -> DataFrame:
    """Integer dates that are non-positive or shorter than eight digits."""
    c = F.col(col)
    return df.where((c <= 0) | (F.length(c.cast("string")) < 8))


def check_int_date_range(df: DataFrame, col: str, lo: int, hi: int) -> DataFrame:
    """Integer dates outside ``lo..hi`` (both bounds pass; nulls pass)."""
    c = F.col(col)
    return df.where((c > hi) | (c < lo))


def sales_inconsistent(sales: str, quantity: str, price: str) -> Column:
    """Sales differ from quantity x price, or any of the three is null or non-positive."""
    s, q, p = F.col(sales), F.col(quantity), F.col(price)
    return (
        s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0) | (s != q * p)
    )


def check_date_range(df: DataFrame, col: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """Dates later than ``hi`` or earlier than ``lo``; nulls pass."""
    c = F.col(col)
    return df.where((c > F.lit(hi)) | (c < F.lit(lo)))


def audit_mapping(df: DataFrame, table: str, rules: Mapping[str, Column]) -> DataFrame:
    """Distinct (raw value, standardised value) pairs of each coded column, null included."""
    entries = F.array(
        *[
            F.struct(
                F.lit(col).alias("column_name"),
                F.col(col).cast("string").alias("raw_value"),
                rule.alias("standard_value"),
            )
            for col, rule in rules.items()
        ]
    )
    return df.select(F.inline(entries)).select(F.lit(table).alias("table_name"), "*").distinct()


def result_count(name: str, df: DataFrame) -> DataFrame:
    """One row (check_name, result_rows) for a check's result."""
    return df.agg(F.count(F.lit(1)).alias("result_rows")).select(F.lit(name).alias("check_name"), "result_rows")
