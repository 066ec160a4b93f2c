"""Defaults, positions, previews and long formats of DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls of the given columns by their defaults; other values (negatives too) stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def sort_by_measure(df: DataFrame, group: str, measure: str, dim: str, decimals: int = 2) -> DataFrame:
    """Add ``position``: 1, 2, ... within each ``group``, the greatest measure first.

    Measures are compared after rounding; nulls come last, and ties follow each other by ``dim``.
    Meant for aggregated rows: one task orders the members of a group.
    """
    order = [F.round(measure, decimals).desc_nulls_last(), F.col(dim).asc_nulls_first()]
    return df.withColumn("position", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("bigint"))


def preview_rows(df: DataFrame, order: Sequence[Column], n: int = 5) -> DataFrame:
    """First ``n`` rows under an explicit order (a bounded top-n, no full sort)."""
    return df.orderBy(*order).limit(n)


def long_format(df: DataFrame, label: str, columns: Mapping[str, Column], value_name: str = "value") -> DataFrame:
    """Turn several columns of each row into (label, value) rows in a single pass.

    ``columns`` maps each output label to the expression holding its value; all
    values are cast to text. Used to profile or count many columns with one scan.
    """
    entries = F.array(
        *[F.struct(F.lit(name).alias(label), expr.cast("string").alias(value_name)) for name, expr in columns.items()]
    )
    return df.select(F.inline(entries))


def distinct_values(df: DataFrame, cols: Sequence[str], label: str = "column_name") -> DataFrame:
    """Distinct raw values of each column, null included, as (label, value) rows."""
    return long_format(df, label, {c: F.col(f"`{c}`") for c in cols}).distinct()
