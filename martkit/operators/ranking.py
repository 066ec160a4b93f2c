"""Top-k and bottom-k over grouped measures.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps its own
k best rows and only those reach the final merge, so no full sort is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(agg: DataFrame, measure: str, label: str, k: int = 5) -> DataFrame:
    """Highest ``measure`` first (nulls lowest), ties by ``label`` ascending, nulls first."""
    return agg.orderBy(F.col(measure).desc_nulls_last(), F.col(label).asc_nulls_first()).limit(k)


def bottom_k(agg: DataFrame, measure: str, label: str, k: int = 5) -> DataFrame:
    """Lowest ``measure`` first (nulls lowest of all), ties by ``label`` ascending, nulls first."""
    return agg.orderBy(F.col(measure).asc_nulls_first(), F.col(label).asc_nulls_first()).limit(k)


def ranked(agg: DataFrame, measure: str, label: str, k: int, highest: bool) -> DataFrame:
    return top_k(agg, measure, label, k) if highest else bottom_k(agg, measure, label, k)

