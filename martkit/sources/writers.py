"""Writers for CSV outputs and columnar extracts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, compression: str = "none") -> int:
    """Write ``df`` as CSV with a header to the new folder ``path``; return the rows written.

    Empty strings are written as empty fields (like nulls), values are not trimmed,
    and fields holding the separator or quotes are quoted with doubled quotes. The
    output is a folder of part files, one per task. With a ``compression`` such as ``gzip`` they
    take a fraction of the disk; Spark's readers unpack them by their names.
    """
    obs = Observation(f"csv_rows_{uuid.uuid4().hex}")
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write
        .option("header", True)
        .option("compression", compression)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return int(obs.get.get("rows", 0))


def write_partitioned_extract(df: DataFrame, path: str, partition_col: str) -> int:
    """Write a Parquet extract partitioned by ``partition_col`` to the new folder ``path``.

    The rows pass through a ``rebalance`` on the partition column: adaptive execution
    then merges small output partitions and splits a skewed one (a year holding most
    rows) across several tasks, so the extract has few files per value without
    funnelling a hot value through one task. Null values land in Spark's default
    partition. Returns the rows written.
    """
    obs = Observation(f"extract_rows_{uuid.uuid4().hex}")
    (
        df.hint("rebalance", partition_col)
        .observe(obs, F.count(F.lit(1)).alias("rows"))
        .write
        .partitionBy(partition_col)
        .parquet(path)
    )
    return int(obs.get.get("rows", 0))
