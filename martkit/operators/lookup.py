"""Lookup joins: symmetric pair dictionaries, keyed lookups, joins with many missing keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def symmetric_pair_lookup(
    df: DataFrame,
    a: str,
    b: str,
    value: str,
    order: list[Column],
    sep: str = " Vs ",
    key_name: str = "match_key",
    value_name: str = "match_id",
) -> DataFrame:
    """Map ``a + sep + b`` and ``b + sep + a`` to ``value`` of the last row under ``order``.

    Rows with a null side emit no key. The latest row per key is chosen with a
    per-task top-1 before the shuffle, so a frequently repeated pairing stays cheap.
    """
    keyed = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.explode(F.array(F.concat(F.col(a), F.lit(sep), F.col(b)), F.concat(F.col(b), F.lit(sep), F.col(a)))).alias(
            key_name
        ),
        F.col(value).alias(value_name),
        *order,
    )
    w = Window.partitionBy(key_name).orderBy(*[o.desc() for o in order])
    return (
        keyed.withColumn("__last", F.row_number().over(w))
        .where(F.col("__last") == 1)
        .select(key_name, value_name)
    )


def map_lookup(df: DataFrame, key: str, lookup: DataFrame, lookup_key: str, value: str) -> DataFrame:
    """Add ``value`` by exact, case-sensitive key; a miss gives null; rows are never multiplied.

    ``lookup`` must hold one row per key (as ``symmetric_pair_lookup`` produces).
    """
    entries = lookup.select(F.col(lookup_key).alias("__lk"), F.col(value))
    return df.join(entries, F.col(key) == F.col("__lk"), "left").drop("__lk")


NULL_KEY_SPREAD = 1 << 20


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left`` left-joined to ``right`` on ``left_key == right_key``, with null keys spread.

    In a shuffle join every null key would hash to the same partition, so a large share
    of rows without a key would land in one task. Both sides therefore join on the pair
    (key is null, key or salt): a left row with a null key carries a salt taken from a
    hash of the whole row, which spreads such rows over all partitions, and because the
    first half of its pair is true it never matches a right row. Non-null keys behave
    exactly as in a plain equi-join; null right keys match nothing, as before.
    """
    key_type = left.schema[left_key].dataType
    lk = F.col(left_key)
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in left.columns]), F.lit(NULL_KEY_SPREAD)).cast(key_type)
    left_keyed = left.withColumn(
        "__jk", F.struct(lk.isNull().alias("n"), F.when(lk.isNull(), salt).otherwise(lk).alias("v"))
    )
    right_keyed = right.withColumn(
        "__rjk", F.struct(F.lit(False).alias("n"), F.col(right_key).cast(key_type).alias("v"))
    )
    return left_keyed.join(right_keyed, F.col("__jk") == F.col("__rjk"), "left").drop("__jk", "__rjk")
