"""Incremental maintenance of silver tables without a full reload.

Stored tables are Parquet folders partitioned by a hash bucket of their key. A new
batch rewrites only the buckets it touches: the touched buckets' stored rows are read
(partition-pruned), combined with the batch, recomputed, cut from their lineage with a
reliable checkpoint (the job reads and then overwrites the same folder) and written
back with dynamic partition overwrite. The cost of a batch is proportional to the
buckets it touches, not to the whole table.

- Customers: upsert by customer id, keeping the newest version per id under the same
  ordering the full silver load uses, so any split into batches (or a batch merged
  twice) ends with exactly the full load's rows.
- Product versions: append new versions and rebuild end dates within each touched
  history, so the previously open version is closed by its successor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans import warehouse as wh
from martkit.session import ensure_checkpoint_dir

KEY_BUCKETS = 64
BUCKET = "key_bucket"


def key_bucket(key: str, buckets: int = KEY_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _write(df: DataFrame, path: str, dynamic: bool) -> None:
    writer = df.write.mode("overwrite").partitionBy(BUCKET)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def _touched_rows(spark: SparkSession, path: str, incoming: DataFrame) -> DataFrame:
    """Stored rows of the buckets that ``incoming`` touches.

    The touched bucket numbers (at most ``KEY_BUCKETS`` values) are fetched first and
    used as a literal partition filter, so only those bucket folders are listed and read.
    """
    touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
    return spark.read.parquet(path).where(F.col(BUCKET).isin(touched))


def _frozen(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ---- customers ------------------------------------------------------------------------

CUSTOMER_COLUMNS = (
    "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date",
)


def _customer_batch(raw_batch: DataFrame) -> DataFrame:
    return wh.latest_customers(wh.cleanse_customer_rows(raw_batch)).withColumn(BUCKET, key_bucket("cst_id"))


def load_customers(raw_batch: DataFrame, path: str) -> None:
    """Initial load of the stored customer table (replaces ``path``)."""
    _write(_customer_batch(raw_batch), path, dynamic=False)


def upsert_customers(raw_batch: DataFrame, path: str) -> None:
    """Merge a later batch by customer id; ids not present are inserted, newer versions win."""
    spark = raw_batch.sparkSession
    incoming = _customer_batch(raw_batch)
    existing = _touched_rows(spark, path, incoming)
    merged = wh.latest_customers(existing.unionByName(incoming).drop(BUCKET)).withColumn(BUCKET, key_bucket("cst_id"))
    _write(_frozen(merged), path, dynamic=True)


def stored_customers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CUSTOMER_COLUMNS)


# ---- product versions ---------------------------------------------------------------


def _product_batch(raw_batch: DataFrame) -> DataFrame:
    return wh.product_rows(raw_batch).withColumn(BUCKET, key_bucket("source_key"))


def load_products(raw_batch: DataFrame, path: str) -> None:
    """Initial load of the stored product history (replaces ``path``)."""
    _write(wh.with_validity(_product_batch(raw_batch)), path, dynamic=False)


def append_product_versions(raw_batch: DataFrame, path: str) -> None:
    """Add new versions; end dates are rebuilt over each touched history, closing superseded versions."""
    spark = raw_batch.sparkSession
    incoming = _product_batch(raw_batch)
    existing = _touched_rows(spark, path, incoming).drop("prd_end_dt")
    merged = wh.with_validity(existing.unionByName(incoming.select(*existing.columns)))
    _write(_frozen(merged), path, dynamic=True)


def stored_products(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*wh.PRODUCT_COLUMNS)
