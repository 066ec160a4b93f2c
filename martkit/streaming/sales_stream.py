"""Order lines as a stream: cleansed ingestion and daily totals that absorb late rows.

Both jobs read a folder of raw order-line Parquet files as a file stream, one or more
files per micro-batch, and keep their progress in a checkpoint folder, so a stopped job
restarts where it left off.

- ``ingest_sales``: cleanses each row exactly as the silver load does and appends it to
  a Parquet table through the file sink, whose commit log makes the output exactly-once
  across failures and restarts.
- ``maintain_daily_totals``: each micro-batch is pre-aggregated to one row per
  (order date, order number) and written to the batch's own partition of a state
  table; a replayed batch overwrites its partition instead of adding to it. Daily
  totals are read from that state, so late rows are counted under their own date
  whenever they arrive, and no row is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martkit.plans import warehouse as wh
from martkit.sources.schemas import BRONZE_SCHEMAS, struct_of

RAW_SALES_DDL = BRONZE_SCHEMAS["crm_sales_details"]
SALES_COLUMNS = (
    "sls_ord_num",
    "sls_prd_key",
    "sls_cust_id",
    "sls_order_dt",
    "sls_ship_dt",
    "sls_due_dt",
    "sls_sales",
    "sls_quantity",
    "sls_price",
)
#: Partial totals that one task merges, so that its memory stays the same as the state grows.
PARTIALS_PER_TASK = 500_000


def sales_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Raw order-line files arriving in ``source``, as a typed stream."""
    return (
        spark.readStream.schema(struct_of(RAW_SALES_DDL))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def start_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the cleansing stream into the Parquet table at ``target``."""
    cleansed = wh.sales_rows(sales_stream(spark, source, files_per_batch)).withColumn(
        "dwh_create_date", F.localtimestamp()
    )
    writer = cleansed.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start(target)


def ingest_sales(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Process every file available now, then return the ingested table."""
    start_ingest(spark, source, target, checkpoint, files_per_batch).awaitTermination()
    return spark.read.parquet(target).select(*SALES_COLUMNS)


def _partial_totals(state: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial = (
            batch.where(F.col("sls_order_dt").isNotNull())
            .groupBy("sls_order_dt", "sls_ord_num")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").alias("sales"))
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        (
            partial.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(state)
        )

    return write_batch


def start_daily_totals(
    spark: SparkSession,
    source: str,
    state: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps per-batch partial totals in ``state``."""
    cleansed = wh.sales_rows(sales_stream(spark, source, files_per_batch))
    writer = cleansed.writeStream.foreachBatch(_partial_totals(state)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def order_totals(spark: SparkSession, state: str) -> DataFrame:
    """Lines and repaired sales per order date and order number, over all stored partial totals."""
    partials = spark.read.parquet(state)
    parts = partials.count() // PARTIALS_PER_TASK + 1
    return (
        partials.repartition(parts, "sls_order_dt", "sls_ord_num")
        .groupBy("sls_order_dt", "sls_ord_num")
        .agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
    )


def daily_totals(spark: SparkSession, state: str) -> DataFrame:
    """Lines, distinct orders and repaired sales per order date, from the stored partial totals."""
    return order_totals(spark, state).groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count("sls_ord_num").alias("orders"),
        F.sum("sales").cast("bigint").alias("sales"),
    )


def maintain_daily_totals(
    spark: SparkSession, source: str, state: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Process every file available now, then return the daily totals."""
    start_daily_totals(spark, source, state, checkpoint, files_per_batch).awaitTermination()
    return daily_totals(spark, state)
