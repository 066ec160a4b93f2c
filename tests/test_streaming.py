import os
import tempfile
import time

from pyspark.sql import functions as F

from martkit.plans import warehouse as wh
from martkit.sources.schemas import BRONZE_SCHEMAS
from martkit.streaming import sales_stream as ss
from tests.oracle import sorted_rows

def _arrivals(spark, folder):
    """Three arrival files: two in date order, then one of late rows with old dates (made up for the test)."""
    rows = [
        ("SO1", "P1", 1, 20240101, 20240105, 20240201, 10, 1, 10),
        ("SO1", "P2", 1, 20240101, 20240105, 20240201, None, 2, 5),
        ("SO2", "P1", 2, 20240102, 20240103, 20240201, 7, 1, 7),
        ("SO3", "P1", 3, 0, 20240103, 20240201, 7, 1, 7),
        ("SO4", "P3", None, 20190301, 20190305, 20190401, 30, 3, None),
        ("SO4", "P3", None, 20190301, 20190305, 20190401, 30, 3, None),
    ]
    df = spark.createDataFrame(rows, BRONZE_SCHEMAS["crm_sales_details"])
    chunks = [rows[0:2], rows[2:4], rows[4:6]]
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"batch-{i}")
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.replace(os.path.join(path, name), os.path.join(folder, f"part-{i}.parquet"))
                os.utime(os.path.join(folder, f"part-{i}.parquet"), (time.time() + i, time.time() + i))
    return df


def _stop_after_first_batch(query):
    deadline = time.time() + 120
    while time.time() < deadline and not query.recentProgress:
        time.sleep(0.2)
    query.stop()


def test_ingest_restarts_without_loss_or_repeats(spark):
    run = tempfile.mkdtemp(prefix="stream-lib-")
    source = os.path.join(run, "in")
    os.makedirs(source)
    raw = _arrivals(spark, source)
    target, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")
    _stop_after_first_batch(ss.start_ingest(spark, source, target, ckpt, available_now=False))
    got = sorted_rows(ss.ingest_sales(spark, source, target, ckpt))
    assert got == sorted_rows(wh.sales_rows(raw))
    assert sorted_rows(ss.ingest_sales(spark, source, target, ckpt)) == got


def test_daily_totals_count_late_rows(spark):
    run = tempfile.mkdtemp(prefix="stream-lib-")
    source = os.path.join(run, "in")
    os.makedirs(source)
    _arrivals(spark, source)
    state, ckpt = os.path.join(run, "state"), os.path.join(run, "ckpt")
    _stop_after_first_batch(ss.start_daily_totals(spark, source, state, ckpt, available_now=False))
    totals = {r.order_date.isoformat(): (r.lines, r.orders, r.sales)
              for r in ss.maintain_daily_totals(spark, source, state, ckpt).collect()}
    assert totals == {"2024-01-01": (2, 1, 20), "2024-01-02": (1, 1, 7), "2019-03-01": (2, 1, 60)}
    assert ss.daily_totals(spark, state).where(F.col("order_date").isNull()).count() == 0


def test_stored_totals_are_merged_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(ss, "PARTIALS_PER_TASK", 50)
    state = os.path.join(tempfile.mkdtemp(prefix="state-"), "partials")
    rows = [(f"SO{i}", 1, 10, batch) for batch in (0, 1) for i in range(500)]
    partials = spark.createDataFrame(rows, "sls_ord_num string, lines bigint, sales bigint, batch_id bigint")
    partials.withColumn("sls_order_dt", F.to_date(F.lit("2024-01-01"))).write.partitionBy("batch_id").parquet(state)
    merged = ss.order_totals(spark, state)
    assert {(r.lines, r.sales) for r in merged.collect()} == {(2, 20)}
    sizes = [r["count"] for r in merged.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 500 and max(sizes) <= 50
    assert [tuple(r)[1:] for r in ss.daily_totals(spark, state).collect()] == [(1000, 500, 10000)]
