"""Locations for stored outputs and checkpoints, read from the active session.

Jobs that store tables, extracts or stream state need a shared location that every
executor can reach. The library never invents a machine-local folder: it reads
``martkit.output.dir`` if set, else the session's ``spark.sql.warehouse.dir``.
Checkpoints go to the directory named by ``spark.checkpoint.dir``; only when the
session names none does the library fall back to a folder under the output root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "martkit.output.dir"


def output_root(spark: SparkSession) -> str:
    """Root folder for tables, extracts, CSV outputs and stream state."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the output root, e.g. ``output_path(spark, "extracts", "sales")``."""
    return "/".join([output_root(spark), *[p.strip("/") for p in parts]])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint directory, setting it only when the session has none.

    Spark Connect sessions expose no SparkContext; there the server's
    ``spark.checkpoint.dir`` setting applies and is returned as is.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        return spark.conf.get("spark.checkpoint.dir", None) or ""
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or output_path(spark, "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def run_id() -> str:
    """A short unique id for one job run (used in stream and staging folder names)."""
    return uuid.uuid4().hex[:12]
