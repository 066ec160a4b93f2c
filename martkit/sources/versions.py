"""Folders of files that a rerun replaces, with a log that names the current version.

Each write goes to a new folder beside the earlier ones and takes effect when one line is
appended to the log. A failed write changes nothing, and queries that already read an earlier
version finish on its files. Folders of earlier versions are left for a retention job to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version bigint, folder string, rows bigint"


def version_log(spark: SparkSession, path: str) -> DataFrame:
    """version, folder and rows of all versions written under ``path``; empty if there are none."""
    try:
        return spark.read.schema(LOG_SCHEMA).json(f"{path}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def current_folder(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest version under ``path``."""
    newest = version_log(spark, path).orderBy(F.desc("version"), F.desc("folder")).first()
    return f"{path}/{newest.folder}" if newest else None


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], int]) -> tuple[str, int]:
    """Make what ``write`` puts into the folder it is given the current version under ``path``.

    ``write`` returns the rows written. Returns (the version's folder, rows).
    """
    folder = f"data-{uuid.uuid4().hex}"
    rows = write(f"{path}/{folder}")
    last = version_log(spark, path).agg(F.max("version")).first()[0] or 0
    spark.createDataFrame([(last + 1, folder, rows)], LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{path}/versions")
    return f"{path}/{folder}", rows
