"""Catalog helpers: layered namespaces and stored tables with full-refresh semantics.

Every stored table is created at an explicit location under the output root, so a
table re-registered by a new session picks up (and then replaces) the files of the
previous run instead of failing on an existing folder. Every load writes a new folder and then
points the table at it, so readers and failed loads keep the previous content. Folders
of earlier versions are left for a retention job to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martkit.session import output_path
from martkit.sources.schemas import struct_of


def table_location(spark: SparkSession, namespace: str, table: str) -> str:
    return output_path(spark, "warehouse", namespace, table)


def create_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def ensure_table(spark: SparkSession, namespace: str, table: str, ddl: str) -> str:
    """Create ``namespace.table`` with a declared schema if missing; return its quoted name."""
    create_namespace(spark, namespace)
    name = f"`{namespace}`.`{table}`"
    if not table_exists(spark, f"{namespace}.{table}"):
        location = f"{table_location(spark, namespace, table)}/{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{location}'")
    return name


def reload_counted(df: DataFrame, namespace: str, table: str, ddl: str) -> tuple[str, int]:
    """Replace all rows of a table, keeping its declared schema; return (name, rows written).

    The rows go to a new folder, and the table is pointed at it only after the write has
    succeeded. A failed load keeps the old rows, and queries that already read the table go
    on with its earlier files, which stay where they are. Columns are matched by name and
    cast to the declared types. The row count is observed during the write itself.
    """
    location, rows = write_version(df, namespace, table, ddl)
    ensure_table(df.sparkSession, namespace, table, ddl)
    return _set_location(df.sparkSession, namespace, table, location), rows


def _set_location(spark: SparkSession, namespace: str, table: str, location: str) -> str:
    name = f"`{namespace}`.`{table}`"
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return name


def table_folder(spark: SparkSession, namespace: str, table: str) -> str:
    """The folder that a stored table reads now."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED `{namespace}`.`{table}`").where("col_name = 'Location'").first().data_type


def switch_tables(spark: SparkSession, namespace: str, versions: Mapping[str, tuple[str, str]]) -> None:
    """Point several tables at versions written before: ``{table: (declared schema, folder)}``.

    If one of them can't be switched, all are pointed back at their earlier folders.
    """
    earlier = {}
    for table, (ddl, _) in versions.items():
        ensure_table(spark, namespace, table, ddl)
        earlier[table] = table_folder(spark, namespace, table)
    try:
        for table, (_, location) in versions.items():
            _set_location(spark, namespace, table, location)
    except Exception:
        for table, location in earlier.items():
            _set_location(spark, namespace, table, location)
        raise


def write_version(df: DataFrame, namespace: str, table: str, ddl: str) -> tuple[str, int]:
    """Write ``df`` as the next version of a table; return (folder, rows written)."""
    location = f"{table_location(df.sparkSession, namespace, table)}/{uuid.uuid4().hex}"
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    typed = df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in struct_of(ddl).fields])
    typed.observe(obs, F.count(F.lit(1)).alias("rows")).write.option("compression", "zstd").parquet(location)
    return location, int(obs.get.get("rows", 0))


def truncate_reload(df: DataFrame, namespace: str, table: str, ddl: str) -> str:
    """Replace all rows of a table while keeping its declared schema; return its name."""
    return reload_counted(df, namespace, table, ddl)[0]


def replace_counted(df: DataFrame, namespace: str, table: str, ddl: str) -> tuple[str, int]:
    """Load ``df`` into a table with a new schema, as ``reload_counted`` does; return (name, rows).

    An existing table of another schema is dropped once the new rows are written.
    """
    spark = df.sparkSession
    name = f"{namespace}.{table}"
    shape = lambda fields: [(f.name, f.dataType) for f in fields]
    if table_exists(spark, name) and shape(spark.table(name).schema) == shape(struct_of(ddl)):
        return reload_counted(df, namespace, table, ddl)
    location, rows = write_version(df, namespace, table, ddl)
    create_namespace(spark, namespace)
    spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{table}`")
    spark.sql(f"CREATE TABLE `{namespace}`.`{table}` ({ddl}) USING parquet LOCATION '{location}'")
    return f"`{namespace}`.`{table}`", rows


def replace_table(df: DataFrame, namespace: str, table: str, ddl: str) -> str:
    """Drop a table if present, recreate it with a new schema, and load ``df`` into it."""
    return replace_counted(df, namespace, table, ddl)[0]


def store_result_counted(df: DataFrame, namespace: str, table: str) -> tuple[str, int]:
    """Store a result under its own table name, replacing an earlier version and schema; return (name, rows)."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return replace_counted(df, namespace, table, ddl)


def store_result(df: DataFrame, namespace: str, table: str) -> str:
    """Store a result under its own table name, replacing an earlier version and schema."""
    return store_result_counted(df, namespace, table)[0]


def publish_view(spark: SparkSession, table: str, namespace: str, view: str) -> str:
    """A lasting view of all columns of a stored table; return its name.

    The view names the table, not its files, so it shows each later version of the table.
    """
    create_namespace(spark, namespace)
    columns = ", ".join(f"`{c}`" for c in spark.table(table).columns)
    name = f"`{namespace}`.`{view}`"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {table}")
    return name


def row_count(spark: SparkSession, name: str) -> int:
    """Row count of a stored table (answered from Parquet footers)."""
    return spark.table(name).count()
