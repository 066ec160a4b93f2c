"""Typed readers for the formats the jobs consume.

All readers return lazy DataFrames; nothing is collected. Parquet and CSV inputs are
split by Spark across tasks; multi-line JSON documents are read one file per task, so
JSON inputs scale by file count.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.schemas import struct_of


def table_path(source_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(source_dir, name))


def cast_by_position(df: DataFrame, ddl: str) -> DataFrame:
    """Rename and type columns by position against a declared schema.

    Raises if the column count differs. Under ANSI mode a value that cannot be cast
    fails the job, which is the intended behaviour for a typed load.
    """
    schema = struct_of(ddl)
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"source has {len(df.columns)} columns, declared schema has {len(schema.fields)}"
        )
    return df.select(
        *[F.col(f"`{src}`").cast(field.dataType).alias(field.name) for src, field in zip(df.columns, schema.fields)]
    )


def read_typed_csv(spark: SparkSession, path: str, ddl: str, **options: str) -> DataFrame:
    """Comma-separated text with a header, mapped by position onto a declared schema.

    An empty field is null. Quoted fields may hold separators, line breaks and doubled quotes;
    other text, spaces included, stays as it is. A field that doesn't fit its type or a row of
    another width fails the read. As records may span lines, each file is read by one task:
    deliver a large source as several files, or set ``multiLine`` to false if it has no such records.
    """
    reader = spark.read.schema(struct_of(ddl)).option("header", True).option("mode", "FAILFAST")
    reader = reader.option("multiLine", True).option("escape", '"')
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_typed_source(spark: SparkSession, path: str, ddl: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw source in ``csv`` or ``parquet`` form with its declared column types."""
    if fmt == "csv":
        return read_typed_csv(spark, path, ddl)
    if fmt == "parquet":
        return cast_by_position(spark.read.parquet(path), ddl)
    raise ValueError(f"unsupported source format {fmt!r}")


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV with header names and inferred column types (an exploratory read)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_utf16_tsv(
    spark: SparkSession,
    path: str,
    columns: tuple[tuple[str, str, str], ...],
    line_sep: str = "\n",
) -> DataFrame:
    """Tab-separated UTF-16LE text with a header, typed by position.

    ``columns`` holds (header, column name, type) triples. The line separator must be
    given explicitly: without it Spark cannot split UTF-16 input into lines.
    """
    ddl = ", ".join(f"`{name}` {dtype}" for _, name, dtype in columns)
    return (
        spark.read.schema(struct_of(ddl))
        .option("header", True)
        .option("sep", "\t")
        .option("encoding", "UTF-16LE")
        .option("lineSep", line_sep)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_json_envelopes(spark: SparkSession, path: str, ddl: str, field: str) -> DataFrame:
    """Rows of the array under ``field`` from every element of multi-line JSON arrays.

    Each top-level element becomes one row of the declared envelope schema; ``inline``
    then emits one row per record. A null or missing array contributes no rows.
    """
    docs = spark.read.schema(struct_of(ddl)).option("multiLine", True).json(path)
    return docs.select(F.inline(F.col(field)))


def read_json_elements(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The top-level elements of JSON arrays with their order: file, place and the declared columns.

    ``place`` counts the elements of a file from 0. Each file is parsed as one value, which
    suits documents whose order matters; read others with ``read_json_records``.
    """
    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in struct_of(ddl).fields)
    text = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("file"), "value")
    parsed = F.from_json("value", f"array<struct<{fields}>>", {"mode": "FAILFAST"})
    return text.select("file", F.posexplode(parsed).alias("place", "element")).select("file", "place", "element.*")


def read_json_first_envelope(spark: SparkSession, path: str, ddl: str, field: str) -> DataFrame:
    """Rows of the array under ``field`` in the first top-level element of each file only."""
    return read_json_elements(spark, path, ddl).where("place = 0").select(F.inline(field))


def read_json_records(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """One row per object of a flat multi-line JSON array, with declared types."""
    return spark.read.schema(struct_of(ddl)).option("multiLine", True).json(path)


def snake_case(header: str) -> str:
    """Normalise a header: strip a byte-order mark and spaces, lower-case, spaces to underscores."""
    cleaned = header.replace("\ufeff", "").strip()
    return re.sub(r"[^0-9a-zA-Z]+", "_", cleaned).strip("_").lower()
