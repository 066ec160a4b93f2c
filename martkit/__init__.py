"""martkit: warehouse building and sales analytics as composable Spark DataFrame jobs.

Subpackages:

- ``sources``: typed readers for CSV, UTF-16 TSV, JSON and Parquet inputs, CSV and
  extract writers, and catalog helpers that create, reload and replace stored tables.
- ``functions``: column expressions for cleansing (code decoding, date parsing,
  amount repair, key and text scrubbing).
- ``operators``: generic DataFrame operators (deduplication, validity ranges,
  gap-free surrogate keys, shares, top-k, cross-filtering, quality checks, profiling).
- ``plans``: the jobs built from those operators: bronze/silver/gold warehouse,
  order analytics, dashboard pages, match documents, card and survey reports.
- ``streaming``: Structured Streaming ingestion and daily totals for order lines.
"""

__version__ = "0.1.0"
