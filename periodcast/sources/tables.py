"""Scans of the feed tables with their declared schemas.

Reading with a declared schema skips inference and lets Catalyst prune columns and
push filters into the Parquet scan. The location of a table is ``<folder>/<name>.parquet``
unless a full path is passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from periodcast.sources.csv import empty_text_as_null, read_feed_csv
from periodcast.spec import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    ``fmt`` is ``parquet`` (the default) or ``csv``; a CSV table is a folder of files with a
    header row named ``<name>.csv`` or ``<name>.parquet``'s sibling path given as ``folder``.
    """
    schema = TABLE_SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(folder, name))
    if fmt == "csv":
        return read_feed_csv(spark, f"{folder.rstrip('/')}/{name}.csv", schema)
    raise ValueError(f"unsupported format {fmt!r}")


def read_path(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a table stored at ``path`` with the declared schema of table ``name``.

    From CSV, empty text is null, and columns beyond the schema follow as text."""
    schema = TABLE_SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return empty_text_as_null(read_feed_csv(spark, path, schema))
    raise ValueError(f"unsupported format {fmt!r}")
