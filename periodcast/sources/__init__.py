"""Readers and writers: declared-schema table scans, CSV in and out, and scratch space."""

from periodcast.sources.csv import read_feed_csv, write_csv
from periodcast.sources.scratch import scratch_path
from periodcast.sources.tables import read_table, table_path

__all__ = ["read_feed_csv", "read_table", "scratch_path", "table_path", "write_csv"]
