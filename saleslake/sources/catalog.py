"""A folder of named input tables, one Parquet file or folder per table name.

Each table is read with its declared schema (column pruning and filter pushdown still reach
the Parquet scan), and can also be opened as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.schemas import TABLES
from saleslake.session import use_utc
from saleslake.sources.tables import Table


class Catalog:
    """The input tables under ``root``: ``<root>/<name><suffix>``.

    The default suffix matches single-file tables such as ``order_lines.parquet``; pass
    ``suffix=""`` for a lake that keeps one folder per table.  Opening a catalog pins the
    session time zone to UTC, the zone every time in the tables is in.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 suffix: str | None = None):
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.suffix = f".{fmt}" if suffix is None else suffix

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def table(self, name: str) -> Table:
        return Table(self.path(name), TABLES[name], self.fmt)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read(self.spark)

    def stream(self, name: str, **options: str) -> DataFrame:
        return self.table(name).stream(self.spark, **options)
