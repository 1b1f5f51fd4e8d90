"""Daily sales files of the stores, where a file delivered again replaces the earlier one.

A file is all lines of one store, one UTC day of ``sold_at`` and one ``delivered_at``.  The
table of loaded lines is append-only: a load adds the newest file of each store and day it
brings, and ``newest_files`` lets the latest one count when the table is read.  So a load that
is repeated or interrupted never harms the lines already there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.sources.tables import Table

FILE_OF = ("store_id", "day")


def with_day(lines: DataFrame) -> DataFrame:
    return lines.withColumn("day", F.to_date("sold_at"))


def newest_files(lines: DataFrame) -> DataFrame:
    """The lines of the latest file per store and day; lines only earlier files held are gone."""
    newest = lines.groupBy(*FILE_OF).agg(F.max("delivered_at").alias("delivered_at"))
    return lines.join(newest, [*FILE_OF, "delivered_at"], "left_semi")


def load(lines: DataFrame, table: Table) -> None:
    """Add delivered lines to the table (partitioned by day), superseded files left out."""
    table.append(newest_files(with_day(lines)).select(*table.schema.fieldNames()))


def delivery_report(lines: DataFrame) -> DataFrame:
    """Per store and day: files received, and lines, units and revenue of the one that counts.

    Lines are summed per file first, so only one row per file reaches the comparison of files.
    Revenue skips lines with a null factor; a sum of only nulls is null.
    """
    files = with_day(lines).groupBy(*FILE_OF, "delivered_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("unit_price") * F.col("quantity")).alias("revenue"))
    newest = F.max_by(F.struct("lines", "units", "revenue"), "delivered_at")
    return (files.groupBy(*FILE_OF)
            .agg(F.count(F.lit(1)).alias("deliveries"), newest.alias("newest"), F.sum("lines").alias("received"))
            .select(*FILE_OF, "deliveries", "newest.*",
                    (F.col("received") - F.col("newest.lines")).alias("replaced_lines")))
