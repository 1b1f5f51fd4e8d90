"""Shared pieces of the job plans: the catalog, fixed reporting instants, Silver builders."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators.events import to_bronze
from saleslake.operators.windows import customer_windows
from saleslake.sources.catalog import Catalog

UTC = timezone.utc

# Replays of the stored June 2025 history use fixed clocks instead of the wall clock, so a
# rerun gives the same figures: the ingestion stamp given to re-decoded messages, and the
# dashboard's reporting instant.
REPLAY_INGESTED_AT = datetime(2025, 7, 5, tzinfo=UTC)
DASHBOARD_AS_OF = datetime(2025, 6, 29, tzinfo=UTC)
# The past moment used to reproduce an earlier Bronze snapshot and its dashboard.
SNAPSHOT_AT = datetime(2025, 6, 15, 12, tzinfo=UTC)
# The days a Silver repair replays.
REPAIR_DAYS = ("2025-06-10", "2025-06-11", "2025-06-12")


def catalog(spark: SparkSession, tables: str) -> Catalog:
    return Catalog(spark, tables)


def batch_silver(spark: SparkSession, tables: str, size: str = "1 minute",
                 since: datetime | None = None) -> DataFrame:
    """Silver computed in batch over all of Bronze: every window, none held back.

    With ``since``, only windows that start then or later are complete; a sale before it is in
    none of them, so the scan of Bronze skips it.
    """
    bronze = catalog(spark, tables).read("bronze_sales")
    if since is not None:
        bronze = bronze.where(F.col("event_time") >= F.lit(since).cast("timestamp"))
    return customer_windows(bronze, size=size)


def replayed_bronze(spark: SparkSession, tables: str,
                    ingested_at: datetime = REPLAY_INGESTED_AT) -> DataFrame:
    """Bronze rows re-derived in batch from every captured message."""
    return to_bronze(catalog(spark, tables).read("sale_messages"), ingested_at)
