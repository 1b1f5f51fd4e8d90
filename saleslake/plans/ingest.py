"""Batch jobs on the way into Bronze: assembly, publishing, decoding and topic audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from saleslake.operators import deliveries, events, quality
from saleslake.plans.common import REPLAY_INGESTED_AT, catalog
from saleslake.schemas import QUARANTINE, STORE_LINE
from saleslake.session import new_run_dir, use_utc
from saleslake.sources.messages import publish
from saleslake.sources.tables import Table, bronze_table


def _assembled(spark: SparkSession, tables: str) -> DataFrame:
    cat = catalog(spark, tables)
    return events.assemble(cat.read("order_lines"), cat.read("customer_profiles"),
                           cat.read("product_catalog"))


def sales_assemble(spark: SparkSession, tables: str) -> DataFrame:
    """Flat sale records from till order lines and the customer and product tables."""
    return _assembled(spark, tables)


def sales_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Publish assembled sales as JSON messages to a folder of text files; return them."""
    use_utc(spark)
    out = f"{new_run_dir(spark, 'publish')}/messages"
    publish(events.encode(_assembled(spark, tables)), out)
    return spark.read.text(out)


def order_lines_orphans(spark: SparkSession, tables: str) -> DataFrame:
    """Order lines assembly leaves out, with whether the customer, product or both are unknown."""
    cat = catalog(spark, tables)
    return events.orphan_lines(cat.read("order_lines"), cat.read("customer_profiles"),
                               cat.read("product_catalog"))


def bronze_decode(spark: SparkSession, tables: str) -> DataFrame:
    """The eleven typed sale fields of every captured message."""
    return events.decode(catalog(spark, tables).read("sale_messages"))


def bronze_enrich(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze rows in batch from every captured message, with a fixed ingestion stamp."""
    return events.to_bronze(catalog(spark, tables).read("sale_messages"), REPLAY_INGESTED_AT)


def message_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Write the messages that can never reach Silver to their own table; return it.

    Bronze takes every message all the same.
    """
    run_dir = new_run_dir(spark, "quarantine")
    messages = catalog(spark, tables).read("sale_messages")
    bronze_table(f"{run_dir}/bronze").append(events.to_bronze(messages, REPLAY_INGESTED_AT))
    table = Table(f"{run_dir}/quarantine", QUARANTINE)
    table.append(events.quarantine(messages))
    return table.read(spark)


def store_daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Load the stores' daily files, the latest of each store and day counting; report per store and day."""
    lines = catalog(spark, tables).read("store_lines")
    loaded = Table(f"{new_run_dir(spark, 'store-sales')}/store_sales",
                   StructType([*STORE_LINE.fields, StructField("day", DateType())]), partition_by=("day",))
    deliveries.load(lines, loaded)
    return deliveries.delivery_report(lines)


def duplicate_message_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Payloads delivered more than once."""
    return quality.duplicate_payloads(catalog(spark, tables).read("sale_messages"))


def topic_offset_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Missing offset ranges per topic partition."""
    return quality.offset_gaps(catalog(spark, tables).read("sale_messages"))


def message_lateness_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Message arrival delay after the sale time, in six buckets."""
    return quality.lateness_histogram(catalog(spark, tables).read("sale_messages"))
