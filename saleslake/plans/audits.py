"""Bronze audits and whole-history estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.operators import approx, quality
from saleslake.plans.common import catalog


def _bronze(spark: SparkSession, tables: str) -> DataFrame:
    return catalog(spark, tables).read("bronze_sales")


def bronze_day_partition_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per day key, with and without a usable event time, and on another UTC day."""
    return quality.day_partition_counts(_bronze(spark, tables))


def bronze_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Failing-row counts of the seven Bronze data-quality checks."""
    return quality.quality_report(_bronze(spark, tables))


def bronze_redelivery_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Redelivered Bronze copies per day and the revenue they add to Silver."""
    return quality.redeliveries(_bronze(spark, tables))


def customer_attribute_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Customers whose name, country or segment vary between Bronze rows."""
    return quality.attribute_conflicts(_bronze(spark, tables))


def bronze_profile_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Mismatches between Bronze customer attributes and current profiles."""
    cat = catalog(spark, tables)
    return quality.profile_drift(cat.read("bronze_sales"), cat.read("customer_profiles"))


def approx_distinct_customers_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct buying customers per UTC day."""
    return approx.distinct_customers_daily(_bronze(spark, tables))


def approx_basket_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of sale amount per segment."""
    return approx.basket_quantiles(_bronze(spark, tables))


def approx_ingest_delay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 99th percentile of arrival delay per UTC day."""
    return approx.ingest_delay_quantiles(_bronze(spark, tables))


def approx_heavy_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Customer ids holding at least one percent of all Bronze rows."""
    return approx.heavy_customers(_bronze(spark, tables))
