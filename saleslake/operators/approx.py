"""Cheap estimates over the whole history: distinct customers, quantiles, hot keys.

The sketches are Spark's own mergeable aggregates (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``), so each is computed partially per
task and merged after a small shuffle; memory per group stays bounded however many rows a
group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1 / accuracy of the group's rows.
QUANTILE_ACCURACY = 10_000


def _timed(bronze: DataFrame) -> DataFrame:
    return bronze.where(F.col("event_time").isNotNull())


def distinct_customers_daily(bronze: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per UTC day of the event."""
    rows = _timed(bronze).where(F.col("customer_id").isNotNull())
    return (rows.groupBy(F.to_date("event_time").alias("day"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers")))


def basket_quantiles(bronze: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of sale amount per customer segment."""
    rows = _timed(bronze).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (rows.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("sales"), q.alias("_q"))
            .select("segment", "sales", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def ingest_delay_quantiles(bronze: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 99th percentile of arrival delay (seconds) per UTC event day."""
    delay = (F.unix_micros("ingested_at") - F.unix_micros("event_time")) / F.lit(1e6)
    rows = _timed(bronze).select(F.to_date("event_time").alias("day"), delay.alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.99], accuracy)
    return (rows.groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("day", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")))


def heavy_customers(bronze: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customer ids (null a value) holding at least ``min_share`` of all rows: the hot keys.

    Counts are exact: a per-key count is combined map-side before its shuffle, so it costs
    about as much as a sketch, and the result set has at most ``1 / min_share`` rows.
    """
    total = bronze.select(F.count(F.lit(1))).scalar()
    counts = bronze.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    return (counts.where(F.col("rows") >= F.lit(min_share) * total)
            .select("customer_id", "rows", (F.col("rows") / total).alias("share")))
