"""Silver: per-customer metrics per event-time window.

One function serves batch replays and streams.  Given a ``lateness`` it adds the event-time
watermark, and a stream in append mode then emits each window once, when
``window_end <= max(event_time) - lateness``, and drops later rows for that window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.schemas import SILVER_FIELDS

CUSTOMER_KEYS = ("customer_id", "customer_name", "country", "segment")


def customer_windows(bronze: DataFrame, size: str = "1 minute", slide: str | None = None,
                     lateness: str | None = None, loyal_at: int = 2) -> DataFrame:
    """Roll Bronze rows into Silver rows.

    Rows without an event time are left out.  Windows are ``[window_start, window_end)``,
    aligned to the Unix epoch (UTC); with ``slide`` shorter than ``size`` a row counts in
    every window that contains it.  Groups are the window and the four customer attributes
    compared exactly, null being a value.  ``purchases`` counts rows (repeats included),
    ``avg_basket`` is the mean of non-null amounts and ``is_loyal`` is
    ``purchases >= loyal_at``.
    """
    rows = bronze.select("event_time", *CUSTOMER_KEYS, "quantity", "amount") \
        .where(F.col("event_time").isNotNull())
    if lateness:
        rows = rows.withWatermark("event_time", lateness)
    window = F.window("event_time", size, slide or size)
    agg = rows.groupBy(window.alias("window"), *CUSTOMER_KEYS).agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("amount").alias("total_spend"),
        F.count(F.lit(1)).alias("purchases"),
        F.avg("amount").alias("avg_basket"),
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *CUSTOMER_KEYS,
        "total_quantity", "total_spend", "purchases", "avg_basket",
        (F.col("purchases") >= loyal_at).alias("is_loyal"),
    ).select(*SILVER_FIELDS)
