"""A dashboard kept up to date from newly written Silver rows alone.

Every report can be told from sums over Silver: per market, per minute and per buyer.  A refresh
adds the rows of new batches to the sums of the refresh before and never opens older batches, so
its cost follows the new rows and the number of customers, not the length of the history.

Sums are kept in one folder per state of Silver, named for the corrections made to it and its
newest batch.  A folder is put in place whole, so a refresh that breaks off and is repeated counts
nothing twice.  After a correction of earlier days the sums are built from all of Silver once.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators import reports
from saleslake.plans.dashboard import store_tables
from saleslake.sources.batches import BatchTable, Folders

# Keys of each table of sums, and how its measures are merged.  Measures of Silver keep their names.
SUMS = {
    "markets": (("country", "segment"), {"windows": F.sum, "loyal_windows": F.sum, "purchases": F.sum,
                                         "total_spend": F.sum, "baskets": F.sum, "basket_windows": F.sum}),
    "minutes": (("window_start",), {"purchases": F.sum, "total_spend": F.sum}),
    "buyers": (("customer_name", "country"), {"purchases": F.sum, "total_spend": F.max}),
}


def _as_sums(silver: DataFrame) -> DataFrame:
    """Silver rows, each with its own share of every measure."""
    return silver.withColumns({
        "windows": F.lit(1).cast("long"), "loyal_windows": F.col("is_loyal").cast("long"),
        "baskets": F.col("avg_basket"), "basket_windows": F.col("avg_basket").isNotNull().cast("long")})


def extend_sums(spark: SparkSession, silver: BatchTable, path: str) -> str:
    """Bring the sums below ``path`` up to Silver's newest batch; returns their folder."""
    folders = Folders(spark, path)
    revision, last = silver.revision(spark), silver.last_batch(spark)
    current = f"{path}/{revision:06d}/{last + 1:012d}"
    if folders.exists(current):
        return current
    earlier = folders.names(f"{path}/{revision:06d}")
    rows = _as_sums(silver.added(spark, int(earlier[-1]) - 1, last) if earlier else silver.read(spark, last))
    attempt = f"{path}/attempts/{uuid.uuid4().hex}"
    for name, (keys, measures) in SUMS.items():
        parts = rows.select(*keys, *measures)
        if earlier:
            parts = parts.unionByName(spark.read.schema(parts.schema).parquet(f"{path}/{revision:06d}/{earlier[-1]}/{name}"))
        merged = parts.groupBy(*keys).agg(*[merge(m).alias(m) for m, merge in measures.items()])
        merged.write.parquet(f"{attempt}/{name}")
    folders.put(attempt, current)
    return current


def reports_from_sums(spark: SparkSession, sums: str, as_of: datetime | None = None) -> dict[str, DataFrame]:
    """The five dashboard reports, equal to those over the Silver rows that the sums cover."""
    markets, minutes, buyers = (spark.read.parquet(f"{sums}/{name}") for name in SUMS)
    return {
        "top_revenue": reports.top_revenue(markets),
        "recent_trend": reports.recent_trend(minutes, as_of),
        "loyalty_rate": reports.loyalty_rates(markets.groupBy("segment").agg(
            F.sum("windows").alias("windows"), F.sum("loyal_windows").alias("loyal_windows")), "segment"),
        "one_time_buyers": reports.one_time_buyers(buyers),
        "totals": markets.agg(
            F.coalesce(F.sum("windows"), F.lit(0)).alias("windows"), F.sum("purchases").alias("sales"),
            F.round(F.sum("total_spend"), 2).alias("revenue"),
            F.round(F.try_divide(F.sum("baskets"), F.sum("basket_windows")), 2).alias("avg_basket")),
    }


def refresh_dashboard(spark: SparkSession, silver: BatchTable, root: str, as_of: datetime | None = None) -> DataFrame:
    """Refresh the reports below ``root`` from what is new in Silver; returns the market figures."""
    sums = extend_sums(spark, silver, f"{root}/sums")
    store_tables(reports_from_sums(spark, sums, as_of), f"{root}/reports")
    return spark.read.parquet(f"{sums}/markets").select(
        "country", "segment", "windows", "loyal_windows", F.col("purchases").alias("sales"),
        F.col("total_spend").alias("revenue"))
