"""The dashboard over batch Silver, its breakdowns, and rankings over Bronze."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators import events, reports
from saleslake.operators.windows import customer_windows
from saleslake.plans.common import DASHBOARD_AS_OF, REPLAY_INGESTED_AT, batch_silver, catalog
from saleslake.session import new_run_dir, use_utc

REPORTS = ("top_revenue", "recent_trend", "loyalty_rate", "one_time_buyers", "totals")

# The top-revenue report as Spark SQL over Silver registered as a view, for analysts who
# query the dashboard's tables in SQL; it plans exactly like ``reports.top_revenue``.
TOP_REVENUE_SPARK_SQL = """
SELECT country, segment, SUM(total_spend) AS revenue
FROM {silver}
GROUP BY country, segment
ORDER BY revenue DESC NULLS LAST, country ASC NULLS FIRST, segment ASC NULLS FIRST
LIMIT :k
"""


def refresh(silver: DataFrame, as_of: datetime | None = None) -> dict[str, DataFrame]:
    """The five dashboard reports over one Silver snapshot."""
    return {
        "top_revenue": reports.top_revenue(silver),
        "recent_trend": reports.recent_trend(silver, as_of),
        "loyalty_rate": reports.loyalty_rate(silver),
        "one_time_buyers": reports.one_time_buyers(silver),
        "totals": reports.totals(silver),
    }


def store_reports(silver: DataFrame, out: str, as_of: datetime | None = None,
                  fmt: str = "parquet") -> str:
    """Write the five reports over Silver with ``store_tables``; returns their folder."""
    return store_tables(refresh(silver, as_of), out, fmt)


def store_tables(refreshed_reports: dict[str, DataFrame], out: str, fmt: str = "parquet") -> str:
    """Write reports as tables in a new folder below ``out`` and return the folder.

    Folders are named for the moment of the refresh: the latest replaces the earlier ones for
    readers, and a refresh that breaks off leaves those whole.
    """
    refreshed = f"{out}/refreshed={datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
    for name, report in refreshed_reports.items():
        report.write.format(fmt).save(f"{refreshed}/{name}")
    return refreshed


def snapshot(silver: DataFrame) -> DataFrame:
    """Write computed Silver once as a table in the shared folder and read it back.

    All reports of a refresh then read the same rows, each only the columns it needs, and none
    recomputes Silver.  A stored Silver needs no copy: one DataFrame fixes its files.
    """
    spark = silver.sparkSession
    path = f"{new_run_dir(spark, 'silver-snapshot')}/silver"
    silver.write.parquet(path)
    return spark.read.schema(silver.schema).parquet(path)


def dashboard_refresh(spark: SparkSession, tables: str,
                      as_of: datetime = DASHBOARD_AS_OF) -> DataFrame:
    """Refresh the dashboard from one Silver snapshot; one row per report with its size."""
    use_utc(spark)
    silver = snapshot(batch_silver(spark, tables))
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
              for name, df in refresh(silver, as_of).items()]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def top_revenue_sql(silver: DataFrame, k: int = reports.TOP_MARKETS) -> DataFrame:
    """The top-revenue report through a SQL view of Silver (a parameterised query)."""
    return silver.sparkSession.sql(TOP_REVENUE_SPARK_SQL, args={"k": k}, silver=silver)


def report_top_revenue_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Ten (country, segment) pairs with the most revenue, asked in SQL over a Silver view."""
    return top_revenue_sql(batch_silver(spark, tables))


def report_top_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Ten (country, segment) pairs with the most revenue."""
    return reports.top_revenue(batch_silver(spark, tables))


def report_recent_trend(spark: SparkSession, tables: str,
                        as_of: datetime = DASHBOARD_AS_OF) -> DataFrame:
    """Revenue and sales per minute over the 24 hours up to ``as_of``."""
    return reports.recent_trend(batch_silver(spark, tables, since=as_of - reports.TREND_LOOKBACK), as_of)


def report_hourly_trend(spark: SparkSession, tables: str,
                        as_of: datetime = DASHBOARD_AS_OF) -> DataFrame:
    """Revenue and sales per hour over the 24 hours up to ``as_of``."""
    return reports.hourly_trend(batch_silver(spark, tables, since=as_of - reports.TREND_LOOKBACK), as_of)


def report_loyalty_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Loyal customer-minute rows per segment."""
    return reports.loyalty_rate(batch_silver(spark, tables), "segment")


def report_one_time_buyers(spark: SparkSession, tables: str) -> DataFrame:
    """Up to five one-purchase customers with a sale over 500."""
    return reports.one_time_buyers(batch_silver(spark, tables))


def report_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Global monitoring figures over Silver."""
    return reports.totals(batch_silver(spark, tables))


def loyalty_rate_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Loyal customer-minute rows per country."""
    return reports.loyalty_rate(batch_silver(spark, tables), "country")


def hourly_trend_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue and sales per UTC hour and country over the whole period."""
    return reports.hourly_trend_by(batch_silver(spark, tables), "country")


def top_revenue_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """The three markets with the most revenue on each UTC day."""
    return reports.top_revenue_per_day(batch_silver(spark, tables))


def customer_lifetime_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer id: purchases, spend, loyal windows, first and last active minute."""
    return reports.customer_lifetime(batch_silver(spark, tables))


def top_customers_by_spend(spark: SparkSession, tables: str) -> DataFrame:
    """The ten customers with the highest spend and their share of revenue."""
    return reports.top_customers(catalog(spark, tables).read("bronze_sales"))


def top_products_by_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty products with the most revenue."""
    return reports.top_products(catalog(spark, tables).read("bronze_sales"))


def revenue_by_category_day(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue and sales per UTC day and category."""
    return reports.revenue_by_category_day(catalog(spark, tables).read("bronze_sales"))


def products_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """Product pairs that customers buy on one day, and how much more often than chance."""
    return reports.bought_together(catalog(spark, tables).read("bronze_sales"))


def customer_value_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every customer scored from 1 to 5 by how recently, how often and for how much they buy."""
    return reports.value_scores(catalog(spark, tables).read("bronze_sales"))


def customer_retention_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per day of first purchase and days since: how many of its customers bought again."""
    return reports.retention(catalog(spark, tables).read("bronze_sales"))


def order_lines_to_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Batch replay from till data to the top-revenue report, through the message format."""
    cat = catalog(spark, tables)
    sales = events.assemble(cat.read("order_lines"), cat.read("customer_profiles"),
                            cat.read("product_catalog"))
    bronze = events.to_bronze(events.encode(sales), REPLAY_INGESTED_AT)
    return reports.top_revenue(customer_windows(bronze))
