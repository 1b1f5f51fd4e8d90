"""Dashboard reports over Silver, and sales rankings over Bronze.

Every report is a ``DataFrame -> DataFrame`` function returning its full result (never a
printed preview).  Grouping keys treat null as a value.  Top-k reports order by the measure
and then by their keys, so ties never make the result depend on the plan; the ``limit``
stays next to the ``orderBy`` so Spark runs a top-k instead of a full sort.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.sales import clock

# The dashboard's fixed choices: ten top markets, five one-time buyers above 500,
# a 24-hour trend.
TOP_MARKETS = 10
ONE_TIME_BUYERS = 5
ONE_TIME_MIN_SALE = 500.0
TREND_LOOKBACK = timedelta(hours=24)


def _since(as_of: datetime | Column | None, lookback: timedelta) -> Column:
    if isinstance(as_of, datetime):
        return F.lit(as_of - lookback).cast("timestamp")
    return clock(as_of) - F.lit(lookback)


def _recent(silver: DataFrame, since: Column) -> DataFrame:
    """Windows that start at ``since`` or later; a Silver in day folders opens only theirs."""
    if "window_day" in silver.columns:
        silver = silver.where(F.col("window_day") >= F.to_date(since))
    return silver.where(F.col("window_start") >= since)


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1 to ``k`` in column ``rank``."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def revenue_by_market(silver: DataFrame) -> DataFrame:
    """Revenue (sum of spend) per (country, segment)."""
    return silver.groupBy("country", "segment").agg(F.sum("total_spend").alias("revenue"))


def top_revenue(silver: DataFrame, k: int = TOP_MARKETS) -> DataFrame:
    """The ``k`` (country, segment) pairs with the most revenue, highest first."""
    return (revenue_by_market(silver)
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("country"),
                     F.asc_nulls_first("segment"))
            .limit(k))


def recent_trend(silver: DataFrame, as_of: datetime | Column | None = None,
                 lookback: timedelta = TREND_LOOKBACK) -> DataFrame:
    """Revenue and sales per window start, from ``as_of - lookback`` on, oldest first.

    The cut-off is inclusive and there is no upper bound.  ``as_of`` defaults to now.
    """
    return (_recent(silver, _since(as_of, lookback))
            .groupBy("window_start")
            .agg(F.sum("total_spend").alias("revenue"), F.sum("purchases").alias("sales"))
            .orderBy("window_start"))


def hourly_trend(silver: DataFrame, as_of: datetime | Column | None = None,
                 lookback: timedelta = TREND_LOOKBACK) -> DataFrame:
    """The recent trend in one-hour buckets: filter on window start first, then bucket."""
    return (_recent(silver, _since(as_of, lookback))
            .groupBy(F.date_trunc("hour", "window_start").alias("hour"))
            .agg(F.sum("total_spend").alias("revenue"), F.sum("purchases").alias("sales"))
            .orderBy("hour"))


def hourly_trend_by(silver: DataFrame, key: str = "country") -> DataFrame:
    """Revenue and sales per UTC hour and ``key`` over all of Silver; empty hours absent."""
    return (silver.groupBy(F.date_trunc("hour", "window_start").alias("hour"), key)
            .agg(F.sum("total_spend").alias("revenue"), F.sum("purchases").alias("sales")))


def loyalty_rate(silver: DataFrame, key: str = "segment") -> DataFrame:
    """Per ``key``: Silver rows, loyal rows and their percentage (2 places, half up).

    It counts customer-window rows, not customers.  Highest rate first, ties by key.
    """
    agg = silver.groupBy(key).agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(F.col("is_loyal")).alias("loyal_windows"),
    )
    return loyalty_rates(agg, key)


def loyalty_rates(counts: DataFrame, key: str) -> DataFrame:
    """Counted ``windows`` and ``loyal_windows`` per ``key`` with their percentage, in report order."""
    pct = F.expr("round(100.0 * loyal_windows / windows, 2)").cast("double")
    return (counts.withColumn("loyalty_pct", pct)
            .orderBy(F.desc_nulls_last("loyalty_pct"), F.asc_nulls_first(key)))


def one_time_buyers(silver: DataFrame, min_sale: float = ONE_TIME_MIN_SALE,
                    k: int = ONE_TIME_BUYERS) -> DataFrame:
    """Up to ``k`` (name, country) pairs with exactly one purchase ever, worth over ``min_sale``.

    Namesakes merge whatever their id; a sale of exactly ``min_sale`` is excluded.
    """
    agg = silver.groupBy("customer_name", "country").agg(
        F.max("total_spend").alias("max_sale"), F.sum("purchases").alias("purchases"))
    return (agg.where((F.col("purchases") == 1) & (F.col("max_sale") > min_sale))
            .orderBy(F.desc_nulls_last("max_sale"), F.asc_nulls_first("customer_name"),
                     F.asc_nulls_first("country"))
            .limit(k))


def totals(silver: DataFrame) -> DataFrame:
    """One row: Silver rows, purchases, revenue and the mean of window baskets.

    ``avg_basket`` is an unweighted mean of the windows' means, not revenue / sales.
    Revenue and basket are rounded half up to 2 places.  Empty input: (0, null, null, null).
    """
    return silver.agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("purchases").alias("sales"),
        F.round(F.sum("total_spend"), 2).alias("revenue"),
        F.round(F.avg("avg_basket"), 2).alias("avg_basket"),
    )


def top_revenue_per_day(silver: DataFrame, k: int = 3) -> DataFrame:
    """Per UTC day of the window: the ``k`` (country, segment) pairs with the most revenue."""
    daily = silver.groupBy(F.to_date("window_start").alias("day"), "country", "segment") \
        .agg(F.sum("total_spend").alias("revenue"))
    order = Window.partitionBy("day").orderBy(
        F.desc_nulls_last("revenue"), F.asc_nulls_first("country"), F.asc_nulls_first("segment"))
    return (daily.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("day", "rank", "country", "segment", "revenue"))


def customer_lifetime(silver: DataFrame) -> DataFrame:
    """Per customer id (whatever names it carried): purchases, spend, loyal windows, span."""
    return silver.groupBy("customer_id").agg(
        F.sum("purchases").alias("purchases"),
        F.sum("total_spend").alias("spend"),
        F.count_if(F.col("is_loyal")).alias("loyal_windows"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
    )


# -- rankings straight from Bronze rows with an event time ---------------------------------

def _timed(bronze: DataFrame) -> DataFrame:
    return bronze.where(F.col("event_time").isNotNull())


def top_customers(bronze: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer ids with the highest spend and their share of all revenue."""
    rows = _timed(bronze).where(F.col("customer_id").isNotNull())
    total = rows.select(F.sum("amount"))
    per = rows.groupBy("customer_id").agg(F.sum("amount").alias("spend"),
                                          F.count(F.lit(1)).alias("purchases"))
    top = _ranked(per, [F.desc_nulls_last("spend"), F.asc("customer_id")], k)
    return top.select("rank", "customer_id", "spend", "purchases",
                      F.try_divide(F.col("spend"), total.scalar()).alias("share"))


def top_products(bronze: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` product ids with the most revenue, with units and sales."""
    rows = _timed(bronze).where(F.col("product_id").isNotNull())
    per = rows.groupBy("product_id").agg(
        F.sum("amount").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("sales"))
    top = _ranked(per, [F.desc_nulls_last("revenue"), F.asc("product_id")], k)
    return top.select("rank", "product_id", "revenue", "units", "sales")


def revenue_by_category_day(bronze: DataFrame) -> DataFrame:
    """Revenue and sales per UTC day of the event and product category."""
    return (_timed(bronze)
            .groupBy(F.to_date("event_time").alias("day"), "category")
            .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("sales")))


def retention(bronze: DataFrame) -> DataFrame:
    """How many customers first seen on a day buy again ``day_no`` days later.

    A customer id belongs to the UTC day of its earliest row, whatever attributes its rows carry.
    Rows are first summed per customer and day, so no later step sees a hot customer's sales.
    Days without a buyer are absent; ``retention_pct`` is rounded half up to 2 places.
    """
    days = (_timed(bronze).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", F.to_date("event_time").alias("day"))
            .agg(F.sum("amount").alias("spend")))
    first = F.min("day").over(Window.partitionBy("customer_id"))
    per = (days.withColumn("cohort_day", first)
           .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_no"))
           .agg(F.count(F.lit(1)).alias("active"), F.sum("spend").alias("spend")))
    # On its own day every customer of a cohort is active.
    size = F.max(F.when(F.col("day_no") == 0, F.col("active"))).over(Window.partitionBy("cohort_day"))
    return per.withColumn("customers", size).select(
        "cohort_day", "day_no", "customers", "active",
        F.expr("round(100.0 * active / customers, 2)").cast("double").alias("retention_pct"), "spend")


def bought_together(bronze: DataFrame) -> DataFrame:
    """Every pair of products that one customer bought on one UTC day, with its lift.

    A basket is the set of products of a customer id and day, so repeated rows change nothing.
    ``lift`` compares the baskets with both products to what chance would give: above 1 is more.
    """
    items = (_timed(bronze).where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
             .select("customer_id", F.to_date("event_time").alias("day"), "product_id").distinct())
    baskets = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    total = items.select("customer_id", "day").distinct().agg(F.count(F.lit(1)))
    pairs = (items.withColumnRenamed("product_id", "product_a")
             .join(items.withColumnRenamed("product_id", "product_b"), ["customer_id", "day"])
             .where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together")))
    for side in "ab":
        pairs = pairs.join(baskets.toDF(f"product_{side}", f"baskets_{side}"), f"product_{side}")
    by_chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.select("product_a", "product_b", "together", "baskets_a", "baskets_b",
                        (F.col("together") * total.scalar() / by_chance).alias("lift"))


# Scores go from 1 to this.
SCORES = 5
# Distinct values are cut into about this many ranges, each sorted by a task of its own.
VALUE_RANGES = 64


def value_scores(bronze: DataFrame) -> DataFrame:
    """Customers scored by last purchase, number of purchases and spend among all customers.

    A score is 1 plus the number of fifths of all customers that lie strictly below, so equal values
    get equal scores.  A customer whose amounts are all null has a null spend, lower than any number.
    """
    customers = (_timed(bronze).where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                 .agg(F.max("event_time").alias("last_purchase"), F.count(F.lit(1)).alias("purchases"),
                      F.round(F.sum("amount"), 2).alias("spend")))
    measures = {"recency": F.unix_micros("last_purchase").cast("double"), "frequency": F.col("purchases").cast("double"),
                "monetary": F.coalesce("spend", F.lit(float("-inf")))}
    steps = _steps(customers.select(F.explode(F.create_map(
        *[c for name, value in measures.items() for c in (F.lit(name), value)])).alias("measure", "value")))
    # One row with a few numbers per measure.
    steps = steps.agg(F.map_from_entries(F.collect_list(F.struct("measure", "steps"))).alias("steps"))
    score = lambda name, value: (F.size(F.filter(F.col("steps")[name], lambda s: value > s)) + 1).alias(name)
    return customers.join(F.broadcast(steps)).select(
        "customer_id", "last_purchase", "purchases", "spend", *[score(n, v) for n, v in measures.items()])


def _steps(values: DataFrame) -> DataFrame:
    """Per ``measure``, the values that one fifth, two fifths and so on of its rows do not exceed.

    Values are counted first and then numbered within ranges, so neither a common value nor many
    different ones end in one task.
    """
    counts = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    cuts = counts.groupBy("measure").agg(F.percentile_approx(
        "value", [k / VALUE_RANGES for k in range(1, VALUE_RANGES)]).alias("cuts"))
    ranged = counts.join(F.broadcast(cuts), "measure").select(
        "measure", "value", "n", F.size(F.filter("cuts", lambda c: c < F.col("value"))).alias("range"))
    before = Window.partitionBy("measure").orderBy("range")
    starts = ranged.groupBy("measure", "range").agg(F.sum("n").alias("rows")).select(
        "measure", "range", (F.sum("rows").over(before) - F.col("rows")).alias("start"),
        F.sum("rows").over(Window.partitionBy("measure")).alias("all"))
    reach = F.col("start") + F.sum("n").over(Window.partitionBy("measure", "range").orderBy("value"))
    reached = ranged.join(F.broadcast(starts), ["measure", "range"]).withColumn("reach", reach)
    return reached.groupBy("measure").agg(F.array(*[
        F.min(F.when(F.col("reach") * SCORES >= F.col("all") * k, F.col("value"))) for k in range(1, SCORES)]).alias("steps"))
