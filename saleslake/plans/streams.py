"""Streaming jobs run as bounded replays over the captured tables.

Each job starts real Structured Streaming queries with their own checkpoints in a fresh
folder below the shared folder, runs them over everything available (``availableNow``),
and returns the committed contents of its sink.  Pointed at a live topic with the default
trigger, the same ``start_*`` calls run continuously.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.functions.sales import day_key
from saleslake.operators.events import assemble, decode, encode
from saleslake.operators.windows import customer_windows
from saleslake.plans.common import DASHBOARD_AS_OF, REPLAY_INGESTED_AT, catalog
from saleslake.plans.dashboard import refresh, store_reports
from saleslake.schemas import ASSEMBLED_SALE, BRONZE, QUARANTINE, SILVER_KEY
from saleslake.session import new_run_dir, use_utc
from saleslake.sources.catalog import Catalog
from saleslake.sources.messages import publish, read_messages
from saleslake.sources.tables import DAY_FOLDER, Table, bronze_table, day_folder, silver_table
from saleslake.streaming.jobs import (
    AVAILABLE_NOW,
    LATENESS,
    WINDOW,
    RunReport,
    run_until_done,
    start_assemble,
    start_bronze,
    start_counted_bronze,
    start_publish,
    start_quarantine,
    start_silver,
)


def ingest(spark: SparkSession, messages: DataFrame, run_dir: str,
           ingested_at: datetime | None = REPLAY_INGESTED_AT,
           day_folders: bool = False) -> tuple[Table, RunReport]:
    """Run the Bronze job over the available messages into ``<run_dir>/bronze``."""
    bronze = bronze_table(f"{run_dir}/bronze", day_folders=day_folders)
    query = start_bronze(messages, bronze, f"{run_dir}/checkpoints/bronze", ingested_at,
                         trigger=AVAILABLE_NOW)
    return bronze, run_until_done(query)


def rollup(spark: SparkSession, bronze_rows: DataFrame, run_dir: str, size: str = WINDOW,
           lateness: str = LATENESS, name: str = "silver",
           by_day: bool = False) -> tuple[Table, RunReport]:
    """Run the Silver job over the available Bronze rows into ``<run_dir>/<name>``."""
    silver = silver_table(f"{run_dir}/{name}", by_day=by_day)
    query = start_silver(bronze_rows, silver, f"{run_dir}/checkpoints/{name}", size=size,
                         lateness=lateness, trigger=AVAILABLE_NOW)
    return silver, run_until_done(query)


def messages_to_silver(spark: SparkSession, cat: Catalog, run_dir: str) -> Table:
    """The two chained streams: messages to Bronze, then Bronze (read back) to Silver.

    Each has its own checkpoint; Silver reads Bronze through the Bronze sink's commit log.
    """
    bronze, _ = ingest(spark, cat.stream("sale_messages"), run_dir)
    silver, _ = rollup(spark, bronze.stream(spark), run_dir)
    return silver


def bronze_ingest_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream every captured message into a day-partitioned Bronze table; return Bronze."""
    use_utc(spark)
    run_dir = new_run_dir(spark, "bronze-ingest")
    bronze, _ = ingest(spark, catalog(spark, tables).stream("sale_messages"), run_dir)
    return bronze.read(spark)


def bronze_ingest_day_folders(spark: SparkSession, tables: str) -> DataFrame:
    """Stream every message into a Bronze with one folder per date and one for all other day
    keys, so junk keys add no folders; return Bronze with each row's folder."""
    run_dir = new_run_dir(spark, "bronze-day-folders")
    bronze, _ = ingest(spark, catalog(spark, tables).stream("sale_messages"), run_dir, day_folders=True)
    return bronze.read(spark).withColumn(DAY_FOLDER, day_folder())


def silver_by_day_layout(spark: SparkSession, tables: str) -> DataFrame:
    """Stream Bronze into a Silver with one folder per UTC day, which time filters can skip."""
    run_dir = new_run_dir(spark, "silver-by-day")
    silver, _ = rollup(spark, catalog(spark, tables).stream("bronze_sales"), run_dir, by_day=True)
    return silver.read(spark)


def silver_without_retries(spark: SparkSession, tables: str) -> DataFrame:
    """Silver of a keyed topic, each sale counted once although its message was sent again.

    Bronze keeps every message.  A second stream appends each sale once to a table of its own,
    and Silver is rolled up from that.
    """
    run_dir = new_run_dir(spark, "silver-without-retries")
    cat = catalog(spark, tables)
    ingest(spark, cat.stream("keyed_messages"), run_dir)
    counted = Table(f"{run_dir}/counted", BRONZE)
    run_until_done(start_counted_bronze(cat.stream("keyed_messages"), counted, f"{run_dir}/checkpoints/counted",
                                        REPLAY_INGESTED_AT, trigger=AVAILABLE_NOW))
    silver, _ = rollup(spark, counted.stream(spark), run_dir)
    return silver.read(spark)


def run_live_system(spark: SparkSession, lines: DataFrame, customers: DataFrame, products: DataFrame,
                    root: str, as_of: datetime | None = None,
                    ingested_at: datetime | None = None) -> str:
    """One run of the whole system below ``root``; returns the folder of the refreshed reports.

    Publishes the lines' sales as messages, takes new messages to Bronze and new Bronze rows to
    Silver, each from where the last run ended, and refreshes the dashboard.  Tables that are
    absent are created empty; existing ones keep their rows.
    """
    use_utc(spark)
    bronze_table(f"{root}/bronze").create(spark)
    silver_table(f"{root}/silver").create(spark)
    publish(encode(assemble(lines, customers, products)), f"{root}/topic")
    bronze, _ = ingest(spark, read_messages(spark, f"{root}/topic", fmt="text", streaming=True), root, ingested_at)
    silver, _ = rollup(spark, bronze.stream(spark), root)
    return store_reports(silver.read(spark), f"{root}/reports", as_of)


def silver_rollup_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream Bronze into minute windows with a 10-minute watermark; return what closed."""
    use_utc(spark)
    run_dir = new_run_dir(spark, "silver-rollup")
    silver, _ = rollup(spark, catalog(spark, tables).stream("bronze_sales"), run_dir)
    return silver.read(spark)


def silver_stream_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Stream Bronze into UTC-day windows; each day is written once it has closed."""
    use_utc(spark)
    run_dir = new_run_dir(spark, "silver-daily")
    silver, _ = rollup(spark, catalog(spark, tables).stream("bronze_sales"), run_dir,
                       size="1 day")
    return silver.read(spark)


def silver_stream_from_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Messages to Bronze to Silver through two chained streams; return Silver."""
    use_utc(spark)
    run_dir = new_run_dir(spark, "messages-silver")
    return messages_to_silver(spark, catalog(spark, tables), run_dir).read(spark)


def messages_to_reports(spark: SparkSession, tables: str) -> DataFrame:
    """The whole flow to the dashboard; returns its top-revenue report.

    All five reports are computed from one snapshot of the streamed Silver and written as
    report tables beside it.
    """
    use_utc(spark)
    run_dir = new_run_dir(spark, "messages-reports")
    silver = messages_to_silver(spark, catalog(spark, tables), run_dir).read(spark)
    for name, df in refresh(silver, DASHBOARD_AS_OF).items():
        df.write.mode("errorifexists").parquet(f"{run_dir}/reports/{name}")
    return spark.read.parquet(f"{run_dir}/reports/top_revenue").orderBy(
        F.desc_nulls_last("revenue"), F.asc_nulls_first("country"),
        F.asc_nulls_first("segment"))


def message_quarantine_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze and the quarantine fed by two streams on the same messages; return the
    quarantine table, the messages that can never reach Silver."""
    use_utc(spark)
    run_dir = new_run_dir(spark, "quarantine-stream")
    cat = catalog(spark, tables)
    ingest(spark, cat.stream("sale_messages"), run_dir)
    held = Table(f"{run_dir}/quarantine", QUARANTINE)
    run_until_done(start_quarantine(cat.stream("sale_messages"), held,
                                    f"{run_dir}/checkpoints/quarantine", trigger=AVAILABLE_NOW))
    return held.read(spark)


def sales_assemble_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Assemble sales from streamed order lines and static dimensions; return the sink."""
    use_utc(spark)
    run_dir = new_run_dir(spark, "assemble-stream")
    cat = catalog(spark, tables)
    sales = Table(f"{run_dir}/sales", ASSEMBLED_SALE)
    query = start_assemble(cat.stream("order_lines"), cat.read("customer_profiles"),
                           cat.read("product_catalog"), sales, f"{run_dir}/checkpoints/sales",
                           trigger=AVAILABLE_NOW)
    run_until_done(query)
    return sales.read(spark)


def sales_publish_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Publish one JSON message per sale assembled from streamed order lines."""
    use_utc(spark)
    run_dir = new_run_dir(spark, "publish-stream")
    cat = catalog(spark, tables)
    out = f"{run_dir}/messages"
    query = start_publish(cat.stream("order_lines"), cat.read("customer_profiles"),
                          cat.read("product_catalog"), f"{run_dir}/checkpoints/publish",
                          path=out, trigger=AVAILABLE_NOW)
    run_until_done(query)
    return spark.read.text(out)


# Sums of the same amounts in another order differ by less than this; a cent differs by more.
SAME_MONEY = 0.005


def reconcile(streamed: DataFrame, replayed: DataFrame,
              watermark: datetime | Column) -> DataFrame:
    """Windows where streamed Silver differs from a batch replay of the same Bronze.

    ``status`` is ``missed`` (closed but never written), ``held_back`` (still open at the
    stream's watermark), ``undercounted`` (written with fewer purchases, late rows having
    been dropped) or ``differs``.  Keys match null-safely.
    """
    s = streamed.select(*SILVER_KEY, "window_end", F.col("purchases").alias("stream_purchases"),
                        F.col("total_spend").alias("stream_spend"))
    r = replayed.select(*[F.col(k).alias(f"_r_{k}") for k in SILVER_KEY],
                        F.col("window_end").alias("_r_window_end"),
                        F.col("purchases").alias("replay_purchases"),
                        F.col("total_spend").alias("replay_spend"))
    on = None
    for k in SILVER_KEY:
        cond = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        on = cond if on is None else on & cond
    joined = r.join(s, on, "full_outer")
    in_stream = F.col("stream_purchases").isNotNull()
    status = (F.when(~in_stream & (F.col("_r_window_end") <= F.lit(watermark)), "missed")
              .when(~in_stream, "held_back")
              .when(F.col("replay_purchases").isNull(), "differs")
              .when(F.col("stream_purchases") < F.col("replay_purchases"), "undercounted")
              .when(F.col("stream_spend").isNull() != F.col("replay_spend").isNull(), "differs")
              .when((F.abs(F.col("stream_spend") - F.col("replay_spend")) >= SAME_MONEY)
                    | (F.col("stream_purchases") != F.col("replay_purchases")), "differs"))
    from_replay = F.col("replay_purchases").isNotNull()
    pick = [F.when(from_replay, F.col(f"_r_{k}")).otherwise(F.col(k)).alias(k)
            for k in SILVER_KEY]
    return (joined.withColumn("status", status).where(F.col("status").isNotNull())
            .select(*pick, "replay_purchases", "stream_purchases", "replay_spend",
                    "stream_spend", "status"))


def delivery_check(bronze_rows: DataFrame, messages: DataFrame) -> DataFrame:
    """Per Bronze day key (null a value): Bronze rows and the messages that decode to it.

    After any sequence of stops and restarts the two are equal for every day: no message
    was lost or written twice.
    """
    stored = bronze_rows.groupBy("sale_day").agg(F.count(F.lit(1)).alias("rows"))
    sent = (decode(messages).select(day_key("sold_at").alias("_day"))
            .groupBy("_day").agg(F.count(F.lit(1)).alias("messages")))
    joined = stored.join(sent, stored["sale_day"].eqNullSafe(sent["_day"]), "left")
    return joined.select("sale_day", "rows", F.coalesce("messages", F.lit(0)).alias("messages"))


def late_rows_by_run(bronze_rows: DataFrame, run: str, size: str = WINDOW,
                     lateness: str = LATENESS) -> DataFrame:
    """Rows with an event time per run, and how many the watermark drops, runs in order.

    A row of run ``d`` is dropped when its window closed before the run: its window end is
    at or before the latest event time of all earlier runs minus ``lateness``.  Per-run
    maxima are aggregated first, so only one row per run reaches the ordered window.
    """
    timed = bronze_rows.where(F.col("event_time").isNotNull()).select(
        F.col(run).alias("_run"), "event_time",
        F.window("event_time", size).getField("end").alias("_end"))
    per_run = timed.groupBy("_run").agg(F.max("event_time").alias("_max"))
    earlier = per_run.select(
        "_run",
        (F.max("_max").over(Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1))
         - F.expr(f"INTERVAL {lateness}")).alias("_limit"))
    marked = timed.join(F.broadcast(earlier), "_run")
    return (marked.groupBy("_run")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_limit").isNotNull() & (F.col("_end") <= F.col("_limit")))
                 .alias("dropped")))
