"""The pipeline's streaming jobs, and running them to completion on a bounded input.

* ``start_bronze``: messages to Bronze.  Stateless; appends one row per message to a table
  partitioned by day key; bad messages become rows, never errors.
* ``start_silver``: Bronze to Silver.  A watermarked window aggregation in append mode:
  each window is written once, when it closes, and later rows for it are dropped (they stay
  in Bronze, where a replay can recover them).
* ``start_assemble`` / ``start_publish``: till lines to sales or to JSON messages, a
  stream-static join with the customer and product tables.

Each job takes a checkpoint folder; restarting on it resumes from the committed offsets,
watermark and state, and the file sinks' commit logs keep restarts from writing twice.
``run_until_done`` runs a query over everything available and reports its progress.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleslake.operators.events import assemble, encode, quarantine, to_bronze, without_retries
from saleslake.operators.windows import customer_windows
from saleslake.sources.messages import publish_stream
from saleslake.sources.tables import Table

# The Silver job's defaults: one-minute windows, ten minutes of allowed lateness,
# two purchases in a window make it loyal.
WINDOW = "1 minute"
LATENESS = "10 minutes"
LOYAL_AT = 2

# Bounded runs process what is there and stop; long-running jobs use Spark's default
# micro-batch trigger unless told otherwise.
AVAILABLE_NOW = {"availableNow": True}


def start_bronze(messages: DataFrame, bronze: Table, checkpoint: str,
                 ingested_at: datetime | Column | None = None, trigger: dict | None = None,
                 query_name: str | None = None) -> StreamingQuery:
    """Decode and enrich every message and append it to Bronze under its day key."""
    return bronze.append_stream(to_bronze(messages, ingested_at), checkpoint, trigger,
                                query_name)


def start_silver(bronze_rows: DataFrame, silver: Table, checkpoint: str, size: str = WINDOW,
                 lateness: str = LATENESS, loyal_at: int = LOYAL_AT, slide: str | None = None,
                 trigger: dict | None = None, query_name: str | None = None,
                 state_partitions: int | None = None,
                 state_store: str | None = None) -> StreamingQuery:
    """Roll streamed Bronze rows into Silver windows, each appended once it has closed.

    ``state_partitions`` is the number of state store partitions (default: the cluster's
    total cores).  A stateful query keeps the number it first started with for the life of
    its checkpoint, so it is chosen here rather than inherited from whatever the session's
    shuffle setting happens to be; every micro-batch opens one store per partition.
    ``state_store="rocksdb"`` keeps the open windows in RocksDB on local disk instead of
    the executor heap (default: the session's setting), also fixed by the first start.
    """
    rows = customer_windows(bronze_rows, size=size, slide=slide, lateness=lateness,
                            loyal_at=loyal_at)
    if "window_day" in silver.partition_by:
        rows = rows.withColumn("window_day", F.to_date("window_start"))
    spark = bronze_rows.sparkSession
    with _starting_with(spark, _state_settings(spark, state_partitions, state_store)):
        return silver.append_stream(rows, checkpoint, trigger, query_name)


def start_counted_bronze(messages: DataFrame, counted: Table, checkpoint: str,
                         ingested_at: datetime | Column | None = None, trigger: dict | None = None,
                         query_name: str | None = None, state_partitions: int | None = None,
                         state_store: str | None = None) -> StreamingQuery:
    """Append each sale of a keyed topic once, however often its message is sent.

    The state holds a key and a digest per sale for the life of the checkpoint, so a retry is
    recognised after any delay and any restart; keep it in RocksDB on a large topic.
    """
    rows = to_bronze(without_retries(messages), ingested_at)
    spark = messages.sparkSession
    with _starting_with(spark, _state_settings(spark, state_partitions, state_store)):
        return counted.append_stream(rows, checkpoint, trigger, query_name)


def _state_settings(spark, partitions: int | None, store: str | None) -> dict[str, str]:
    settings = {"spark.sql.shuffle.partitions": str(partitions or spark.sparkContext.defaultParallelism)}
    if store:
        settings[STATE_STORE_KEY] = STATE_STORES[store]
    return settings


# State store implementations by short name.
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
STATE_STORES = {
    "rocksdb": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "memory": "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
}


@contextmanager
def _starting_with(spark, settings: dict[str, str]):
    """Start queries with these settings; the session keeps its own values.

    A streaming query takes a copy of the session's settings when it starts.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_quarantine(messages: DataFrame, quarantine_table: Table, checkpoint: str,
                     trigger: dict | None = None,
                     query_name: str | None = None) -> StreamingQuery:
    """Append the messages that can never reach Silver to their own table, with the reason.

    It runs beside ``start_bronze`` on the same source with its own checkpoint; Bronze
    still receives every message unchanged.
    """
    return quarantine_table.append_stream(quarantine(messages), checkpoint, trigger, query_name)


def start_assemble(lines: DataFrame, customers: DataFrame, products: DataFrame, sales: Table,
                   checkpoint: str, trigger: dict | None = None,
                   query_name: str | None = None) -> StreamingQuery:
    """Assemble sales from streamed order lines and append them to a table.

    The dimensions are those of the start: lines of a customer or product added later find no
    partner.  Restart the job on its checkpoint after the dimensions change.
    """
    return sales.append_stream(assemble(lines, customers, products), checkpoint, trigger,
                               query_name)


def start_publish(lines: DataFrame, customers: DataFrame, products: DataFrame,
                  checkpoint: str, path: str | None = None, fmt: str = "text",
                  servers: str | None = None, topic: str | None = None,
                  trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Assemble sales from streamed order lines and publish each as one JSON message."""
    messages = encode(assemble(lines, customers, products))
    return publish_stream(messages, checkpoint, path=path, fmt=fmt, servers=servers,
                          topic=topic, trigger=trigger, query_name=query_name)


@dataclass(frozen=True)
class RunReport:
    """What one bounded run of a streaming query did."""

    batches: int
    input_rows: int
    dropped_by_watermark: int
    watermark: str | None


def run_until_done(query: StreamingQuery) -> RunReport:
    """Wait for a bounded (``availableNow``) query to finish and summarise its progress."""
    # A query keeps only its latest updates, so they are gathered while it runs.
    seen: dict[tuple, dict] = {}
    ended = False
    while not ended:
        ended = query.awaitTermination(0.1)
        seen.update({(p["runId"], p["batchId"], p["timestamp"]): p for p in query.recentProgress})
    progress = list(seen.values())
    dropped = sum(op.get("numRowsDroppedByWatermark", 0) or 0
                  for p in progress for op in p.get("stateOperators", []))
    watermark = None
    if progress:
        watermark = progress[-1].get("eventTime", {}).get("watermark")
    return RunReport(
        batches=len(progress),
        input_rows=sum(p.get("numInputRows", 0) or 0 for p in progress),
        dropped_by_watermark=dropped,
        watermark=watermark,
    )


def run_forever(*queries: StreamingQuery, poll_seconds: int = 10) -> None:
    """Block while long-running queries work; when one ends or fails, stop them all.

    A failure is raised after the others are stopped.  Each query resumes from its
    checkpoint when started again, so stopping loses nothing.
    """
    try:
        while all(query.isActive for query in queries):
            for query in queries:
                if query.awaitTermination(poll_seconds):
                    break
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    for query in queries:
        if failure := query.exception():
            raise failure
