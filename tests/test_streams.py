"""The Silver stream on scripted deliveries: emission, late rows and restarts."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import IntegerType, StructField, StructType

from saleslake.operators.events import encode
from saleslake.plans.streams import late_rows_by_run
from saleslake.schemas import BRONZE, QUARANTINE
from saleslake.sources import publish, read_messages
from saleslake.sources.tables import Table, bronze_table, silver_table
from saleslake.streaming import (
    AVAILABLE_NOW,
    run_forever,
    run_until_done,
    start_bronze,
    start_quarantine,
    start_silver,
)


def _bronze(spark, times):
    rows = [(i, 1, 1, f"2024-03-01 {t}", 1, 10.0, "Ana", "p", "c", "FR", "Premium",
             datetime.fromisoformat(f"2024-03-01 {t}"), datetime(2024, 3, 2), "2024-03-01")
            for i, t in enumerate(times)]
    return spark.createDataFrame(rows, BRONZE)


def test_watermark_emission_late_rows_and_restart(spark):
    run = tempfile.mkdtemp(prefix="silver-stream-")
    landing, silver = f"{run}/landing", silver_table(f"{run}/silver")
    emitted = set()

    def deliver_and_run(n, times):
        if times:
            _bronze(spark, times).write.parquet(f"{landing}/{n}")
        source = spark.readStream.schema(BRONZE).parquet(f"{landing}/*")
        report = run_until_done(start_silver(source, silver, f"{run}/checkpoint",
                                             trigger=AVAILABLE_NOW))
        rows = {(r.window_start.strftime("%H:%M"), r.purchases)
                for r in silver.read(spark).collect()}
        new = rows - emitted
        emitted.update(rows)
        return new, report

    new, _ = deliver_and_run(1, ["10:00:05", "10:00:59", "10:01:00"])
    assert new == set()
    new, _ = deliver_and_run(2, ["10:11:00"])
    assert new == {("10:00", 2)}
    new, report = deliver_and_run(3, ["10:00:30", "10:11:40"])
    assert new == set() and report.dropped_by_watermark == 1
    new, _ = deliver_and_run(4, ["10:01:30", "10:30:00"])
    assert new == {("10:01", 2), ("10:11", 2)}
    new, report = deliver_and_run(5, [])
    assert new == set() and report.input_rows == 0


def test_bronze_stream_restart_writes_each_message_once(spark):
    run = tempfile.mkdtemp(prefix="bronze-stream-")
    landing = f"{run}/landing"
    bronze: Table = bronze_table(f"{run}/bronze")
    # Made-up messages: two sales, one with an empty sale time, and junk.
    first = ['{"sale_id":1,"sold_at":"2024-03-01 10:00:00"}', '{"sale_id":2,"sold_at":""}']
    second = ['{"sale_id":3,"sold_at":"2024-03-02 10:00:00"}', "junk"]
    schema = "msg_partition int, msg_offset bigint, value string, published_at timestamp"

    def run_once(n, values):
        spark.createDataFrame([(0, i, v, None) for i, v in enumerate(values)], schema) \
            .write.parquet(f"{landing}/{n}")
        source = spark.readStream.schema(schema).parquet(f"{landing}/*")
        run_until_done(start_bronze(source, bronze, f"{run}/checkpoint",
                                    datetime(2024, 3, 5), trigger=AVAILABLE_NOW))

    run_once(1, first)
    run_once(2, second)
    rows = bronze.read(spark).collect()
    assert sorted((r.sale_id or 0, r.sale_day) for r in rows) == [
        (0, None), (1, "2024-03-01"), (2, ""), (3, "2024-03-02")]
    assert bronze.row_count(spark).first().rows == 4


def test_quarantine_stream_beside_bronze(spark):
    run = tempfile.mkdtemp(prefix="quarantine-stream-")
    schema = "msg_partition int, msg_offset bigint, value string, published_at timestamp"
    # Made-up messages: one sale, one with an unreadable time, one that is not JSON.
    values = ['{"sale_id":1,"sold_at":"2024-03-01 10:00:00"}', '{"sale_id":2,"sold_at":"?"}', "x"]
    spark.createDataFrame([(0, i, v, None) for i, v in enumerate(values)], schema) \
        .write.parquet(f"{run}/landing/1")
    source = spark.readStream.schema(schema).parquet(f"{run}/landing/*")
    bronze = bronze_table(f"{run}/bronze")
    held = Table(f"{run}/quarantine", QUARANTINE)
    run_until_done(start_bronze(source, bronze, f"{run}/ck-bronze", datetime(2024, 3, 5),
                                trigger=AVAILABLE_NOW))
    run_until_done(start_quarantine(source, held, f"{run}/ck-quarantine", trigger=AVAILABLE_NOW))
    assert bronze.read(spark).count() == 3
    assert sorted((r.msg_offset, r.reason) for r in held.read(spark).collect()) == [
        (1, "bad_sold_at"), (2, "not_a_sale")]


def test_text_topic_round_trip_and_stop_all(spark):
    run = tempfile.mkdtemp(prefix="text-topic-")
    # Made-up sales published as JSON lines, the file form of the sales topic.
    sales = spark.createDataFrame(
        [(1, 5, 9, "2024-03-01 10:00:00", 2, 8.0, "Ana", "Lamp", "Déco", "FR", "Premium"),
         (2, 6, 9, "bad time", 1, 4.0, "Ben", "Lamp", "Déco", "FR", None)],
        "sale_id bigint, customer_id bigint, product_id bigint, sold_at string, quantity int, "
        "amount double, customer_name string, product_name string, category string, "
        "country string, segment string")
    publish(encode(sales), f"{run}/topic")
    source = read_messages(spark, f"{run}/topic", fmt="text", streaming=True)
    bronze = bronze_table(f"{run}/bronze")
    bounded = start_bronze(source, bronze, f"{run}/ck-1", datetime(2024, 3, 5),
                           trigger=AVAILABLE_NOW)
    live = start_bronze(source, bronze_table(f"{run}/bronze-live"), f"{run}/ck-2")
    run_forever(bounded, live, poll_seconds=1)
    assert not live.isActive
    rows = sorted(bronze.read(spark).collect(), key=lambda r: r.sale_id)
    assert [(r.sale_id, r.event_time, r.category) for r in rows] == [
        (1, datetime(2024, 3, 1, 10), "Déco"), (2, None, "Déco")]


def test_rate_limited_bronze_run_takes_several_batches(spark, tables):
    run = tempfile.mkdtemp(prefix="rate-limit-")
    messages = spark.read.parquet(f"{tables}/sale_messages.parquet")
    for n, part in enumerate(messages.randomSplit([1.0, 1.0, 1.0], seed=7)):
        part.coalesce(1).write.parquet(f"{run}/topic/{n}")
    source = read_messages(spark, f"{run}/topic/*", fmt="parquet", streaming=True,
                           maxFilesPerTrigger="1")
    bronze = bronze_table(f"{run}/bronze")
    report = run_until_done(start_bronze(source, bronze, f"{run}/ck", datetime(2025, 7, 5),
                                         trigger=AVAILABLE_NOW))
    assert report.batches == 3 and report.input_rows == messages.count()
    assert bronze.read(spark).count() == messages.count()


WITH_RUN = StructType([*BRONZE.fields, StructField("run", IntegerType())])


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.integers(min_value=0, max_value=3600), min_size=1, max_size=12),
                min_size=2, max_size=3))
def test_streamed_runs_follow_the_late_row_rule(spark, runs):
    """Out-of-order deliveries, one run each: Silver and the drop counts follow the rule."""
    start = datetime(2024, 3, 1, 10)
    folder = tempfile.mkdtemp(prefix="late-rule-")
    target = silver_table(f"{folder}/silver")
    kept, seen, rows, dropped = [], [], [], {}
    for n, seconds in enumerate(runs):
        times = [start + timedelta(seconds=s) for s in seconds]
        limit = max(seen) - timedelta(minutes=10) if seen else None
        ends = [t.replace(second=0) + timedelta(minutes=1) for t in times]
        survivors = [t for t, end in zip(times, ends) if limit is None or end > limit]
        dropped[n] = len(times) - len(survivors)
        kept += survivors
        seen += times
        batch = [(i, 1, 1, t.strftime("%Y-%m-%d %H:%M:%S"), 1, 1.0, "Ana", "p", "c", "FR",
                  "Premium", t, datetime(2024, 3, 2), "2024-03-01", n)
                 for i, t in enumerate(times)]
        df = spark.createDataFrame(batch, WITH_RUN)
        rows.append(df)
        df.drop("run").write.parquet(f"{folder}/landing/{n}")
        source = spark.readStream.schema(BRONZE).parquet(f"{folder}/landing/*")
        run_until_done(start_silver(source, target, f"{folder}/checkpoint",
                                    trigger=AVAILABLE_NOW))
    closed = max(seen) - timedelta(minutes=10)
    want = {}
    for t in kept:
        window = t.replace(second=0)
        if window + timedelta(minutes=1) <= closed:
            want[window] = want.get(window, 0) + 1
    got = {r.window_start: r.purchases for r in target.read(spark).collect()}
    assert got == want
    everything = rows[0]
    for df in rows[1:]:
        everything = everything.unionByName(df)
    counted = {r._run: r.dropped for r in late_rows_by_run(everything, "run").collect()}
    assert counted == dropped
