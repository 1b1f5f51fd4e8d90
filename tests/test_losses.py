"""Nothing is lost without a word: run figures, batch appends, failures, odd payloads."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from saleslake.operators.events import decode, enrich
from saleslake.plans import dashboard
from saleslake.plans.streams import reconcile
from saleslake.sources.tables import Table
from saleslake.streaming.jobs import AVAILABLE_NOW, run_forever, run_until_done


def _numbers(spark, files: int) -> str:
    source = tempfile.mkdtemp(prefix="numbers-")
    for k in range(files):
        spark.range(k * 50, k * 50 + 50).coalesce(1).write.mode("append").parquet(source)
    return source


def test_figures_cover_every_batch_and_appends_to_streams_are_refused(spark):
    source, out = _numbers(spark, 5), tempfile.mkdtemp(prefix="losses-")
    table = Table(f"{out}/table", spark.range(1).schema)
    kept = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        rows = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(source)
        report = run_until_done(table.append_stream(rows, f"{out}/checkpoint", AVAILABLE_NOW))
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", kept)
    assert (report.batches, report.input_rows) == (5, 250)
    with pytest.raises(ValueError, match="written by a stream"):
        table.append(spark.range(3))


def test_run_forever_raises_a_failure(spark):
    source, out = _numbers(spark, 1), tempfile.mkdtemp(prefix="losses-")
    rows = spark.readStream.schema("id long").parquet(source)
    failing = rows.select(F.raise_error(F.lit("made up for the test")).cast("string").alias("x"))
    queries = [df.writeStream.format("parquet").option("checkpointLocation", f"{out}/c{k}").start(f"{out}/t{k}")
               for k, df in enumerate([failing, rows])]
    with pytest.raises(Exception, match="made up for the test"):
        run_forever(*queries, poll_seconds=1)
    assert not any(q.isActive for q in queries)


def test_odd_payloads(spark):
    # Payloads made up for the test.
    payloads = ['{"sale_id":3}] trailing junk', '{"sale_id":3},{}', '{"sale_id":3,"country":7}',
                '{"sale_id":3,"segment":{"a":1},"country":"FR"}', '{"sale_id":3,"x":{"country":7},"country":"FR"}',
                '{"sale_id":3,"sold_at":"2025-06-14T10:00:00.250+02:00"}', '{"sale_id":3,"sold_at":"2025-06-14T10:00+02:00"}']
    df = spark.createDataFrame(list(enumerate(payloads)), "n int, value string")
    rows = enrich(decode(df, keep=("n",))).orderBy("n").collect()
    assert [r.sale_id for r in rows] == [None, None, 3, 3, 3, 3, 3]
    assert [r.country for r in rows[2:5]] == [None, "FR", "FR"] and rows[3].segment is None
    times = [r.event_time for r in enrich(decode(df, keep=("n",))).select(
        "n", F.date_format("event_time", "HH:mm:ss.SSS").alias("event_time")).orderBy("n").collect()]
    assert times[5:] == ["08:00:00.250", "08:00:00.000"]


def test_trend_reports_prune_bronze(spark, tables, capsys):
    for report in (dashboard.report_recent_trend, dashboard.report_hourly_trend):
        report(spark, tables).explain("formatted")
        assert "GreaterThanOrEqual(event_time,2025-06-28" in capsys.readouterr().out


def test_reconcile_allows_for_the_order_of_sums(spark):
    at = datetime(2025, 6, 2)
    rows = lambda spend: spark.createDataFrame(
        [(at, at + timedelta(minutes=1), 1, "Ana", "FR", "Consumer", 3, spend)],
        "window_start timestamp, window_end timestamp, customer_id int, customer_name string, "
        "country string, segment string, purchases long, total_spend double")
    assert reconcile(rows(0.1 + 0.2 + 0.3), rows(0.3 + 0.2 + 0.1), at + timedelta(days=1)).isEmpty()
    assert reconcile(rows(0.61), rows(0.6), at + timedelta(days=1)).first().status == "differs"
