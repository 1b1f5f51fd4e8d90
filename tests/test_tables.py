"""Tables: bootstrap, replays that prune day partitions, Silver laws, split independence."""

from __future__ import annotations

import contextlib
import io
import os
import re
import tempfile
from pathlib import Path
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from saleslake.operators.windows import customer_windows
from saleslake.schemas import BRONZE, SILVER
from saleslake.sources.tables import bronze_table, silver_table
from saleslake.streaming import AVAILABLE_NOW, run_until_done, start_silver


def test_create_is_empty_and_never_overwrites(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    bronze = bronze_table(f"{folder}/bronze").create(spark)
    assert bronze.read(spark).count() == 0
    assert bronze.read(spark).schema == BRONZE
    assert bronze.row_count(spark).first().rows == 0
    silver_table(f"{folder}/silver").create(spark)
    assert silver_table(f"{folder}/silver").read(spark).schema == SILVER


def test_missing_table_count_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    try:
        bronze_table(f"{folder}/absent").row_count(spark).collect()
    except Exception as error:
        assert "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error)
    else:
        raise AssertionError("counting a missing table must fail")


def test_silver_laws(spark, tables):
    bronze = spark.read.parquet(f"{tables}/bronze_sales.parquet")
    minute = customer_windows(bronze)
    timed = bronze.where("event_time IS NOT NULL").count()
    assert minute.agg(F.sum("purchases")).first()[0] == timed
    one_minute = F.col("window_start") + F.expr("INTERVAL 1 MINUTE")
    assert minute.where(F.col("window_end") != one_minute).count() == 0
    revenue = minute.agg(F.sum("total_spend")).first()[0]
    assert revenue == bronze.where("event_time IS NOT NULL").agg(F.sum("amount")).first()[0]


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(min_value=1, max_value=40), min_size=1, max_size=3))
def test_streamed_silver_is_batch_silver_of_closed_windows(spark, cuts):
    """With in-order input, how the input is split into deliveries does not matter."""
    start = datetime(2024, 3, 1, 10)
    times = [start + timedelta(seconds=37 * i) for i in range(60)]
    rows = [(i, i % 3, 1, t.strftime("%Y-%m-%d %H:%M:%S"), 1, float(i), f"c{i % 3}", "p", "c",
             "FR", "Premium", t, datetime(2024, 3, 2), "2024-03-01") for i, t in enumerate(times)]
    bronze = spark.createDataFrame(rows, BRONZE)
    folder = tempfile.mkdtemp(prefix="split-")
    target = silver_table(f"{folder}/silver")
    bounds = sorted({min(c, len(rows)) for c in cuts} | {len(rows)})
    first = 0
    for n, end in enumerate(bounds):
        spark.createDataFrame(rows[first:end], BRONZE).write.parquet(f"{folder}/landing/{n}")
        first = end
        source = spark.readStream.schema(BRONZE).parquet(f"{folder}/landing/*")
        run_until_done(start_silver(source, target, f"{folder}/checkpoint", trigger=AVAILABLE_NOW))
    closed = max(times) - timedelta(minutes=10)
    expected = customer_windows(bronze).where(F.col("window_end") <= F.lit(closed))
    got = target.read(spark)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_catalog_reads_folder_tables(spark, tables):
    from saleslake.sources.catalog import Catalog

    lake = tempfile.mkdtemp(prefix="lake-")
    spark.read.parquet(f"{tables}/product_catalog.parquet").write.parquet(
        f"{lake}/product_catalog")
    folders = Catalog(spark, lake, suffix="")
    assert folders.read("product_catalog").count() == \
        Catalog(spark, tables).read("product_catalog").count()
    assert folders.stream("product_catalog").isStreaming


def test_day_folder_layout_keeps_every_key_exact(spark):
    odd = str(Path(os.environ["TEST_DATA_DIR"]) / "odd")
    rows = spark.read.schema(BRONZE).parquet(f"{odd}/bronze_sales.parquet")
    folder = tempfile.mkdtemp(prefix="day-folders-")
    bronze = bronze_table(f"{folder}/bronze", day_folders=True)
    bronze.append(rows)
    back = bronze.read(spark)
    assert back.columns == BRONZE.fieldNames()
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    folders = {p.name for p in Path(f"{folder}/bronze").iterdir() if p.is_dir()}
    assert all(re.match(r"^day_folder=([0-9]{4}-[0-9]{2}-[0-9]{2}|other)$", f) for f in folders)

    days = ["2025-06-10", "N/A", ""]
    picked = bronze.read(spark, days=days)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        picked.explain("formatted")
    assert "PartitionFilters: [day_folder#" in out.getvalue()
    assert "IN (2025-06-10,other)]" in out.getvalue()
    want = rows.where(F.col("sale_day").isin(days))
    assert picked.exceptAll(want).count() == 0 and want.exceptAll(picked).count() == 0


def test_day_folder_layout_from_a_stream(spark, tables):
    from saleslake.operators.events import to_bronze
    from saleslake.sources import read_messages
    from saleslake.streaming import start_bronze

    folder = tempfile.mkdtemp(prefix="day-folders-stream-")
    at = datetime(2025, 7, 5)
    source = read_messages(spark, f"{tables}/sale_messages.parquet", streaming=True)
    bronze = bronze_table(f"{folder}/bronze", day_folders=True)
    run_until_done(start_bronze(source, bronze, f"{folder}/ck", at, trigger=AVAILABLE_NOW))
    want = to_bronze(spark.read.parquet(f"{tables}/sale_messages.parquet"), at)
    got = bronze.read(spark)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_batch_append_writes_one_file_per_small_day(spark, tables):
    folder = tempfile.mkdtemp(prefix="files-")
    bronze = bronze_table(f"{folder}/bronze")
    rows = spark.read.parquet(f"{tables}/bronze_sales.parquet").repartition(16)
    bronze.append(rows)
    files = [p.parent.name for p in Path(bronze.path).glob("*/*.parquet")]
    assert len(files) == len(set(files)) and bronze.read(spark).count() == rows.count()
