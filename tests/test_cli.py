"""The command line runs the jobs end to end: Bronze, Silver, dashboard, replay."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest

from saleslake.__main__ import main
from saleslake.operators.events import encode
from saleslake.plans.ingest import sales_assemble
from saleslake.schemas import ASSEMBLED_SALE, KEYED_MESSAGE
from saleslake.sources import publish
from saleslake.sources.messages import _from_kafka, read_messages
from saleslake.sources.tables import bronze_table, silver_table
from tests.conftest import tables_dir


def test_jobs_from_the_command_line(spark):
    root = tempfile.mkdtemp(prefix="cli-")
    # Made-up sales: two customers over a quarter of an hour, one undecodable message.
    sales = [(i, 1 + i % 2, 9, f"2024-03-01 10:{i:02d}:00", 1, 100.0 + i, f"c{i % 2}", "Lamp",
              "Déco", "FR", "Premium") for i in range(15)]
    messages = encode(spark.createDataFrame(sales, ASSEMBLED_SALE))
    publish(messages.unionByName(spark.createDataFrame([("junk",)], "value string")),
            f"{root}/topic")

    main(["bronze", "--source", f"{root}/topic", "--bronze", f"{root}/bronze",
          "--checkpoint", f"{root}/ck-bronze", "--available-now"])
    assert bronze_table(f"{root}/bronze").read(spark).count() == 16

    main(["silver", "--bronze", f"{root}/bronze", "--silver", f"{root}/silver",
          "--checkpoint", f"{root}/ck-silver", "--available-now", "--state-partitions", "2",
          "--state-store", "rocksdb"])
    # The watermark (10:14 minus 10 minutes) has closed the windows ending by 10:04.
    silver = silver_table(f"{root}/silver").read(spark)
    assert silver.count() == 4 and silver.agg({"purchases": "sum"}).first()[0] == 4

    for _ in range(2):  # a refresh can be repeated; each has its own folder
        main(["dashboard", "--silver", f"{root}/silver", "--out", f"{root}/reports",
              "--as-of", datetime(2024, 3, 2).isoformat()])
    totals = spark.read.parquet(f"{root}/reports/*/totals").collect()
    assert [(t.windows, t.sales) for t in totals] == [(4, 4)] * 2

    main(["replay", "--bronze", f"{root}/bronze", "--out", f"{root}/repair",
          "--days", "2024-03-01"])
    assert silver_table(f"{root}/repair").read(spark).count() == 15


def test_day_folder_layout_across_commands(spark):
    root = tempfile.mkdtemp(prefix="cli-folders-")
    # Made-up sales: one on a dated day, one whose sale time is junk.
    sales = [(1, 1, 9, "2024-03-01 10:00:00", 1, 5.0, "Ana", "Lamp", "Déco", "FR", "Premium"),
             (2, 1, 9, "N/A", 1, 7.0, "Ana", "Lamp", "Déco", "FR", "Premium")]
    publish(encode(spark.createDataFrame(sales, ASSEMBLED_SALE)), f"{root}/topic")
    main(["--day-folders", "bronze", "--source", f"{root}/topic", "--bronze", f"{root}/bronze",
          "--checkpoint", f"{root}/ck-bronze", "--available-now"])
    bronze = bronze_table(f"{root}/bronze", day_folders=True)
    assert sorted(r.sale_day for r in bronze.read(spark).collect()) == ["2024-03-01", "N/A"]
    main(["--day-folders", "silver", "--bronze", f"{root}/bronze", "--silver",
          f"{root}/silver", "--checkpoint", f"{root}/ck-silver", "--available-now"])
    main(["--day-folders", "replay", "--bronze", f"{root}/bronze", "--out", f"{root}/repair",
          "--days", "2024-03-01"])
    assert silver_table(f"{root}/repair").read(spark).count() == 1


def test_create_and_publish_from_the_command_line(spark):
    root, odd = tempfile.mkdtemp(prefix="cli-publish-"), tables_dir("odd")
    for _ in range(2):
        main(["create", "--bronze", f"{root}/bronze", "--silver", f"{root}/silver"])
    assert bronze_table(f"{root}/bronze").read(spark).count() == 0
    main(["publish", "--lines", f"{odd}/order_lines.parquet", "--customers", f"{odd}/customer_profiles.parquet",
          "--products", f"{odd}/product_catalog.parquet", "--out", f"{root}/topic",
          "--checkpoint", f"{root}/ck-publish", "--available-now"])
    assert spark.read.text(f"{root}/topic").count() == sales_assemble(spark, odd).count() > 0


def test_bronze_without_retries_from_the_command_line(spark):
    root = tempfile.mkdtemp(prefix="cli-keyed-")
    # Made-up messages: sale 1 sent three times, the last after a restart; two without a key.
    sent = [(0, 0, '{"sale_id":1}', None, 1), (0, 1, '{"sale_id":1}', None, 1), (0, 2, '{"sale_id":2}', None, 2),
            (0, 3, '{"sale_id":3}', None, None), (0, 4, '{"sale_id":3}', None, None)]
    command = ["bronze", "--source", f"{root}/topic", "--source-format", "parquet", "--without-retries",
               "--bronze", f"{root}/bronze", "--checkpoint", f"{root}/ck", "--available-now"]
    for messages in (sent, [(0, 5, '{"sale_id":1}', None, 1)]):
        spark.createDataFrame(messages, KEYED_MESSAGE).write.mode("append").parquet(f"{root}/topic")
        main(command)
        assert sorted(r.sale_id for r in bronze_table(f"{root}/bronze").read(spark).collect()) == [1, 2, 3, 3]
    with pytest.raises(ValueError, match="no message keys"):
        read_messages(spark, f"{root}/topic", fmt="text", keyed=True)


def test_topic_keys_are_kept_on_request(spark):
    # A made-up row shaped like those of the Kafka source.
    rows = spark.createDataFrame([(bytearray(b"k1"), bytearray(b"{}"), 0, 7, datetime(2024, 3, 1))],
                                 "key binary, value binary, partition int, offset long, timestamp timestamp")
    assert _from_kafka(rows, keyed=True).first().message_key == "k1"
    assert "message_key" not in _from_kafka(rows).columns
