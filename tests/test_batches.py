"""Tables whose days are merged and corrected while streams write and read them."""

from __future__ import annotations

import tempfile
from datetime import datetime
from pathlib import Path

import pytest
from saleslake.sources.batches import bronze_batches
from saleslake.streaming import AVAILABLE_NOW, run_until_done, start_bronze

MESSAGES = "msg_partition int, msg_offset bigint, value string, published_at timestamp"


@pytest.fixture
def run():
    return tempfile.mkdtemp(prefix="batches-")


def ingest(spark, run, n, values):
    """Deliver made-up messages and run the Bronze stream over them."""
    spark.createDataFrame([(0, i, v, None) for i, v in enumerate(values)], MESSAGES).repartition(3) \
        .write.parquet(f"{run}/landing/{n}")
    source = spark.readStream.schema(MESSAGES).parquet(f"{run}/landing/*")
    table = bronze_batches(f"{run}/bronze").create(spark)
    run_until_done(start_bronze(source, table, f"{run}/ck-bronze", datetime(2024, 3, 9), trigger=AVAILABLE_NOW))
    return table


def sale(k, time="2024-03-01 10:00:00"):
    return f'{{"sale_id":{k},"customer_id":{k % 3},"sold_at":"{time}","amount":1.5}}'


def test_broken_off_merge_leaves_the_table_complete(spark, run, monkeypatch):
    ingest(spark, run, 1, [sale(k, f"2024-03-0{k % 4 + 1} 10:00:00") for k in range(20)])
    bronze = ingest(spark, run, 2, [sale(k, f"2024-03-0{k % 4 + 1} 10:00:00") for k in range(20)])
    put, done = bronze.replace_days.__globals__["Folders"].put, []

    def breaks(self, source, target):
        if done:
            raise OSError("made-up failure after the first day")
        done.append(put(self, source, target))

    monkeypatch.setattr("saleslake.sources.batches.Folders.put", breaks)
    with pytest.raises(OSError):
        bronze.merge(spark)
    monkeypatch.undo()
    count = lambda: sorted(r[1] for r in bronze.read(spark).groupBy("sale_id").count().collect())
    assert count() == [2] * 20
    bronze.merge(spark)
    assert count() == [2] * 20 and {r.files for r in bronze.files(spark).collect()} == {1}


def test_repeated_micro_batch_is_written_once(spark, run):
    bronze = ingest(spark, run, 1, [sale(1), sale(2)])
    # As if the job had been lost after writing the batch and before recording it.
    for file in (".0.crc", "0"):
        Path(f"{run}/ck-bronze/commits/{file}").unlink()
    ingest(spark, run, 2, [sale(3)])
    assert sorted(r.sale_id for r in bronze.read(spark).collect()) == [1, 2, 3]
    with pytest.raises(ValueError, match="another checkpoint"):
        bronze.append_stream(bronze.stream(spark), f"{run}/ck-new")
