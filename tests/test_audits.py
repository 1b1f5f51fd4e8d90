"""Audits and estimates against brute-force answers, and the shape of the plans."""

from __future__ import annotations

import contextlib
import io
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from saleslake.operators import approx, quality
from saleslake.operators.joins import lookup_join
from saleslake.plans import audits, dashboard


def test_offset_gaps_across_blocks(spark):
    rng = random.Random(7)
    present = {p: sorted(rng.sample(range(200), 120)) for p in range(3)}
    present[3] = list(range(50, 60))
    rows = [(p, o, "v", None) for p, offs in present.items() for o in offs]
    msgs = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, value string, "
                                       "published_at timestamp")
    want = {(p, a + 1, b - 1, b - a - 1) for p, offs in present.items()
            for a, b in zip(offs, offs[1:]) if b > a + 1}
    got = {tuple(r) for r in quality.offset_gaps(msgs, block=8).collect()}
    assert got == want


def test_hot_key_split_join_equals_plain_join(spark):
    facts = spark.createDataFrame([(k % 5 if i % 3 else 1, i) for i, k in enumerate(range(300))]
                                  + [(None, 999), (42, 1000)], "k bigint, v bigint")
    dim = spark.createDataFrame([(k, f"n{k}") for k in range(5)], "k bigint, name string")
    for how in ("inner", "left"):
        split = lookup_join(facts, dim, "k", how=how, max_broadcast_rows=0, hot_share=0.2)
        plain = facts.join(dim, "k", how)
        assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


def test_distinct_customers_within_five_percent(spark, tables):
    bronze = spark.read.parquet(f"{tables}/bronze_sales.parquet")
    est = approx.distinct_customers_daily(bronze)
    exact = (bronze.where("event_time IS NOT NULL AND customer_id IS NOT NULL")
             .groupBy(F.to_date("event_time").alias("day"))
             .agg(F.countDistinct("customer_id").alias("exact")))
    rows = est.join(exact, "day", "full_outer").collect()
    assert rows and all(abs(r.customers - r.exact) <= 0.05 * r.exact for r in rows)


@pytest.mark.parametrize("job,value,probs", [
    ("approx_basket_quantiles", "amount", {"p50": 0.5, "p90": 0.9}),
    ("approx_ingest_delay_quantiles", "delay", {"p50": 0.5, "p99": 0.99}),
])
def test_quantiles_within_one_percent_of_rank(spark, tables, job, value, probs):
    bronze = spark.read.parquet(f"{tables}/bronze_sales.parquet").where("event_time IS NOT NULL")
    if value == "delay":
        key = F.to_date("event_time").alias("day")
        vals = bronze.select(key, ((F.unix_micros("ingested_at") - F.unix_micros("event_time"))
                                   / 1e6).alias("v"))
        group = "day"
    else:
        vals = bronze.where("amount IS NOT NULL").select("segment", F.col("amount").alias("v"))
        group = "segment"
    groups: dict = {}
    for r in vals.collect():
        groups.setdefault(r[0], []).append(r.v)
    for r in getattr(audits, job)(spark, tables).collect():
        data = sorted(groups[r[group]])
        n = len(data)
        for col, p in probs.items():
            lo = sum(1 for x in data if x < r[col])
            hi = sum(1 for x in data if x <= r[col])
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_heavy_customers_exact(spark, tables):
    bronze = spark.read.parquet(f"{tables}/bronze_sales.parquet")
    n = bronze.count()
    exact = {(r.customer_id, r["count"]) for r in bronze.groupBy("customer_id").count().collect()
             if r["count"] >= 0.01 * n}
    got = {(r.customer_id, r.rows) for r in approx.heavy_customers(bronze).collect()}
    assert got == exact


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_top_k_is_not_a_full_sort(spark, tables):
    assert "TakeOrderedAndProject" in _plan(dashboard.report_top_revenue(spark, tables))


def test_assembly_is_the_same_on_the_salted_path(spark, tables):
    from saleslake.operators import events
    lines = spark.read.parquet(f"{tables}/order_lines.parquet")
    customers = spark.read.parquet(f"{tables}/customer_profiles.parquet")
    products = spark.read.parquet(f"{tables}/product_catalog.parquet")
    for op in (events.assemble, events.orphan_lines):
        small = op(lines, customers, products)
        salted = op(lines, customers, products, max_broadcast_rows=0)
        assert small.exceptAll(salted).count() == 0 and salted.exceptAll(small).count() == 0


def test_repeated_rows_is_exact(spark):
    rows = [("a", 1), ("a", 1), ("b", None), ("b", None), ("b", 2), (None, None), (None, None),
            ("c", 3)]
    df = spark.createDataFrame(rows, "x string, y int")
    want = sorted([r for r in df.collect() if rows.count(tuple(r)) >= 2], key=str)
    assert sorted(quality.repeated_rows(df, ["x", "y"]).collect(), key=str) == want
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        assert sorted(quality.repeated_rows(df, ["x", "y"]).collect(), key=str) == want
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.dictionaries(st.integers(0, 3), st.sets(st.integers(0, 300), min_size=1, max_size=80),
                       min_size=1, max_size=4),
       st.sampled_from([1, 2, 3, 8, 64, 1 << 16]))
def test_offset_gaps_any_blocks(spark, present, block):
    rows = [(p, o, "v", None) for p, offs in present.items() for o in offs]
    msgs = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, value string, "
                                       "published_at timestamp")
    want = set()
    for p, offs in present.items():
        ordered = sorted(offs)
        want |= {(p, a + 1, b - 1, b - a - 1) for a, b in zip(ordered, ordered[1:]) if b > a + 1}
    assert {tuple(r) for r in quality.offset_gaps(msgs, block=block).collect()} == want
