"""Decoding, enrichment, encoding and assembly on hand-made and generated rows."""

from __future__ import annotations

import json
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from saleslake.operators import events
from saleslake.plans import ingest
from saleslake.schemas import ASSEMBLED_SALE, SALE_FIELDS

FIXED = datetime(2024, 3, 5)


def bronze_of(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    return events.to_bronze(df, FIXED).collect()


def test_bad_messages_each_give_one_row(spark):
    # Made-up malformed payloads, as a broken producer or a proxy error page would send.
    bad = ["not json", "{}", "", None, "[]", "null", "<html>502</html>", '{"sale_id": 41, "cu',
           '{"sale_id":1}}', '{"sale_id":1} trailing', '[{"sale_id":1}]',
           '{"sale_id":1},{"sale_id":2}', "{'sale_id':1}", '{"amount":NaN}', '42', '"text"']
    rows = bronze_of(spark, bad)
    assert len(rows) == len(bad)
    for r in rows:
        assert all(r[f] is None for f in SALE_FIELDS)
        assert r.event_time is None and r.sale_day is None and r.ingested_at == FIXED


def test_field_level_dirt(spark):
    values = [
        '{"sale_id":1,"sold_at":"oops"}',
        '{"sale_id":2,"sold_at":"2024-03-01 10:00:00","quantity":"x","amount":5}',
        '{"sale_id":3000000000,"sold_at":"2024-03-01 10:00:00"}',
        '{"sale_id":4,"sold_at":"2024-03-01 10:00:00","extra":1,"category":"Éclairage"}',
        '{"sale_id":5,"sold_at":"2024-03-01T23:30:00-02:00"}',
        '{"sale_id":6,"sold_at":"2024-02-30 10:00:00","amount":"7.5"}',
        '{"sale_id":7,"sold_at":"2024-03-01 10:00:00","customer_name":"Caf\\u00e9"}',
    ]
    r = bronze_of(spark, values)
    assert (r[0].event_time, r[0].sale_day) == (None, "oops")
    assert (r[1].quantity, r[1].amount, r[1].event_time) == (None, 5.0, datetime(2024, 3, 1, 10))
    assert (r[2].sale_id, r[2].amount, r[2].event_time) == (None, None, datetime(2024, 3, 1, 10))
    assert r[3].category == "Éclairage"
    assert (r[4].event_time, r[4].sale_day) == (datetime(2024, 3, 2, 1, 30), "2024-03-01")
    assert (r[5].event_time, r[5].amount, r[5].sale_day) == (None, None, "2024-02-30")
    assert r[6].customer_name == "Café"


def test_quarantine_reasons(spark):
    # Made-up topic rows: two undecodable payloads, a bad sale time and a good sale.
    msgs = spark.createDataFrame(
        [(0, 1, "not json", FIXED), (0, 2, '{"x":1}', FIXED),
         (0, 3, '{"sale_id":1,"sold_at":"N/A"}', FIXED),
         (0, 4, '{"sale_id":2,"sold_at":"2024-03-01 10:00:00"}', FIXED)],
        "msg_partition int, msg_offset bigint, value string, published_at timestamp")
    got = {(r.msg_offset, r.reason) for r in events.quarantine(msgs).collect()}
    assert got == {(1, "not_a_sale"), (2, "not_a_sale"), (3, "bad_sold_at")}


names = st.one_of(st.none(), st.text(max_size=30))
ids = st.one_of(st.none(), st.integers(min_value=-(2**40), max_value=2**40))
sales = st.tuples(ids, ids, ids, st.one_of(st.none(), st.text(max_size=20)),
                  st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
                  st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False)),
                  names, names, names, names, names)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(sales, min_size=1, max_size=40))
def test_encode_then_decode_round_trips(spark, rows):
    df = spark.createDataFrame(rows, ASSEMBLED_SALE)
    back = events.decode(events.encode(df)).collect()
    for original, decoded in zip(rows, back):
        want = list(original)
        for i in range(3):
            if want[i] is not None and not -(2**31) <= want[i] < 2**31:
                want[i] = None
        assert tuple(decoded) == tuple(want)


def test_published_messages_decode_to_the_assembled_sales(spark, tables):
    assembled = ingest.sales_assemble(spark, tables)
    published = ingest.sales_publish(spark, tables)
    decoded = events.decode(published)
    narrow = assembled.select(*[
        F.when(F.col(c).between(-(2**31), 2**31 - 1), F.col(c)).cast("int").alias(c)
        if c in ("sale_id", "customer_id", "product_id") else F.col(c) for c in SALE_FIELDS])
    assert decoded.exceptAll(narrow).count() == 0
    assert narrow.exceptAll(decoded).count() == 0
    sample = json.loads(published.first().value)
    assert set(sample) <= set(SALE_FIELDS)


def test_assembly_keeps_repeats_and_drops_unknown_ids(spark):
    lines = spark.createDataFrame(
        [(1, 10, 100, FIXED, 2, 3.0), (1, 10, 100, FIXED, 2, 3.0), (2, None, 100, FIXED, 1, 1.0),
         (3, 11, 100, FIXED, 1, 1.0), (4, 10, 999, FIXED, None, 1.0)],
        "sale_id bigint, customer_id bigint, product_id bigint, sold_at timestamp, "
        "quantity int, unit_price double")
    customers = spark.createDataFrame([(10, " Ana ", "FR", "Consumer", FIXED)],
                                      "customer_id bigint, customer_name string, country string, "
                                      "segment string, signed_up_at timestamp")
    products = spark.createDataFrame([(100, "Lamp", "Maison & Déco"), (999, "Pen", None)],
                                     "product_id bigint, product_name string, category string")
    got = sorted(tuple(r) for r in events.assemble(lines, customers, products).collect())
    assert got == [
        (1, 10, 100, "2024-03-05 00:00:00", 2, 6.0, " Ana ", "Lamp", "Maison & Déco", "FR",
         "Consumer"),
        (1, 10, 100, "2024-03-05 00:00:00", 2, 6.0, " Ana ", "Lamp", "Maison & Déco", "FR",
         "Consumer"),
        (4, 10, 999, "2024-03-05 00:00:00", None, None, " Ana ", "Pen", None, "FR", "Consumer"),
    ]
    orphans = {tuple(r) for r in events.orphan_lines(lines, customers, products).collect()}
    assert orphans == {(2, None, 100, "customer"), (3, 11, 100, "customer")}
