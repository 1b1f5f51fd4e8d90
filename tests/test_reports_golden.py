"""Silver and the dashboard reports on seven hand-made sales with known answers."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from saleslake.operators import reports
from saleslake.operators.windows import customer_windows
from saleslake.schemas import BRONZE

# Made-up sales on 2024-03-01 covering the report boundaries: a window edge at 10:01:00,
# a sale of exactly 500, two customers sharing a name, one sale an hour later.
SALES = [
    (1, 1, "Ana", "FR", "Premium", "10:00:05", 1, 100.0),
    (2, 1, "Ana", "FR", "Premium", "10:00:59", 2, 300.0),
    (3, 1, "Ana", "FR", "Premium", "10:01:00", 1, 50.0),
    (4, 2, "Ben", "FR", "Standard", "10:00:10", 1, 500.0),
    (5, 3, "Cy", "UK", "Premium", "10:01:30", 3, 501.0),
    (6, 4, "Dee", "US", "Standard", "10:02:00", 1, 900.0),
    (7, 5, "Dee", "US", "Standard", "11:00:00", 1, 700.0),
]


def bronze_rows(spark, extra=()):
    rows = []
    for sale_id, cust, name, country, segment, time, qty, amount in [*SALES, *extra]:
        sold_at = f"2024-03-01 {time}" if time else None
        event_time = datetime.fromisoformat(sold_at) if sold_at else None
        rows.append((sale_id, cust, 1, sold_at, qty, amount, name, "p", "c", country, segment,
                     event_time, datetime(2024, 3, 2), sold_at[:10] if sold_at else None))
    return spark.createDataFrame(rows, BRONZE)


@pytest.fixture(scope="module")
def silver(spark):
    return customer_windows(bronze_rows(spark)).cache()


def test_silver_rows(silver):
    rows = silver.collect()
    assert len(rows) == 6
    loyal = [r for r in rows if r.is_loyal]
    assert len(loyal) == 1
    r = loyal[0]
    assert (r.customer_id, r.window_start, r.total_quantity, r.total_spend, r.purchases,
            r.avg_basket) == (1, datetime(2024, 3, 1, 10, 0), 3, 400.0, 2, 200.0)
    assert all(r.window_end == r.window_start.replace(minute=r.window_start.minute + 1)
               for r in rows if r.window_start.minute < 59)


def test_top_revenue(silver):
    got = [tuple(r) for r in reports.top_revenue(silver).collect()]
    assert got == [("US", "Standard", 1600.0), ("UK", "Premium", 501.0),
                   ("FR", "Standard", 500.0), ("FR", "Premium", 450.0)]


def test_recent_trend_cut_off_is_inclusive(silver):
    got = [tuple(r) for r in reports.recent_trend(silver, datetime(2024, 3, 2, 10, 1)).collect()]
    assert got == [(datetime(2024, 3, 1, 10, 1), 551.0, 2), (datetime(2024, 3, 1, 10, 2), 900.0, 1),
                   (datetime(2024, 3, 1, 11, 0), 700.0, 1)]


def test_hourly_trend_filters_before_bucketing(silver):
    got = [tuple(r) for r in reports.hourly_trend(silver, datetime(2024, 3, 2, 10, 1)).collect()]
    assert got == [(datetime(2024, 3, 1, 10), 1451.0, 3), (datetime(2024, 3, 1, 11), 700.0, 1)]


def test_loyalty_rate_counts_rows(silver):
    got = [tuple(r) for r in reports.loyalty_rate(silver).collect()]
    assert got == [("Premium", 3, 1, 33.33), ("Standard", 3, 0, 0.0)]


def test_one_time_buyers_excludes_500_and_merges_namesakes(silver):
    assert [tuple(r) for r in reports.one_time_buyers(silver).collect()] == [("Cy", "UK", 501.0, 1)]


def test_totals_mean_of_means(silver):
    assert tuple(reports.totals(silver).first()) == (6, 7, 3051.0, 475.17)


def test_totals_of_empty_silver(spark, silver):
    assert tuple(reports.totals(silver.limit(0)).first()) == (0, None, None, None)


def test_null_keys_and_amounts(spark):
    """A null name is its own group, a null amount counts as a purchase without spend and a
    row without event time is left out."""
    odd = [(8, 6, None, "FR", None, "10:00:01", None, None),
           (9, 6, None, "FR", None, "10:00:02", 2, 20.0),
           (10, 7, "Eve", "FR", "Premium", None, 1, 10.0)]
    silver = customer_windows(bronze_rows(spark, odd))
    row = silver.where(F.col("customer_id") == 6).first()
    assert (row.customer_name, row.segment, row.purchases, row.total_quantity, row.total_spend,
            row.avg_basket, row.is_loyal) == (None, None, 2, 2, 20.0, 20.0, True)
    assert silver.where(F.col("customer_id") == 7).count() == 0
    assert silver.agg(F.sum("purchases")).first()[0] == len(SALES) + 2


def test_daily_windows_align_to_utc_days(spark):
    silver = customer_windows(bronze_rows(spark), size="1 day")
    starts = {r.window_start for r in silver.collect()}
    assert starts == {datetime(2024, 3, 1)}


def test_sliding_windows_count_each_row_twice(spark):
    silver = customer_windows(bronze_rows(spark), size="10 minutes", slide="5 minutes")
    assert silver.agg(F.sum("purchases")).first()[0] == 2 * len(SALES)
