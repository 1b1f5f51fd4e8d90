"""Reports on generated rows with nulls, repeated keys and tied amounts, against plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from saleslake.operators import reports
from saleslake.operators.windows import customer_windows
from saleslake.schemas import BRONZE

START = datetime(2025, 6, 2)


def maybe(values):
    return st.one_of(st.none(), st.sampled_from(values))


row = st.tuples(
    maybe([1, 2, 3]),                                  # customer_id
    maybe(["Ana", "ana", "Ben"]),                      # customer_name
    maybe(["FR", "UK"]),                               # country
    maybe(["Premium", "Standard"]),                    # segment
    st.integers(min_value=0, max_value=200),           # seconds after START, a few minutes
    st.one_of(st.none(), st.sampled_from([100.0, 500.0, 501.0, 900.0])),  # amount
)


def _nulls_first(value):
    return (value is not None, value if value is not None else "")


def _silver(rows):
    groups = defaultdict(list)
    for cust, name, country, segment, seconds, amount in rows:
        minute = START + timedelta(minutes=seconds // 60)
        groups[(minute, cust, name, country, segment)].append(amount)
    out = []
    for (minute, cust, name, country, segment), amounts in groups.items():
        known = [a for a in amounts if a is not None]
        out.append({"window_start": minute, "customer_id": cust, "customer_name": name,
                    "country": country, "segment": segment, "purchases": len(amounts),
                    "total_spend": sum(known) if known else None,
                    "avg_basket": sum(known) / len(known) if known else None,
                    "is_loyal": len(amounts) >= 2})
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=60))
def test_reports_match_plain_python(spark, rows):
    bronze = spark.createDataFrame(
        [(i, c, 1, None, 1, a, n, "p", "k", co, s, START + timedelta(seconds=sec), START, None)
         for i, (c, n, co, s, sec, a) in enumerate(rows)], BRONZE)
    silver = customer_windows(bronze).cache()
    want = _silver(rows)

    market = defaultdict(list)
    for w in want:
        market[(w["country"], w["segment"])].append(w["total_spend"])
    revenue = {k: (sum(v for v in vs if v is not None) if any(v is not None for v in vs)
                   else None) for k, vs in market.items()}
    top = sorted(revenue.items(), key=lambda kv: (kv[1] is None, -(kv[1] or 0),
                                                   _nulls_first(kv[0][0]), _nulls_first(kv[0][1])))
    assert [tuple(r) for r in reports.top_revenue(silver).collect()] == \
        [(c, s, v) for (c, s), v in top[:10]]

    buyers = defaultdict(lambda: [None, 0])
    for w in want:
        b = buyers[(w["customer_name"], w["country"])]
        if w["total_spend"] is not None:
            b[0] = w["total_spend"] if b[0] is None else max(b[0], w["total_spend"])
        b[1] += w["purchases"]
    once = [(k, v) for k, v in buyers.items() if v[1] == 1 and v[0] is not None and v[0] > 500]
    once.sort(key=lambda kv: (-kv[1][0], _nulls_first(kv[0][0]), _nulls_first(kv[0][1])))
    assert [tuple(r) for r in reports.one_time_buyers(silver).collect()] == \
        [(n, c, v[0], v[1]) for (n, c), v in once[:5]]

    totals = reports.totals(silver).first()
    baskets = [w["avg_basket"] for w in want if w["avg_basket"] is not None]
    assert totals.windows == len(want)
    assert totals.sales == sum(w["purchases"] for w in want)
    if baskets:
        assert abs(totals.avg_basket - sum(baskets) / len(baskets)) <= 0.005 + 1e-9
    else:
        assert totals.avg_basket is None
    silver.unpersist()
