"""Joining sales to dimension tables without letting one hot key stall a task.

A dimension is keyed uniquely (one row per key).  Two physical strategies:

* **Broadcast** when the dimension is proven small: counting at most
  ``max_broadcast_rows`` + 1 rows is the check (500,000 customer rows is about 50 MB), so
  the broadcast never grows with the data unchecked.
* **Shuffle join with salted hot keys** otherwise.  Keys holding at least ``hot_share`` of
  the fact rows are found first (at most ``1 / hot_share`` of them, so a broadcast of
  them is bounded).  Fact rows of a hot key are spread over ``salts`` values and the
  dimension row of each hot key is copied once per value; every other key keeps salt 0.
  One shuffle join on (key, salt) then gives no task more than about ``hot_share`` of the
  distinct rows, and the fact table is read once for it.  Identical repeated rows share a
  salt; adaptive execution's skew-join split covers a key whose copies alone are huge.

Only a batch fact side can be counted.  A streaming fact side uses the broadcast when the
dimension passes the check and a plain shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 500_000
DEFAULT_HOT_SHARE = 0.01
DEFAULT_SALTS = 64


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has at most ``rows`` rows.

    The count stops at ``rows + 1`` and, with no column needed, a Parquet scan answers it
    from row counts instead of reading values.
    """
    return df.limit(rows + 1).count() <= rows


def hot_keys(fact: DataFrame, key: str, share: float) -> DataFrame:
    """The non-null keys holding at least ``share`` of the fact rows (at most ``1/share``)."""
    total = fact.select(F.count(F.lit(1)))
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(share) * total.scalar()).select(key)


def lookup_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                hot_share: float = DEFAULT_HOT_SHARE, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Join ``fact`` to a uniquely keyed ``dim`` on ``key`` (``inner`` or ``left``).

    The result has the key, the fact's other columns and the dimension's other columns; a
    null or unmatched key keeps the fact row under ``left`` and drops it under ``inner``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type: {how}")
    if has_at_most(dim, max_broadcast_rows):
        return fact.join(F.broadcast(dim), key, how)
    if fact.isStreaming:
        return fact.join(dim, key, how)
    hot = F.broadcast(hot_keys(fact, key, hot_share).withColumn("_hot", F.lit(True)))
    # A hash of the whole fact row spreads a hot key's distinct rows evenly over the salts;
    # it is deterministic, so a recomputed task sends every row where it went before.
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salts)).cast("int")
    salted_fact = (fact.join(hot, key, "left")
                   .withColumn("_salt", F.when(F.col("_hot"), spread).otherwise(F.lit(0)))
                   .drop("_hot"))
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(
        F.array(F.lit(0)))
    salted_dim = (dim.join(hot, key, "left")
                  .withColumn("_salt", F.explode(copies))
                  .drop("_hot"))
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")
