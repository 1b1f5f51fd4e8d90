"""Audits of the topic and of Bronze: duplicates, offset gaps, lateness, day keys, drift.

Audits only read; none changes a table.  Each is a distributed aggregation: no audit sorts a
whole topic partition or customer in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.sales import all_null, parse_sold_at, utc_day_text
from saleslake.operators.events import decode
from saleslake.operators.joins import lookup_join
from saleslake.schemas import BRONZE_FIELDS, SALE_FIELDS

# Offsets are checked in blocks of this many consecutive offsets, so a sort never holds
# more than one block, however large a topic partition grows.
OFFSET_BLOCK = 1 << 16

# Lateness buckets of a message (arrival minus sale time), left-closed, in order.
LATENESS_BUCKETS = ("early", "0-10s", "10s-10m", "10m-1h", "1h-1d", "1d+")


def _unpivot_counts(row: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    """Turn a one-row frame of counts into one (label, value) row per named count."""
    return row.unpivot([], names, label, value)


def repeated_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """The rows of ``df`` whose values in ``cols`` occur two or more times (nulls equal).

    Repeats are usually rare, so whole rows are not shuffled to find them: first only a
    128-bit hash of ``cols`` is counted (a map-side combined aggregate of 16 bytes a row),
    then the rows whose hash repeats are picked out by a semi-join, which adaptive
    execution turns into a broadcast when the repeated hashes measure small.  Grouping
    the picked rows on the real values keeps the result exact whatever the hash collides on.
    """
    values = [F.col(c) for c in cols]
    hashed = df.withColumns({"_h1": F.xxhash64(*values), "_h2": F.xxhash64(F.lit(1), *values)})
    repeated = (hashed.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= 2).select("_h1", "_h2"))
    return hashed.join(repeated, ["_h1", "_h2"], "left_semi").drop("_h1", "_h2")


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payload texts delivered two or more times, with copies and first and last arrival."""
    rows = messages.where(F.col("value").isNotNull()).select("value", "published_at")
    return (repeated_rows(rows, ["value"])
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("published_at").alias("first_published_at"),
                 F.max("published_at").alias("last_published_at"))
            .where(F.col("copies") >= 2))


def offset_gaps(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Missing offset ranges per topic partition: ``[gap_start, gap_end]`` and ``missing``.

    Offsets are sorted only within blocks of ``block`` consecutive offsets; gaps that cross
    a block boundary are found from each block's first and last offset.  Offsets before
    the first present one are not gaps.
    """
    present = (messages.select("msg_partition", "msg_offset")
               .where(F.col("msg_offset").isNotNull())
               .withColumn("_block", F.expr(f"msg_offset div {int(block)}")))
    within = Window.partitionBy("msg_partition", "_block").orderBy("msg_offset")
    inner = (present.withColumn("_prev", F.lag("msg_offset").over(within))
             .where(F.col("msg_offset") > F.col("_prev") + 1)
             .select("msg_partition", F.col("_prev").alias("a"), F.col("msg_offset").alias("b")))
    bounds = present.groupBy("msg_partition", "_block").agg(
        F.min("msg_offset").alias("_first"), F.max("msg_offset").alias("_last"))
    across = Window.partitionBy("msg_partition").orderBy("_block")
    outer = (bounds.withColumn("_prev", F.lag("_last").over(across))
             .where(F.col("_first") > F.col("_prev") + 1)
             .select("msg_partition", F.col("_prev").alias("a"), F.col("_first").alias("b")))
    return inner.unionByName(outer).select(
        "msg_partition",
        (F.col("a") + 1).alias("gap_start"),
        (F.col("b") - 1).alias("gap_end"),
        (F.col("b") - F.col("a") - 1).alias("missing"),
    )


def lateness_histogram(messages: DataFrame) -> DataFrame:
    """How late messages arrive after their sale time, in six fixed buckets (all present)."""
    rows = decode(messages, keep=("published_at",)) \
        .select("published_at", parse_sold_at("sold_at").alias("event_time")) \
        .where(F.col("event_time").isNotNull() & F.col("published_at").isNotNull())
    late = F.unix_micros("published_at") - F.unix_micros("event_time")
    second, minute, hour = 1_000_000, 60_000_000, 3_600_000_000
    bucket = (F.when(late < 0, "early").when(late < 10 * second, "0-10s")
              .when(late < 10 * minute, "10s-10m").when(late < hour, "10m-1h")
              .when(late < 24 * hour, "1h-1d").otherwise("1d+"))
    counts = rows.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("messages"))
    spark = messages.sparkSession
    domain = spark.createDataFrame([(b, i) for i, b in enumerate(LATENESS_BUCKETS)],
                                   "bucket string, _order int")
    full = domain.join(counts, "bucket", "left").fillna(0, ["messages"])
    # The total is summed over the six bucket rows, so the messages are decoded only once.
    total = F.sum("messages").over(Window.partitionBy())
    return (full.select("bucket", "messages",
                        F.try_divide(F.col("messages").cast("double"), total).alias("share"),
                        "_order")
            .orderBy("_order").drop("_order"))


def day_partition_counts(bronze: DataFrame) -> DataFrame:
    """Per day key (exact text, null a value): rows, rows with an event time, and rows whose
    event time falls on another UTC day than the key."""
    timed = F.col("event_time").isNotNull()
    other = timed & ~utc_day_text("event_time").eqNullSafe(F.col("sale_day"))
    return bronze.groupBy("sale_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(timed).alias("with_event_time"),
        F.count_if(other).alias("other_day"),
    )


def quality_report(bronze: DataFrame) -> DataFrame:
    """One failing-row count per data-quality check; all seven checks always present.

    ``exact_repeat`` counts rows beyond the first of each group of rows identical in all
    fourteen columns (nulls equal); only rows whose hash repeats reach its exact grouping.
    """
    timed = F.col("event_time").isNotNull()
    checks: dict[str, Column] = {
        "undecoded": all_null(*SALE_FIELDS),
        "no_event_time": ~timed,
        "day_mismatch": timed & ~utc_day_text("event_time").eqNullSafe(F.col("sale_day")),
        "no_customer": F.col("customer_id").isNull(),
        "no_amount": F.col("amount").isNull(),
        "non_positive_quantity": F.col("quantity").isNotNull() & (F.col("quantity") <= 0),
    }
    row_checks = bronze.agg(*[F.count_if(c).alias(n) for n, c in checks.items()])
    repeats = (repeated_rows(bronze, BRONZE_FIELDS)
               .groupBy(*BRONZE_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
               .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint")
                    .alias("exact_repeat")))
    return (_unpivot_counts(row_checks, list(checks), "check", "failing")
            .unionByName(_unpivot_counts(repeats, ["exact_repeat"], "check", "failing")))


def redeliveries(bronze: DataFrame) -> DataFrame:
    """Per UTC event day: rows, redelivered copies and the revenue the copies add to Silver.

    A redelivered copy is a row identical to another in every field but the arrival stamp
    (a producer retry, or a message read twice); every copy after the first counts.  Rows
    without an event time never reach Silver and are left out.  Only rows whose hash
    repeats are grouped on their full values.
    """
    fields = [c for c in BRONZE_FIELDS if c != "ingested_at"]
    timed = bronze.where(F.col("event_time").isNotNull()).select(*fields)
    copies = (repeated_rows(timed, fields)
              .groupBy(*fields).agg(F.count(F.lit(1)).alias("_n"))
              .groupBy(F.to_date("event_time").alias("day"))
              .agg(F.sum(F.col("_n") - 1).alias("redelivered"),
                   F.sum(F.col("amount") * (F.col("_n") - 1)).alias("redelivered_revenue")))
    per_day = timed.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"))
    return (per_day.join(copies, "day", "left")
            .select("day", "rows",
                    F.coalesce("redelivered", F.lit(0)).cast("bigint").alias("redelivered"),
                    "redelivered_revenue"))


def attribute_conflicts(bronze: DataFrame) -> DataFrame:
    """Customer ids whose (name, country, segment) differ between Bronze rows.

    Attributes are compared as exact text, null being a value.  Distinct triples are found
    per customer first (a map-side combined aggregation), so a hot customer costs no more
    than any other.
    """
    triples = (bronze.where(F.col("customer_id").isNotNull())
               .groupBy("customer_id", "customer_name", "country", "segment")
               .agg(F.count(F.lit(1)).alias("_rows")))
    return (triples.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("_rows").alias("rows"))
            .where(F.col("variants") >= 2))


def profile_drift(bronze: DataFrame, profiles: DataFrame, **join_options) -> DataFrame:
    """Bronze customer attributes against current profiles: mismatches per attribute.

    Over Bronze rows with a customer id: for name, country and segment, matched rows whose
    value differs (null-safe); for ``no_profile``, rows without a profile.  ``rows`` is the
    number of rows considered.
    """
    attrs = ("customer_name", "country", "segment")
    facts = bronze.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").cast("bigint").alias("customer_id"), *attrs)
    current = profiles.select(F.col("customer_id").cast("bigint").alias("customer_id"),
                              *[F.col(a).alias(f"_p_{a}") for a in attrs],
                              F.lit(True).alias("_known"))
    joined = lookup_join(facts, current, "customer_id", how="left", **join_options)
    known = F.col("_known").isNotNull()
    counts = joined.agg(
        *[F.count_if(known & ~F.col(a).eqNullSafe(F.col(f"_p_{a}"))).alias(a) for a in attrs],
        F.count_if(~known).alias("no_profile"),
        F.count(F.lit(1)).alias("rows"),
    )
    return (counts.unpivot(["rows"], [*attrs, "no_profile"], "attribute", "mismatched")
            .select("attribute", "mismatched", "rows"))
