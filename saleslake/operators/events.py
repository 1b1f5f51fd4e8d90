"""From till lines to Bronze rows: assemble, encode, decode, enrich.

All functions are ``DataFrame -> DataFrame`` and work on batch and streaming input alike.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.functions.sales import (
    TEXT_FIELDS,
    all_null,
    clock,
    day_key,
    encode_sale,
    fields_not_text,
    format_sold_at,
    only_sale,
    parse_sold_at,
    sale_candidates,
)
from saleslake.operators.joins import lookup_join
from saleslake.schemas import ASSEMBLED_SALE, BRONZE_FIELDS, SALE_FIELDS


def assemble(lines: DataFrame, customers: DataFrame, products: DataFrame,
             **join_options) -> DataFrame:
    """Flat sale records from till order lines.

    Each line takes its customer's name, country and segment and its product's name and
    category; a line whose customer or product is null or unknown is left out.  Repeated
    lines stay repeated.  ``amount`` is unit price times quantity; ``sold_at`` becomes UTC
    text to the second.  Joins follow ``lookup_join``: broadcast when a dimension is proven
    small, else a shuffle join with the hot customers split off.
    """
    cust = customers.select("customer_id", "customer_name", "country", "segment")
    prod = products.select("product_id", "product_name", "category")
    facts = lines.select("sale_id", "customer_id", "product_id", "sold_at", "quantity",
                         "unit_price")
    joined = lookup_join(lookup_join(facts, prod, "product_id", **join_options),
                         cust, "customer_id", **join_options)
    return joined.select(
        F.col("sale_id").cast("bigint"),
        F.col("customer_id").cast("bigint"),
        F.col("product_id").cast("bigint"),
        format_sold_at("sold_at").alias("sold_at"),
        F.col("quantity").cast("int"),
        (F.col("unit_price") * F.col("quantity")).cast("double").alias("amount"),
        "customer_name", "product_name", "category", "country", "segment",
    ).select(*[f.name for f in ASSEMBLED_SALE.fields])


def orphan_lines(lines: DataFrame, customers: DataFrame, products: DataFrame,
                 **join_options) -> DataFrame:
    """Distinct order lines that assembly leaves out, with the reason.

    ``reason`` is ``customer`` (customer id null or unknown), ``product`` (product unknown)
    or ``customer_and_product``.  Identical repeated lines count once.
    """
    known_c = customers.select("customer_id", F.lit(True).alias("_has_customer"))
    known_p = products.select("product_id", F.lit(True).alias("_has_product"))
    facts = lines.select("sale_id", "customer_id", "product_id")
    flagged = lookup_join(lookup_join(facts, known_p, "product_id", how="left", **join_options),
                          known_c, "customer_id", how="left", **join_options)
    no_c = F.col("_has_customer").isNull()
    no_p = F.col("_has_product").isNull()
    reason = (F.when(no_c & no_p, "customer_and_product")
              .when(no_c, "customer").otherwise("product"))
    # Rows sharing a sale id are copies of one line, so whole-row distinct keeps one each.
    return (flagged.where(no_c | no_p)
            .select("sale_id", "customer_id", "product_id", reason.alias("reason"))
            .distinct())


def encode(sales: DataFrame) -> DataFrame:
    """One JSON message (``value``) per sale, in the layout the ingestion job decodes."""
    return sales.select(encode_sale(*SALE_FIELDS).alias("value"))


def decode(messages: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """The eleven typed sale fields of every message; malformed messages become null rows.

    The payload is parsed once into its own column; the single sale is then spread into
    columns by ``inline`` over a one-element array, which yields exactly one row per
    message (all null for an undecodable one).  The generator node also keeps later
    filters on decoded fields (such as "has an event time") above the parse, so no payload
    is parsed twice.
    """
    parsed = messages.select(*keep, sale_candidates(value).alias("_sales"),
                             fields_not_text(value).alias("_not_text"))
    rows = parsed.select(*keep, "_not_text", F.inline(F.array(only_sale("_sales"))))
    text = lambda name: F.when(~F.coalesce(F.array_contains("_not_text", name), F.lit(False)), F.col(name))
    return rows.select(*keep, *[text(n).alias(n) if n in TEXT_FIELDS else n for n in SALE_FIELDS])


def enrich(sales: DataFrame, ingested_at: datetime | Column | None = None) -> DataFrame:
    """Bronze rows: add ``event_time`` (parsed ``sold_at``), ``ingested_at`` and ``sale_day``.

    ``ingested_at`` is the processing clock: a fixed instant for reproducible runs, else
    the query's current time (one value per micro-batch in a stream).
    """
    return sales.withColumns({
        "event_time": parse_sold_at("sold_at"),
        "ingested_at": clock(ingested_at),
        "sale_day": day_key("sold_at"),
    })


def to_bronze(messages: DataFrame, ingested_at: datetime | Column | None = None) -> DataFrame:
    """Decode and enrich: one Bronze row per message, none filtered or de-duplicated."""
    return enrich(decode(messages), ingested_at).select(*BRONZE_FIELDS)


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that can never reach Silver, with the reason; Bronze keeps them all the same.

    ``not_a_sale``: nothing decodes (null, empty, non-JSON, non-object or empty payloads).
    ``bad_sold_at``: a sale whose ``sold_at`` is missing or unreadable.
    """
    keep = ("msg_partition", "msg_offset", "published_at", "value")
    rows = decode(messages, keep=keep).withColumn("_event_time", parse_sold_at("sold_at"))
    reason = F.when(all_null(*SALE_FIELDS), "not_a_sale").otherwise("bad_sold_at")
    return rows.where(F.col("_event_time").isNull()).select(*keep, reason.alias("reason"))


def without_retries(messages: DataFrame) -> DataFrame:
    """Keyed messages without the copies a producer sent again.

    Messages with the same key and the same payload are one sale.  A message without a key is
    told apart by its topic position and always stays.
    """
    unkeyed = F.col("message_key").isNull()
    return (messages.withColumns({
        "_payload": F.sha2("value", 256),
        "_partition": F.when(unkeyed, F.col("msg_partition")),
        "_offset": F.when(unkeyed, F.col("msg_offset")),
    }).dropDuplicates(["message_key", "_payload", "_partition", "_offset"])
        .drop("_payload", "_partition", "_offset"))
