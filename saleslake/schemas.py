"""Declared schemas of every relation the pipeline reads or writes.

Schemas are always declared, never inferred: a stream needs a fixed schema before its first
file arrives, an empty Parquet table carries none, and inference would read the day key
``sale_day`` as a date.  Every field is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# One sale as carried by a message: the eleven fields of the JSON payload.
SALE = _struct(
    ("sale_id", T.IntegerType()),
    ("customer_id", T.IntegerType()),
    ("product_id", T.IntegerType()),
    ("sold_at", T.StringType()),
    ("quantity", T.IntegerType()),
    ("amount", T.DoubleType()),
    ("customer_name", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("country", T.StringType()),
    ("segment", T.StringType()),
)
SALE_FIELDS = [f.name for f in SALE.fields]

# Bronze: the sale fields plus the parsed event time, the arrival stamp and the day key.
BRONZE = _struct(
    *[(f.name, f.dataType) for f in SALE.fields],
    ("event_time", T.TimestampType()),
    ("ingested_at", T.TimestampType()),
    ("sale_day", T.StringType()),
)
BRONZE_FIELDS = [f.name for f in BRONZE.fields]

# Bronze after the additive layout change: two trailing columns, null in older files.
BRONZE_EVOLVED = _struct(
    *[(f.name, f.dataType) for f in BRONZE.fields],
    ("channel", T.StringType()),
    ("currency", T.StringType()),
)
BRONZE_EVOLVED_FIELDS = [f.name for f in BRONZE_EVOLVED.fields]

# Silver: one row per (window, customer id, name, country, segment).
SILVER = _struct(
    ("window_start", T.TimestampType()),
    ("window_end", T.TimestampType()),
    ("customer_id", T.IntegerType()),
    ("customer_name", T.StringType()),
    ("country", T.StringType()),
    ("segment", T.StringType()),
    ("total_quantity", T.LongType()),
    ("total_spend", T.DoubleType()),
    ("purchases", T.LongType()),
    ("avg_basket", T.DoubleType()),
    ("is_loyal", T.BooleanType()),
)
SILVER_FIELDS = [f.name for f in SILVER.fields]
# Silver kept in one folder per UTC day of the window's start.
SILVER_BY_DAY = _struct(*[(f.name, f.dataType) for f in SILVER.fields], ("window_day", T.DateType()))
SILVER_KEY = ["window_start", "customer_id", "customer_name", "country", "segment"]

# A message as read from the sales topic (or a replay of it): position, payload, arrival.
MESSAGE = _struct(
    ("msg_partition", T.IntegerType()),
    ("msg_offset", T.LongType()),
    ("value", T.StringType()),
    ("published_at", T.TimestampType()),
)

# A message whose producer gives each sale a key and repeats it when it sends the sale again.
KEYED_MESSAGE = _struct(*[(f.name, f.dataType) for f in MESSAGE.fields], ("message_key", T.LongType()))

# A message kept out of Silver, as received, with the reason.
QUARANTINE = _struct(
    ("msg_partition", T.IntegerType()),
    ("msg_offset", T.LongType()),
    ("published_at", T.TimestampType()),
    ("value", T.StringType()),
    ("reason", T.StringType()),
)

# Till order lines and the two dimensions sale assembly joins them with.
ORDER_LINE = _struct(
    ("sale_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("sold_at", T.TimestampType()),
    ("quantity", T.IntegerType()),
    ("unit_price", T.DoubleType()),
)
# A till line with its store, from one delivered file per store and day.
STORE_LINE = _struct(
    ("store_id", T.LongType()),
    ("delivered_at", T.TimestampType()),
    *[(f.name, f.dataType) for f in ORDER_LINE.fields],
)
CUSTOMER_PROFILE = _struct(
    ("customer_id", T.LongType()),
    ("customer_name", T.StringType()),
    ("country", T.StringType()),
    ("segment", T.StringType()),
    ("signed_up_at", T.TimestampType()),
)
PRODUCT = _struct(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
)

# An assembled sale, before it is serialised: ids keep the till's 64-bit width.
ASSEMBLED_SALE = _struct(
    ("sale_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("sold_at", T.StringType()),
    ("quantity", T.IntegerType()),
    ("amount", T.DoubleType()),
    ("customer_name", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("country", T.StringType()),
    ("segment", T.StringType()),
)

# Schemas of the named tables a catalog folder holds.
TABLES: dict[str, T.StructType] = {
    "sale_messages": MESSAGE,
    "keyed_messages": KEYED_MESSAGE,
    "store_lines": STORE_LINE,
    "bronze_sales": BRONZE,
    "bronze_sales_v2": BRONZE_EVOLVED,
    "order_lines": ORDER_LINE,
    "customer_profiles": CUSTOMER_PROFILE,
    "product_catalog": PRODUCT,
}
