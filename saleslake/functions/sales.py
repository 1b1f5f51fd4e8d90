"""Column expressions for sale messages: parse, format, encode and classify.

Every function returns a ``Column`` built from Spark's own expressions, so it runs inside
whole-stage code generation in batch and streaming plans alike.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake.schemas import SALE, SALE_FIELDS

# Text layouts of a sale time: the producer's plain UTC layout and ISO-8601 with an offset.
SOLD_AT_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Seconds and their fraction may be absent.
SOLD_AT_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]XXX"
DAY_FORMAT = "yyyy-MM-dd"

# JSON parser options: standard JSON only (no single quotes, no bare NaN or Infinity).
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Parsed behind every payload: if it does not come back as the second element, the payload
# closed the array itself and has text after its object.
END_MARK = -2147483648
TEXT_FIELDS = [f.name for f in SALE.fields if isinstance(f.dataType, T.StringType)]
NOT_TEXT = rf'"({"|".join(TEXT_FIELDS)})"\s*:\s*(?!null|"|\s)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sold_at(sold_at: Column | str = "sold_at") -> Column:
    """Event time of a sale: ``yyyy-MM-dd HH:mm:ss`` read as UTC, or ISO-8601 with an offset.

    Anything else (impossible dates, other layouts, junk) gives null instead of failing the
    query, so one bad message can never stop a stream.
    """
    c = _col(sold_at)
    return F.coalesce(F.try_to_timestamp(c, F.lit(SOLD_AT_FORMAT)),
                      F.try_to_timestamp(c, F.lit(SOLD_AT_ISO_FORMAT)))


def day_key(sold_at: Column | str = "sold_at") -> Column:
    """The Bronze day key: the first ten characters of the sale time text, kept as text."""
    return F.substring(_col(sold_at), 1, 10)


def utc_day_text(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(ts), DAY_FORMAT)


def format_sold_at(ts: Column | str) -> Column:
    """A timestamp as sale time text in UTC, whole seconds (fractions dropped)."""
    return F.date_format(_col(ts), SOLD_AT_FORMAT)


def clock(at: datetime | Column | None) -> Column:
    """A processing clock: a fixed instant for reproducible runs, else the query time."""
    if at is None:
        return F.current_timestamp()
    if isinstance(at, Column):
        return at
    return F.lit(at).cast("timestamp")


def sale_candidates(value: Column | str = "value") -> Column:
    """Parse a JSON payload into an array of sale structs, the eleven typed fields each.

    Bytes are read as UTF-8.  The payload is parsed as the first element of a JSON array
    that ends with a mark, so it is a single JSON object exactly if the mark comes second:
    text after the closing brace, a top-level array or several objects give another array,
    and null, empty or invalid text gives null.  Within the object, a field that is missing
    or out of range is null and unknown keys are ignored.
    """
    text = _col(value).cast("string")
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"sale_id":{END_MARK}}}]')), T.ArrayType(SALE), STRICT_JSON)


def only_sale(candidates: Column | str) -> Column:
    """The decoded sale when the payload held exactly one object, else null.

    It reads ``candidates`` twice, so pass a column that already holds the parsed array
    rather than the parsing expression itself.
    """
    c = _col(candidates)
    return F.when((F.size(c) == 2) & (c[1]["sale_id"] == END_MARK), c[0])


def fields_not_text(value: Column | str = "value") -> Column:
    """Names of the text fields whose JSON value is a number, boolean, object or array.

    The JSON parser would keep such a value as its text.  Null unless the payload looks like
    it holds one, so ordinary payloads are not parsed again.
    """
    text = _col(value).cast("string")
    kind = lambda name: F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.{name}", "variant"))
    return F.when(text.rlike(NOT_TEXT), F.array_compact(F.array(
        *[F.when(kind(name) != "STRING", F.lit(name)) for name in TEXT_FIELDS])))


def encode_sale(*fields: str) -> Column:
    """Serialise a sale row as one JSON object; null fields are left out."""
    names = list(fields) or SALE_FIELDS
    return F.to_json(F.struct(*[F.col(n) for n in names]))


def all_null(*cols: str) -> Column:
    """True when every named column is null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])
