"""Reusable column expressions."""

from saleslake.functions.sales import (
    all_null,
    clock,
    day_key,
    fields_not_text,
    only_sale,
    encode_sale,
    format_sold_at,
    parse_sold_at,
    sale_candidates,
    utc_day_text,
)

__all__ = ["all_null", "clock", "day_key", "encode_sale", "fields_not_text", "format_sold_at", "only_sale",
           "sale_candidates",
           "parse_sold_at", "utc_day_text"]
