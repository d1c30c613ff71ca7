"""Column expressions shared by the operators. All of them stay inside the JVM."""

from mailgraph.functions.addresses import address_items, normalized_address_array
from mailgraph.functions.dates import iso_wall_clock, month_key, rfc_date_parts
from mailgraph.functions.text import clean_body, strip_ws, source_bucket

__all__ = [
    "address_items",
    "normalized_address_array",
    "iso_wall_clock",
    "month_key",
    "rfc_date_parts",
    "clean_body",
    "strip_ws",
    "source_bucket",
]
