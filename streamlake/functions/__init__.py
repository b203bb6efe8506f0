"""Column expressions shared by batch and streaming jobs. All run inside the JVM except ``nfc``."""

from streamlake.functions.text import (
    field_at,
    is_decimal,
    java_split,
    lenient_date,
    nfc,
    parse_number,
    split_fields,
    word_runs,
)
from streamlake.functions.time import utc_day, utc_floor

__all__ = [
    "field_at",
    "is_decimal",
    "java_split",
    "lenient_date",
    "nfc",
    "parse_number",
    "split_fields",
    "utc_day",
    "utc_floor",
    "word_runs",
]
