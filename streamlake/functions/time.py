"""Instant arithmetic in UTC that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_floor(c: Column | str, seconds: int) -> Column:
    """The instant truncated to a multiple of ``seconds`` since the Unix epoch."""
    step = seconds * MICROS
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_day(c: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(_col(c))
    day = F.lit(86_400 * MICROS)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))
