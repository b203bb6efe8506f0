"""Text parsing expressions: Java-style splitting, numbers, lenient dates and words."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as Java's Double.valueOf reads it: sign, digits with an optional
# fraction and exponent, or NaN / Infinity, with blanks (code points up to U+0020) around.
# Patterns anchor with \A and \z: Java's $ would also match before a final line break.
DECIMAL_PATTERN = r"\A[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*\z"

# Three '-'-separated unsigned integers: year, month and day.
YMD_PATTERN = r"\A([0-9]+)-([0-9]+)-([0-9]+)\z"

# A word: a letter followed by letters and combining marks (applied after NFC and lower case).
WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(c: Column | str, sep: str = " ") -> Column:
    """Split on a literal separator the way Java's ``String.split`` does.

    An empty string gives one empty token, a string made only of separators gives no
    token, otherwise trailing separators are dropped and every separator splits, so
    leading and doubled separators yield empty tokens.
    """
    c = _col(c)
    quoted = re.escape(sep)
    only_seps = c.rlike(f"\\A({quoted})+\\z")
    trimmed = F.regexp_replace(c, f"({quoted})+\\z", "")
    return (
        F.when(c.isNull(), F.lit(None))
        .when(only_seps, F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, quoted, -1))
    )


def split_fields(c: Column | str, sep: Column | str) -> Column:
    """``java_split`` where the separator is itself a column holding one of tab or space."""
    sep_col = _col(sep)
    return F.when(sep_col == F.lit("\t"), java_split(c, "\t")).otherwise(java_split(c, " "))


def field_at(arr: Column, i: int) -> Column:
    """Zero-based element access that gives null past the end instead of failing."""
    return F.get(arr, i)


def is_decimal(c: Column | str) -> Column:
    """True when the text reads as a Java double (see ``DECIMAL_PATTERN``)."""
    c = _col(c)
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def parse_number(c: Column | str) -> Column:
    """Text to double for values accepted by ``is_decimal``; null otherwise.

    Out-of-range magnitudes become +-Infinity, as in Java.
    """
    c = _col(c)
    body = F.btrim(c, F.lit("".join(map(chr, range(33)))))
    return F.when(is_decimal(c), body.try_cast("double"))


def ymd(c: Column | str) -> Column:
    """``y-m-d`` text as a struct of the whole numbers ``y``, ``m`` and ``d``; other text gives null."""
    c = _col(c)
    parts = [F.split_part(c, F.lit("-"), F.lit(n)).try_cast("int").alias(name) for n, name in enumerate("ymd", 1)]
    return F.when(c.rlike(YMD_PATTERN), F.struct(*parts))


def rolled_date(parts: Column) -> Column:
    """The date of a ``ymd`` struct: January 1 of year y plus (m - 1) months plus (d - 1) days.

    So 2026-02-30 is 2026-03-02 and 2026-13-01 is 2027-01-01. Dates outside the years 1 to
    9999, which most readers refuse, give null.
    """
    y, m, d = parts["y"], parts["m"], parts["d"]
    # More months or days than these lead out of range from any year.
    near = y.between(1, 9999) & (m <= 12 * 9999) & (d <= 366 * 9999)
    date = F.when(near, F.date_add(F.add_months(F.make_date(y, F.lit(1), F.lit(1)), m - 1), d - 1))
    return F.when(F.year(date).between(1, 9999), date)


def lenient_date(c: Column | str) -> Column:
    """``y-m-d`` text to a date where months and days out of range roll over; null for other text.

    The text is matched once per use of its parts. Where that matters, put ``ymd`` into a column
    of its own first and apply ``rolled_date`` to it.
    """
    return rolled_date(ymd(c))


def nfc(c: Column | str) -> Column:
    """Unicode NFC normalisation, so composed and decomposed accents compare equal.

    Spark SQL has no normaliser of its own, but ships the ICU library. Calling it keeps the
    text in the JVM, so no Python worker holds any of it.
    """
    c = _col(c)
    return F.when(c.isNotNull(), F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False)))


def word_runs(c: Column | str) -> Column:
    """Lower-cased words of an already NFC-normalised text, in order."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 0)
