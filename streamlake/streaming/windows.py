"""Event-time windows: sliding, tumbling and watermarked counts.

Every function here is a plain DataFrame transform; it runs the same on a static table
and on a stream. Windows are half-open ``[start, end)`` and aligned to the Unix epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flat_windows(counted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The start and end of each row's ``window``, then ``columns``."""
    return counted.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *columns)


def sliding_counts(
    df: DataFrame, ts: str, keys: Sequence[str], size: str, slide: str, count_col: str = "count"
) -> DataFrame:
    """Rows per window and key; with ``slide`` < ``size`` a row counts in several windows.

    Rows with a null time fall in no window.
    """
    counted = df.groupBy(F.window(F.col(ts), size, slide), *keys).agg(F.count(F.lit(1)).alias(count_col))
    return flat_windows(counted, [*keys, count_col])


def tumbling_counts(df: DataFrame, ts: str, keys: Sequence[str], size: str, count_col: str = "count") -> DataFrame:
    """Rows per non-overlapping window and key."""
    counted = df.groupBy(F.window(F.col(ts), size), *keys).agg(F.count(F.lit(1)).alias(count_col))
    return flat_windows(counted, [*keys, count_col])


def watermarked_counts(
    df: DataFrame, ts: str, keys: Sequence[str], size: str, slide: str, delay: str, count_col: str = "count"
) -> DataFrame:
    """Sliding counts with a watermark declared on ``ts`` before the grouping.

    In complete output mode the watermark bounds nothing and every row counts; in append
    mode each window is emitted once, after the watermark passes its end, and its state
    is then freed; in update mode changed windows are emitted each trigger.
    """
    return sliding_counts(df.withWatermark(ts, delay), ts, keys, size, slide, count_col)


finalized_counts = watermarked_counts


def sorted_windows(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Order a window result by window, then key; on a stream only legal in complete mode."""
    return counts.orderBy("window_start", *keys)
