"""Watermark lateness of a stream delivered in known micro-batches, computed in one batch job.

A stream with an event-time watermark judges each row of micro-batch ``k`` against the
watermark of the batch before: ``W(k-1)``, where ``W(k)`` is the largest event time seen
in the batches before ``k`` minus the delay. A row joins a window ``[s, s + size)`` only
when ``s + size > W(k-1)``; before two batches have passed nothing is late.

When the batch of every row is recorded (for example its arrival hour), the outcome of
that policy can be computed for the whole history at once: which rows each window kept
and dropped, what append mode emits and what update mode emits per trigger. This is how
a watermark delay is chosen or audited without replaying the stream trigger by trigger.
The per-batch maxima form a table with one row per batch, so the only global step runs
over a table that grows with the time span, not with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def _seconds(interval: str) -> int:
    value, unit = interval.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return int(value) * scale


def batch_lateness(
    rows: DataFrame,
    event_col: str,
    batch_col: str,
    keys: Sequence[str],
    size: str,
    slide: str,
    delay: str,
    batches: DataFrame | None = None,
) -> DataFrame:
    """One row per (row, window) with ``kept``: whether the watermark let it into the window.

    ``batches`` lists every micro-batch id (rows without an event time still make a
    batch); by default the batch ids of ``rows``. Rows with a null event time are left out.
    """
    size_us, slide_us, delay_us = (_seconds(x) * MICROS for x in (size, slide, delay))
    per_window = size_us // slide_us
    timed = rows.where(F.col(event_col).isNotNull())
    et = F.unix_micros(F.col(event_col))
    last_start = et - F.pmod(et, F.lit(slide_us))
    starts = F.transform(F.sequence(F.lit(0), F.lit(per_window - 1)), lambda i: last_start - i * F.lit(slide_us))
    windows = timed.select(
        F.col(batch_col).alias("batch"), *keys, F.explode(starts).alias("start_us"), et.alias("event_us")
    )

    all_batches = (batches if batches is not None else rows.select(F.col(batch_col))).select(
        F.col(batch_col).alias("batch")
    ).distinct()
    batch_max = timed.groupBy(F.col(batch_col).alias("batch")).agg(F.max(et).alias("max_us"))
    order = Window.orderBy("batch")
    thresholds = (
        all_batches.join(batch_max, "batch", "left")
        # largest event time over batches up to k-2, that is W(k-1) + delay
        .withColumn("seen_us", F.max("max_us").over(order.rowsBetween(Window.unboundedPreceding, -2)))
        .select("batch", (F.col("seen_us") - F.lit(delay_us)).alias("threshold_us"))
    )
    judged = windows.join(thresholds, "batch", "left")
    kept = F.col("threshold_us").isNull() | (F.col("start_us") + F.lit(size_us) > F.col("threshold_us"))
    return judged.select(
        "batch",
        *keys,
        F.timestamp_micros("start_us").alias("window_start"),
        F.timestamp_micros(F.col("start_us") + F.lit(size_us)).alias("window_end"),
        "event_us",
        kept.alias("kept"),
    )


def late_counts(judged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Kept and dropped rows per window and key, open windows included."""
    return judged.groupBy("window_start", "window_end", *keys).agg(
        F.count_if("kept").alias("count"), F.count_if(~F.col("kept")).alias("dropped")
    )


def finalized_counts_by_batch(judged: DataFrame, keys: Sequence[str], delay: str) -> DataFrame:
    """What append mode emits: windows whose end the final watermark has passed, kept rows only."""
    delay_us = _seconds(delay) * MICROS
    final_max = judged.where("kept").agg(F.max("event_us")).scalar()
    counts = judged.where("kept").groupBy("window_start", "window_end", *keys).agg(F.count(F.lit(1)).alias("count"))
    closed = F.unix_micros("window_end") <= final_max - F.lit(delay_us)
    return counts.where(closed).select("window_start", "window_end", *keys, "count")


def changed_counts(judged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What update mode emits: per batch, each window and key whose kept count rose, with the count to date."""
    per_batch = judged.where("kept").groupBy("batch", "window_start", "window_end", *keys).agg(
        F.count(F.lit(1)).alias("added")
    )
    running = Window.partitionBy("window_start", *keys).orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(
        F.col("batch").alias("batch_start"), "window_start", "window_end", *keys, F.sum("added").over(running).alias("count")
    )
