"""Event streams: windowed event-type counts over the ``events`` table read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.plans.common import stream_to_table
from streamlake.session import use_utc
from streamlake.sources.tables import table
from streamlake.streaming.windows import watermarked_counts

# DuckDB: each event counts in the two 10-minute windows whose start is a multiple of 5 minutes.
EVENT_TYPE_WINDOW_COUNTS_SQL = """
SELECT to_timestamp(w * 300) AS window_start, to_timestamp(w * 300 + 600) AS window_end,
       event_type, count(*) AS count
FROM (SELECT event_type, epoch_us(ts) // 300000000 - k AS w
      FROM events, (VALUES (0), (1)) AS t(k) WHERE ts IS NOT NULL)
GROUP BY ALL
"""


def event_type_window_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events per type in 10-minute windows sliding every 5 minutes, 10-minute watermark.

    The table is read as a stream with a declared schema, processed until all available
    input is consumed, and exposed as a named in-memory table (complete mode).
    """
    use_utc(spark)
    events = table(spark, sf_dir, "events", streaming=True)
    timed = events.select(F.col("ts").cast("timestamp").alias("ts"), "event_type")
    counts = watermarked_counts(timed, "ts", ["event_type"], "10 minutes", "5 minutes", "10 minutes")
    return stream_to_table(counts, "event_type_window_counts", "complete")
