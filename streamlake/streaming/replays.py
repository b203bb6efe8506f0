"""Replay removal with a watermark: what it holds in state and what it loses, trigger by trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlake.session import run_folder, unique_name
from streamlake.streaming.runner import progress_table, run_to_end

# DuckDB: the same figures for ad_events with a delay of 10 minutes, one trigger per hour of received_at.
REPLAY_STATE_SQL = """
WITH e AS (SELECT DISTINCT event_id, epoch_us(ts) AS t, date_trunc('hour', received_at) AS h FROM ad_events),
b AS (SELECT h, max(max(t // 1000 * 1000)) OVER (ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM e GROUP BY h),
w AS (SELECT h, m - 600000000 AS mark, lag(m) OVER (ORDER BY h) AS m1 FROM b),
j AS (SELECT h, event_id, t, m1, coalesce(t <= m1 - 600000000, false) AS late FROM e JOIN w USING (h))
SELECT w.h AS batch_start,
       (SELECT count(*) FROM j WHERE j.h <= w.h AND NOT late AND (w.mark IS NULL OR j.t > w.mark)) AS state_rows,
       (SELECT count(*) FROM j WHERE j.h = w.h AND NOT late) AS passed,
       (SELECT count(*) FROM j WHERE j.h = w.h AND late) AS dropped,
       (SELECT CAST(coalesce(max(CASE WHEN m1 >= t THEN (m1 - t) // 1000000 + 1 END), 0) AS BIGINT) FROM j WHERE j.h = w.h)
         AS needed_delay_s
FROM w"""

KEPT_REPORTS = "spark.sql.streaming.numRecentProgressUpdates"


def dedup_progress(stream: DataFrame, key: str, event_time: str, delay: str, triggers: int) -> DataFrame:
    """Drop replays of ``key`` from a stream under a watermark, and report on every trigger that got rows.

    Per ``batchId``: ``state_rows`` held after the trigger, ``passed`` rows, and ``late_mark``, the time up to
    which rows came too late (null before the first watermark). ``triggers`` is the number of triggers with rows;
    Spark keeps only 100 reports unless told otherwise.
    """
    spark, name = stream.sparkSession, unique_name("replay_removal")
    unique = stream.withWatermark(event_time, delay).dropDuplicates([key, event_time])
    writer = unique.writeStream.format("noop").option("checkpointLocation", run_folder(spark, name))
    before = spark.conf.get(KEPT_REPORTS)
    # Triggers without rows, which only free state, report as well.
    spark.conf.set(KEPT_REPORTS, 2 * triggers + 10)
    try:
        reports = run_to_end(writer, name).recentProgress
    finally:
        spark.conf.set(KEPT_REPORTS, before)
    state, watermark = F.col("stateOperators")[0], F.col("eventTime")["watermark"].cast("timestamp")
    # Late rows are judged by the watermark of the trigger before; the epoch stands for none yet.
    earlier = F.lag(F.when(F.unix_micros(watermark) > 0, watermark)).over(Window.orderBy("batchId"))
    return progress_table(spark, reports).where("numInputRows > 0").select(
        "batchId", state["numRowsTotal"].alias("state_rows"), state["numRowsUpdated"].alias("passed"), earlier.alias("late_mark")
    )


def dedup_losses(rows: DataFrame, arrived: str, key: str, event_time: str, progress: DataFrame, delay_seconds: int) -> DataFrame:
    """Join ``dedup_progress`` of a stream replayed by arrival hour with what each hour delivered.

    ``dropped`` counts distinct keys that came too late, and ``needed_delay_s`` is the smallest delay in whole
    seconds that would have dropped none of that hour's rows.
    """
    arrivals = rows.select(F.date_trunc("hour", arrived).alias("batch_start"), key, event_time).distinct()
    # One row per hour, so one task can number them.
    number = F.row_number().over(Window.orderBy("batch_start")) - F.lit(1)
    hours = arrivals.select("batch_start").distinct().select("batch_start", number.alias("batchId")).join(progress, "batchId")
    late = F.count_if(F.col(event_time) <= F.col("late_mark"))
    losses = arrivals.join(hours, "batch_start").groupBy("batch_start", "state_rows", "passed", "late_mark").agg(
        late.alias("dropped"), F.min(event_time).alias("first")
    )
    behind = F.unix_micros("late_mark") + F.lit(delay_seconds * 1_000_000) - F.unix_micros("first")
    needed = F.when(behind >= 0, F.floor(behind / 1_000_000) + 1).otherwise(0)
    return losses.select("batch_start", "state_rows", "passed", "dropped", needed.alias("needed_delay_s"))
