"""Device reading jobs over ``device_feed`` (raw lines) and ``device_types`` (dimension).

Batch jobs read the feed as a table; streaming jobs read the same table as a stream and
write through checkpointed sinks. Both use the one parser in ``operators.devices``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.operators import devices as dev
from streamlake.operators.joins import bounded_broadcast
from streamlake.operators.records import findings
from streamlake.plans.common import stream_to_files, stream_to_state, stream_to_table
from streamlake.session import run_folder, unique_name, use_utc
from streamlake.sources.files import line_stream, spread, timestamped_lines
from streamlake.sources.tables import table
from streamlake.streaming.runner import await_all, fan_out, metrics_with_offsets, progress_table, run_to_end
from streamlake.streaming.sinks import to_files, to_query_table

# DuckDB: split, check and parse every device line the way the Spark parser does.
READINGS_CTE = r"""
WITH split AS (
  SELECT feed_id, channel, line,
         CASE WHEN channel = 'file' THEN chr(9) ELSE ' ' END AS sep
  FROM device_feed),
fields AS (
  SELECT *, CASE WHEN line = '' THEN ['']
                 WHEN regexp_full_match(line, '(' || sep || ')+') THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, sep), sep) END AS f
  FROM split),
checked AS (
  SELECT feed_id, channel, line, f,
         CASE WHEN len(f) < 4 THEN 'short'
              WHEN NOT regexp_full_match(f[3], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*') THEN 'signal'
              WHEN NOT regexp_full_match(f[4], '[0-9]+-[0-9]+-[0-9]+') THEN 'date'
         END AS reason
  FROM fields),
readings AS (
  SELECT feed_id, channel, f[1] AS device, f[2] AS type,
         TRY_CAST(trim(f[3]) AS DOUBLE) AS signal,
         CAST(make_date(CAST(split_part(f[4], '-', 1) AS INTEGER), 1, 1)
              + to_months(CAST(split_part(f[4], '-', 2) AS INTEGER) - 1)
              + to_days(CAST(split_part(f[4], '-', 3) AS INTEGER) - 1) AS DATE) AS time
  FROM checked WHERE reason IS NULL)
"""

PARSE_DEVICE_LINES_SQL = READINGS_CTE + "SELECT feed_id, device, type, signal, time FROM readings WHERE channel = 'file'"
PARSE_DEVICE_STREAM_SQL = READINGS_CTE + "SELECT feed_id, device, type, signal, time FROM readings WHERE channel = 'socket'"
DEVICE_PARSE_REJECTS_SQL = READINGS_CTE + "SELECT feed_id, channel, line, reason FROM checked WHERE reason IS NOT NULL"
STRONG_SIGNAL_DEVICES_SQL = READINGS_CTE + "SELECT feed_id, device FROM readings WHERE signal > 10"
DEVICES_ABOVE_THRESHOLD_SQL = READINGS_CTE + "SELECT feed_id, device FROM readings WHERE signal > 2.2 AND NOT isnan(signal)"
DEVICE_TYPE_ENRICH_SQL = READINGS_CTE + """
SELECT r.feed_id, r.device, r.type, r.signal, r.time, t.category, t.unit
FROM readings r JOIN device_types t ON r.type = t.type"""
DEVICE_TYPE_OUTER_ENRICH_SQL = READINGS_CTE + """
SELECT r.feed_id, r.device, r.type, r.signal, r.time, t.category, t.unit
FROM readings r LEFT JOIN device_types t ON r.type = t.type"""
READINGS_PER_TYPE_SQL = READINGS_CTE + "SELECT type, count(*) AS readings FROM readings GROUP BY type"
MEAN_SIGNAL_PER_TYPE_SQL = READINGS_CTE + """
SELECT type, count(*) AS readings,
       CASE WHEN bool_or(isnan(signal)) THEN 'NaN'::DOUBLE ELSE avg(signal) END AS avg_signal
FROM readings GROUP BY type"""
DAILY_SIGNAL_BY_TYPE_SQL = READINGS_CTE + """
SELECT time, type, count(*) AS readings,
       CASE WHEN bool_or(isnan(signal)) THEN 'NaN'::DOUBLE ELSE avg(signal) END AS avg_signal,
       min(signal) FILTER (WHERE NOT isnan(signal)) AS min_signal,
       max(signal) FILTER (WHERE NOT isnan(signal)) AS max_signal
FROM readings GROUP BY time, type"""
DEVICE_STREAM_COUNT_SQL = READINGS_CTE + """
SELECT device, count(*) AS count FROM readings WHERE channel = 'socket' GROUP BY device"""
DEVICE_BATCH_REPORT_SQL = READINGS_CTE + """
SELECT type, count(*) AS readings,
       CASE WHEN bool_or(isnan(signal)) THEN 'NaN'::DOUBLE ELSE avg(signal) END AS avg_signal
FROM readings WHERE channel = 'file' GROUP BY type"""
DEVICE_ARCHIVE_FILES_SQL = READINGS_CTE + "SELECT feed_id, device, type, signal, time FROM readings"
SIGNAL_LIMIT_BREACHES_SQL = READINGS_CTE + """
SELECT r.feed_id, r.device, r.type, r.time, r.signal, t.max_signal, r.signal - t.max_signal AS excess
FROM readings r JOIN device_types t ON r.type = t.type
WHERE t.max_signal IS NOT NULL AND r.signal > t.max_signal AND NOT isnan(r.signal)"""
DEVICE_LATEST_STATE_SQL = READINGS_CTE + """
SELECT r.device, r.feed_id, r.type, r.signal, r.time, f.arrived_at, t.category, t.unit,
       count(*) OVER (PARTITION BY r.device) AS readings
FROM readings r JOIN device_feed f USING (feed_id) LEFT JOIN device_types t ON r.type = t.type
QUALIFY row_number() OVER (PARTITION BY r.device ORDER BY f.arrived_at DESC, feed_id DESC) = 1"""

# The declared record of a reading.
READING_SCHEMA = "device string, type string, signal double, time date"


def _feed(spark: SparkSession, sf_dir: str, streaming: bool = False) -> DataFrame:
    use_utc(spark)
    feed = table(spark, sf_dir, "device_feed", streaming=streaming)
    return feed if streaming else spread(feed)


def _types(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table(spark, sf_dir, "device_types").select("type", "category", "unit")


def _write(df: DataFrame, prefix: str) -> DataFrame:
    """Store a batch result as its own Parquet table and return the stored rows."""
    path = run_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def parse_device_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tab-separated file lines to typed readings with lenient date rollover."""
    feed = _feed(spark, sf_dir).where(F.col("channel") == "file")
    return dev.parse_devices(feed, sep="\t")


def parse_device_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The same parse on the space-separated socket channel, read as a stream."""
    feed = _feed(spark, sf_dir, streaming=True).where(F.col("channel") == "socket")
    return stream_to_files(dev.parse_devices(feed, sep=" "), "parse_device_stream")


def device_parse_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line that is not a valid reading, with its reason, stored as its own table."""
    return _write(dev.parse_rejects(_feed(spark, sf_dir)), "device_parse_rejects")


def strong_signal_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Devices of readings with signal > 10, filtered on a column then projected away."""
    readings = dev.parse_devices(_feed(spark, sf_dir))
    return dev.select_where(readings, ["feed_id", "device"], F.col("signal") > 10)


def devices_above_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed filter of readings with signal above 2.2 mapped to the device; NaN excluded."""
    return dev.devices_above(dev.parse_devices(_feed(spark, sf_dir)), 2.2)


def device_type_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream-static inner join of readings with the device-type dimension."""
    readings = dev.parse_devices(_feed(spark, sf_dir, streaming=True))
    joined = dev.enrich_inner(readings, _types(spark, sf_dir), "type")
    cols = ["feed_id", "device", "type", "signal", "time", "category", "unit"]
    return stream_to_files(joined.select(*cols), "device_type_enrich")


def device_type_outer_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream-static left join: every reading, with type attributes where known."""
    readings = dev.parse_devices(_feed(spark, sf_dir, streaming=True))
    joined = dev.enrich_outer(readings, _types(spark, sf_dir), "type")
    cols = ["feed_id", "device", "type", "signal", "time", "category", "unit"]
    return stream_to_files(joined.select(*cols), "device_type_outer_enrich")


def readings_per_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid readings per exact type text."""
    return dev.count_by(dev.parse_devices(_feed(spark, sf_dir)), ["type"], "readings")


def mean_signal_per_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and mean signal per type."""
    return dev.avg_by(dev.parse_devices(_feed(spark, sf_dir)), ["type"], "signal")


def daily_signal_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running count, mean, min and max signal per reading date and type over the stream."""
    readings = dev.parse_devices(_feed(spark, sf_dir, streaming=True))
    return stream_to_table(dev.daily_signal(readings), "daily_signal_by_type", "complete")


def device_stream_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running readings per device of the socket stream, in a named in-memory table."""
    feed = _feed(spark, sf_dir, streaming=True).where(F.col("channel") == "socket")
    readings = dev.parse_devices(feed, sep=" ")
    return stream_to_table(dev.count_by(readings, ["device"]), "device_stream_count", "complete")


def device_latest_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per device of both channels with its latest reading, described by its type."""
    readings = dev.parse_devices(_feed(spark, sf_dir, streaming=True), keep=["arrived_at"])
    latest = stream_to_state(dev.latest_by_device(readings), "device_latest_state", ["device", "latest", "readings"])
    described = dev.enrich_outer(latest.select("device", "latest.*", "readings"), _types(spark, sf_dir), "type")
    return described.select("device", "feed_id", "type", "signal", "time", "arrived_at", "category", "unit", "readings")


def device_batch_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch report on tab-separated files: readings above 2.2, rejects, count and mean per type.

    The scan is spread over at least five tasks; the list of strong readings and the
    rejects are stored as tables beside the report.
    """
    feed = _feed(spark, sf_dir).where(F.col("channel") == "file")
    if feed.rdd.getNumPartitions() < 5:
        feed = feed.repartition(5)
    checked = dev.checked_lines(feed, sep="\t").persist(StorageLevel.MEMORY_AND_DISK)
    declared = [F.col(n).cast(t).alias(n) for n, t in (f.split() for f in READING_SCHEMA.split(", "))]
    readings = dev.valid_readings(checked).select("feed_id", *declared)
    root = run_folder(spark, "device_batch_report")
    dev.devices_above(readings, 2.2).write.parquet(f"{root}/above")
    dev.rejected_lines(checked).select("feed_id", "line", "reason").write.parquet(f"{root}/rejects")
    dev.avg_by(readings, ["type"], "signal").write.parquet(f"{root}/per_type")
    checked.unpersist()
    return spark.read.parquet(f"{root}/per_type")


def signal_limit_breaches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid readings of both channels whose signal exceeds their type's maximum."""
    readings = dev.parse_devices(_feed(spark, sf_dir))
    types = table(spark, sf_dir, "device_types")
    return dev.limit_breaches(readings, types)


def device_archive_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All valid readings to checkpointed, append-only Parquet partitioned by reading date."""
    readings = dev.parse_devices(_feed(spark, sf_dir, streaming=True))
    return stream_to_files(readings, "device_archive_files", partition_by=["time"])


def device_feed_fan_out(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three named queries on one device stream: archive files, per-device counts, rejects.

    Returns one row per query with its sink and the rows it holds at the end.
    """
    root = run_folder(spark, "device_feed_fan_out")
    feed = _feed(spark, sf_dir, streaming=True)
    archive, counts, rejects = (unique_name(n) for n in ("archive", "device_counts", "rejects"))
    branches = {
        archive: lambda s: to_files(dev.parse_devices(s), f"{root}/archive", f"{root}/cp-archive", ["time"]),
        counts: lambda s: to_query_table(dev.count_by(dev.parse_devices(s), ["device"]), counts, "complete", f"{root}/cp-counts"),
        rejects: lambda s: to_files(dev.parse_rejects(s), f"{root}/rejects", f"{root}/cp-rejects"),
    }
    await_all(fan_out(feed, branches))
    sizes = [
        ("archive", "parquet", spark.read.parquet(f"{root}/archive").count()),
        ("device_counts", "memory", spark.table(counts).count()),
        ("rejects", "parquet", spark.read.parquet(f"{root}/rejects").count()),
    ]
    return spark.createDataFrame(sizes, "query string, sink string, rows bigint")


def stream_progress_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Progress reports of a device-count stream as rows: rows, rates, durations, state, source offsets."""
    feed = _feed(spark, sf_dir, streaming=True)
    counts = dev.count_by(dev.parse_devices(feed), ["device"])
    name = unique_name("device_progress")
    query = run_to_end(to_query_table(counts, name, "complete", run_folder(spark, "device_progress")), name)
    return metrics_with_offsets(progress_table(spark, query.recentProgress))


#: What a reading can have wrong; ``age`` is the number of days from its date to its arrival.
QUALITY_RULES = {
    "type": lambda r: ~r["known"],
    "signal": lambda r: ~np.isfinite(r["signal"]),
    "limit": lambda r: np.isfinite(r["signal"]) & (r["signal"] > r["max_signal"]),
    "future": lambda r: r["age"] < 0,
    "stale": lambda r: r["age"] > 1,
}

DEVICE_QUALITY_REPORT_SQL = READINGS_CTE + """,
judged AS (
  SELECT d.source, r.feed_id, r.device, list_filter([
           CASE WHEN t.type IS NULL THEN 'type' END, CASE WHEN NOT isfinite(r.signal) THEN 'signal' END,
           CASE WHEN isfinite(r.signal) AND r.signal > t.max_signal THEN 'limit' END,
           CASE WHEN r.time > CAST(d.arrived_at AT TIME ZONE 'UTC' AS DATE) THEN 'future' END,
           CASE WHEN r.time < CAST(d.arrived_at AT TIME ZONE 'UTC' AS DATE) - 1 THEN 'stale' END], lambda x: x IS NOT NULL) AS found
  FROM readings r JOIN device_feed d USING (feed_id) LEFT JOIN device_types t ON r.type = t.type),
sizes AS (SELECT source, count(*) AS n FROM judged GROUP BY source),
found AS (SELECT source, feed_id, device, unnest(found) AS finding FROM judged)
SELECT source, finding, count(*) AS readings, count(DISTINCT device) AS devices, count(*) / any_value(n) AS share, min(feed_id) AS first_feed_id
FROM found JOIN sizes USING (source) GROUP BY source, finding"""


def device_quality_report(spark: SparkSession, sf_dir: str, rules: Mapping[str, Callable[[pd.DataFrame], pd.Series]] = QUALITY_RULES) -> DataFrame:
    """Findings of user-written rules on all readings, counted per source."""
    readings = dev.parse_devices(_feed(spark, sf_dir), keep=["source", "arrived_at"])
    types = bounded_broadcast(table(spark, sf_dir, "device_types").select("type", "max_signal", F.lit(True).alias("known")))
    judged = readings.join(types, "type", "left").select(
        "source", "feed_id", "device", "type", "signal", "max_signal",
        F.coalesce("known", F.lit(False)).alias("known"), F.date_diff(F.to_date("arrived_at"), "time").alias("age"),
    )
    found = findings(judged, rules, ["source", "feed_id", "device"])
    counts = found.groupBy("source", "finding").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("device").alias("devices"), F.min("feed_id").alias("first_feed_id")
    )
    sizes = readings.groupBy("source").agg(F.count(F.lit(1)).alias("all"))
    return counts.join(sizes, "source").select("source", "finding", "readings", "devices", (F.col("readings") / F.col("all")).alias("share"), "first_feed_id")


def landing_file_intake(spark: SparkSession, landing: str) -> DataFrame:
    """Account for every text file that has arrived under ``landing``, in a folder ``source=<name>`` each.

    The files are read as a stream of lines, stamped when read and archived; the report covers the archive.
    """
    use_utc(spark)
    lines = line_stream(spark, path=landing, schema="value string, source string")
    archive = stream_to_files(timestamped_lines(lines, keep=["source"]), "landed_lines")
    return dev.file_intake(archive)
