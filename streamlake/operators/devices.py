"""Device readings: parse raw lines, set aside rejects, filter, enrich and aggregate.

A reading line is ``device<sep>type<sep>signal<sep>y-m-d``; the separator is a tab for
files and a single space for the socket collector. All parsing is column expressions,
so filters and projections stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlake.functions.text import field_at, java_split, parse_number, rolled_date, ymd

READING_COLUMNS = ["feed_id", "device", "type", "signal", "time"]
CHANNEL_SEPARATORS = {"file": "\t", "socket": " "}


def _fields(line: Column, channel: Column | None, sep: str | None) -> Column:
    if sep is not None:
        return java_split(line, sep)
    return F.when(channel == F.lit("file"), java_split(line, "\t")).otherwise(java_split(line, " "))


def checked_lines(feed: DataFrame, sep: str | None = None, line_col: str = "line") -> DataFrame:
    """Each line with its split ``fields``, ``parsed`` signal and date, and ``reason``: null, 'short', 'signal' or 'date'.

    Without ``sep`` the separator follows the ``channel`` column. The split and the parsed
    values are produced by one-element ``explode`` steps so they are computed once per line:
    plain columns would be copied into every field access and into the validity filter, and
    that filter would be pushed below a repartition of the scan.
    """
    fields = _fields(F.col(line_col), F.col("channel") if sep is None else None, sep)
    f = F.col("fields")
    parsed = F.struct(parse_number(field_at(f, 2)).alias("signal"), ymd(field_at(f, 3)).alias("ymd"))
    with_fields = feed.select("*", F.explode(F.array(fields)).alias("fields"))
    with_values = with_fields.select("*", F.explode(F.array(parsed)).alias("parsed"))
    reason = (
        F.when(F.size(f) < 4, F.lit("short"))
        .when(F.col("parsed.signal").isNull(), F.lit("signal"))
        .when(rolled_date(F.col("parsed.ymd")).isNull(), F.lit("date"))
    )
    return with_values.withColumn("reason", reason)


def parse_devices(feed: DataFrame, sep: str | None = None, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Valid readings as ``feed_id, device, type, signal, time``, fields bound by name.

    Fields beyond the fourth are ignored; text is kept exactly; dates roll over. ``keep`` names
    columns of the feed to carry along.
    """
    return valid_readings(checked_lines(feed, sep, line_col), keep)


def valid_readings(checked: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Readings of lines already checked by ``checked_lines``."""
    f = F.col("fields")
    return checked.where(F.col("reason").isNull()).select(
        "feed_id",
        field_at(f, 0).alias("device"),
        field_at(f, 1).alias("type"),
        F.col("parsed.signal").alias("signal"),
        rolled_date(F.col("parsed.ymd")).alias("time"),
        *keep,
    )


def parse_rejects(feed: DataFrame, sep: str | None = None, line_col: str = "line") -> DataFrame:
    """Lines that are not valid readings, with the first failed check, instead of failing the job."""
    return rejected_lines(checked_lines(feed, sep, line_col), line_col)


def rejected_lines(checked: DataFrame, line_col: str = "line") -> DataFrame:
    """Rejects of lines already checked by ``checked_lines``."""
    return checked.where(F.col("reason").isNotNull()).select("feed_id", "channel", line_col, "reason")


def select_where(df: DataFrame, cols: Sequence[str], predicate: str | Column) -> DataFrame:
    """Filter on any column, then project; the predicate may use a column projected away."""
    return df.where(predicate).select(*cols)


def devices_above(readings: DataFrame, threshold: float) -> DataFrame:
    """Readings with signal strictly above ``threshold``, as Java compares: NaN never passes."""
    passes = (F.col("signal") > F.lit(threshold)) & ~F.isnan("signal")
    return readings.where(passes).select("feed_id", "device")


def enrich_inner(stream: DataFrame, static: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Stateless inner equi-join of a stream (or table) with a static dimension."""
    return stream.join(static, on, "inner")


def enrich_outer(stream: DataFrame, static: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Outer join that keeps every row of the stream side, the only legal outer direction."""
    return stream.join(static, on, "left")


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key: a batch count, or a running count when ``df`` is a stream."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def avg_by(df: DataFrame, keys: Sequence[str], value: str, count_name: str = "readings") -> DataFrame:
    """Count and arithmetic mean of ``value`` per key; a NaN makes the mean NaN."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), F.avg(value).alias(f"avg_{value}"))


def daily_signal(readings: DataFrame) -> DataFrame:
    """Count, mean, and NaN-free min and max of signal per reading date and type."""
    finite_or_inf = F.when(~F.isnan("signal"), F.col("signal"))
    return readings.groupBy("time", "type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("signal").alias("avg_signal"),
        F.min(finite_or_inf).alias("min_signal"),
        F.max(finite_or_inf).alias("max_signal"),
    )


def latest_by_device(readings: DataFrame) -> DataFrame:
    """``(device, latest, readings)``: the reading that arrived last, and how many there are.

    Ties go to the larger ``feed_id``, so the order in which readings are seen plays no part.
    """
    latest = F.struct("arrived_at", "feed_id", "type", "signal", "time")
    return readings.groupBy("device").agg(F.max(latest).alias("latest"), F.count(F.lit(1)).alias("readings"))


def running_count_by(stream: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Running count per key of a stream; emit it in complete or update mode."""
    return count_by(stream, keys, name)


def limit_breaches(readings: DataFrame, types: DataFrame) -> DataFrame:
    """Readings whose signal is above their type's ``max_signal`` (types without a limit never breach).

    NaN signals are not breaches; an infinite signal is. ``excess`` is the amount above the limit.
    """
    limits = types.where(F.col("max_signal").isNotNull()).select("type", "max_signal")
    joined = readings.join(limits, "type")
    over = (F.col("signal") > F.col("max_signal")) & ~F.isnan("signal")
    return joined.where(over).select(
        "feed_id", "device", "type", "time", "signal", "max_signal", (F.col("signal") - F.col("max_signal")).alias("excess")
    )


def file_intake(lines: DataFrame) -> DataFrame:
    """One row per ``source`` of tab-separated lines: its lines, readings, rejects, repeated lines, dates and latest ``timestamp``."""
    checked = checked_lines(lines, "\t", "value")
    valid = F.col("reason").isNull()
    # Equal lines are added up first, so that a large file is spread.
    texts = checked.groupBy("source", "value").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("readings"),
        F.min(F.when(valid, rolled_date(F.col("parsed.ymd")))).alias("date"),
        F.max("timestamp").alias("read_at"),
    )
    return texts.groupBy("source").agg(
        F.sum("lines").alias("lines"),
        F.sum("readings").alias("readings"),
        (F.sum("lines") - F.sum("readings")).alias("rejects"),
        (F.sum("lines") - F.count(F.lit(1))).alias("repeated"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("read_at").alias("read_at"),
    )
