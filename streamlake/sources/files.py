"""File sources: Parquet tables, text lines and CSV folders, static or streaming."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _split_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A streaming file source watches a folder; a single file becomes folder plus glob.

    The path's own file system says which it is, so URIs of any store work.
    """
    base = path.rstrip("/")
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    system = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if system.exists(found) and system.getFileStatus(found).isFile():
        return os.path.dirname(base) or ".", os.path.basename(base)
    return base, None


def scan_table(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    streaming: bool = False,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a table as a static DataFrame or as a stream, so one query serves both.

    A stream needs a declared schema; a single file is watched as its folder restricted
    to that file name.
    """
    if not streaming:
        reader = spark.read.format(fmt).options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)
    if schema is None:
        raise ValueError("a stream needs a declared schema")
    folder, glob = _split_file(spark, path)
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)


def spread(df: DataFrame) -> DataFrame:
    """Give a batch scan at least the session's default parallelism before heavy per-row work.

    A file with a single row group is read by one task, which would then also do all
    the parsing; such a scan is spread round-robin. Scans of large tables already have
    more partitions than that and are left as they are. Use it before CPU-heavy parsing,
    not before iterative model fits, where more tasks per pass only add overhead.
    """
    wanted = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(wanted) if df.rdd.getNumPartitions() < wanted else df


def scan_text(spark: SparkSession, path: str, min_partitions: int = 5) -> DataFrame:
    """Batch scan of text files, one ``value`` row per line, in at least ``min_partitions`` tasks."""
    lines = spark.read.text(path)
    if lines.rdd.getNumPartitions() < min_partitions:
        lines = lines.repartition(min_partitions)
    return lines


def line_stream(spark: SparkSession, fmt: str = "text", schema: str | None = None, **options: str) -> DataFrame:
    """An unbounded table with one ``value`` row per received line.

    ``fmt="text"`` watches a folder (``path=...``) and can be replayed after a failure;
    ``fmt="socket"`` takes ``host`` and ``port`` and is for demonstrations only, since a
    socket cannot replay what it sent. ``schema`` declares folder names as columns besides ``value``.
    """
    path = options.pop("path", None)
    reader = spark.readStream.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def timestamped_lines(lines: DataFrame, arrival_col: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Stamp each line with its arrival time as ``timestamp``.

    With ``arrival_col`` the recorded arrival time is used, which makes replays give
    the same windows; without it, the processing time of the micro-batch.
    """
    stamp = F.col(arrival_col) if arrival_col else F.current_timestamp()
    return lines.select("value", stamp.alias("timestamp"), *keep)


def csv_stream(spark: SparkSession, folder: str, schema: str, sep: str = ",", **options: str) -> DataFrame:
    """Stream CSV files placed atomically into ``folder``, with a declared schema and no header."""
    return (
        spark.readStream.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .options(**options)
        .csv(folder)
    )


def replay_by_hour(rows: DataFrame, arrived: str, folder: str) -> DataFrame:
    """Deliver a stored table as a stream again, each hour of ``arrived`` as one micro-batch, in order.

    The rows are first written to ``folder``, one file per hour. As a stream takes files by their
    modification time, the files get times a second apart in the order of their hours.
    """
    spark, hour = rows.sparkSession, F.unix_seconds(F.date_trunc("hour", arrived))
    rows.withColumn("hour", hour).repartition("hour").write.partitionBy("hour").parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    hours = sorted(int(found.getPath().getName()[5:]) for found in fs.listStatus(path) if found.isDirectory())
    start = fs.getFileStatus(path).getModificationTime()
    for place, number in enumerate(hours):
        for file in fs.listStatus(path.suffix(f"/hour={number}")):
            fs.setTimes(file.getPath(), start + 1000 * place, -1)
    return spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(folder)
