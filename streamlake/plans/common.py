"""Running a streaming result to completion and handing it back as a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from streamlake.session import run_folder, unique_name
from streamlake.streaming.runner import run_to_end
from streamlake.streaming.sinks import kept_changes, read_changes, read_state, to_files, to_query_table, to_state


@contextmanager
def state_partitions(spark: SparkSession, number: int) -> Iterator[None]:
    """Streams that start meanwhile deal their state to ``number`` partitions, or fewer if the session has fewer.

    Every trigger stores each partition's state, however little changed, so many small triggers want few.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(number, int(before))))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stream_to_table(stream: DataFrame, prefix: str, mode: str = "complete") -> DataFrame:
    """Run ``stream`` over all available input into a uniquely named in-memory table.

    Each run gets a fresh checkpoint and table name. For bounded results only
    (per-window or per-key summaries): the memory sink keeps its rows on the driver.
    """
    spark = stream.sparkSession
    name = unique_name(prefix)
    checkpoint = run_folder(spark, f"{prefix}-checkpoint")
    run_to_end(to_query_table(stream, name, mode, checkpoint), name)
    return spark.table(name)


def stream_to_state(stream: DataFrame, prefix: str, columns: Sequence[str]) -> DataFrame:
    """Run an aggregating ``stream`` over all available input; its result stays in the shared folder.

    For results that grow with the data. ``columns`` names the keys, then the aggregates; a
    time window is one key.
    """
    spark = stream.sparkSession
    checkpoint = run_folder(spark, f"{prefix}-checkpoint")
    run_to_end(to_state(stream, checkpoint), unique_name(prefix))
    return read_state(spark, checkpoint, columns)


def stream_to_files(stream: DataFrame, prefix: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Run an append-mode ``stream`` into fresh Parquet files and read them back."""
    spark = stream.sparkSession
    root = run_folder(spark, prefix)
    run_to_end(to_files(stream, f"{root}/data", f"{root}/checkpoint", partition_by=partition_by))
    return spark.read.schema(stream.schema).parquet(f"{root}/data").select(*stream.columns)


def stream_updates(stream: DataFrame, prefix: str, columns: Sequence[str]) -> DataFrame:
    """Run an aggregating ``stream`` in update mode and return what every trigger changed.

    A trigger stores its changes once, in the checkpoint's state, and all of them are read together at the end.
    ``columns`` names the keys, then the aggregates; a time window is one key.
    """
    spark = stream.sparkSession
    checkpoint = run_folder(spark, f"{prefix}-checkpoint")
    with kept_changes(spark):
        run_to_end(to_state(stream, checkpoint, mode="update"), unique_name(prefix))
    return read_changes(spark, checkpoint, columns)
