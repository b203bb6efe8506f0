"""Sinks: the common writer for console, named tables, files, foreach writers and JDBC.

A transform never starts a query; these functions own the output side. Every
streaming writer takes an explicit checkpoint folder so a restart resumes where the
last committed micro-batch ended.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType


def stream_writer(
    df: DataFrame,
    fmt: str,
    mode: str,
    checkpoint: str | None,
    name: str | None = None,
    partition_by: Sequence[str] | None = None,
    **options: str,
) -> DataStreamWriter:
    writer = df.writeStream.format(fmt).outputMode(mode).options(**options)
    if checkpoint is not None:
        writer = writer.option("checkpointLocation", checkpoint)
    if name is not None:
        writer = writer.queryName(name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def emit(df: DataFrame, mode: str, fmt: str, checkpoint: str | None = None, **options: str) -> DataStreamWriter:
    """A writer in output mode ``mode``: 'complete' re-emits the whole result each trigger,
    'append' (the default of streams) only new final rows, 'update' only changed rows.

    Spark rejects a mode the query shape does not allow, for example append on an
    aggregate without a watermark.
    """
    return stream_writer(df, fmt, mode, checkpoint, **options)


def to_console(df: DataFrame, mode: str = "append", truncate: bool = False, rows: int = 20):
    """Print results: each trigger's output for a stream, ``show`` for a table. Debugging only."""
    if not df.isStreaming:
        df.show(rows, truncate=truncate)
        return None
    return stream_writer(df, "console", mode, None, truncate=str(truncate).lower(), numRows=str(rows))


def to_query_table(df: DataFrame, name: str, mode: str, checkpoint: str | None = None) -> DataStreamWriter:
    """Expose a running result as the named table ``name`` for ad hoc SQL.

    The table lives in driver memory, so use it only for results of bounded size
    (per-window or per-type summaries); large results go to ``to_files`` or ``to_state``.
    """
    return stream_writer(df, "memory", mode, checkpoint, name=name)


def to_state(df: DataFrame, checkpoint: str, name: str | None = None, mode: str = "complete") -> DataStreamWriter:
    """Keep a running aggregate in the query's checkpoint only, where ``read_state`` finds it.

    The result is updated by every trigger and never passes through the driver.
    """
    return stream_writer(df, "noop", mode, checkpoint, name=name)


def read_state(spark: SparkSession, checkpoint: str, columns: Sequence[str]) -> DataFrame:
    """The running counts, sums, smallest or largest values that a query's checkpoint holds now.

    ``columns`` names the grouping keys and then the aggregates, in the order of the query.
    """
    return _named_state(spark.read.format("statestore").load(checkpoint), columns)


def _named_state(state: DataFrame, columns: Sequence[str]) -> DataFrame:
    keys, values = state.schema["key"].dataType, state.schema["value"].dataType
    # State names two counts alike, so its fields are renamed by position before they are selected.
    names = columns[len(keys) :]
    named = StructType([StructField(name, field.dataType) for name, field in zip(names, values, strict=True)])
    return state.select("key", F.col("value").cast(named).alias("value")).select("key.*", "value.*").toDF(*columns)


@contextmanager
def kept_changes(spark: SparkSession) -> Iterator[None]:
    """Streams that start meanwhile keep the changes of every trigger; Spark keeps only the last 100 otherwise."""
    key = "spark.sql.streaming.minBatchesToRetain"
    before = spark.conf.get(key)
    spark.conf.set(key, str(1_000_000_000))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def read_changes(spark: SparkSession, checkpoint: str, columns: Sequence[str]) -> DataFrame:
    """Every trigger's new values of a running aggregate, named as in ``read_state``; start the query within ``kept_changes``."""
    feed = spark.read.format("statestore").option("readChangeFeed", True).option("changeStartBatchId", 0).load(checkpoint)
    # State that a watermark frees is no new value.
    return _named_state(feed.where("change_type = 'update'"), columns)


def to_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] | None = None,
    fmt: str = "parquet",
    name: str | None = None,
) -> DataStreamWriter:
    """Fault-tolerant, append-only files; the sink's commit log makes a replay write nothing twice."""
    return stream_writer(df, fmt, "append", checkpoint, name=name, partition_by=partition_by, path=path)


def to_foreach(df: DataFrame, writer, mode: str, checkpoint: str, name: str | None = None) -> DataStreamWriter:
    """Run ``writer.open(partition_id, epoch_id)``, ``process(row)`` and ``close(error)`` on executors.

    ``open`` returning False skips a partition of an epoch the writer already committed.
    """
    out = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreach(writer)
    return out.queryName(name) if name is not None else out


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", **properties: str) -> None:
    """Write a static DataFrame to a database table."""
    df.write.jdbc(url, table, mode=mode, properties=properties)


def jdbc_batch_writer(url: str, table: str, batch_col: str = "batch_id", **properties: str):
    """A ``foreachBatch`` function that writes each micro-batch idempotently.

    Rows carry their batch id. A replayed batch first deletes what an earlier attempt left,
    half-written or whole, and then writes all its rows. Database errors stop the query.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        jvm = batch.sparkSession.sparkContext._jvm
        given = jvm.java.util.Properties()
        for name, value in properties.items():
            given.setProperty(name, value)
        if "driver" in properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(properties["driver"])
        connection = jvm.java.sql.DriverManager.getConnection(url, given)
        try:
            names = {table, table.upper(), table.lower()}
            if any(connection.getMetaData().getTables(None, None, name, None).next() for name in names):
                quote = connection.getMetaData().getIdentifierQuoteString().strip()
                connection.createStatement().executeUpdate(f"DELETE FROM {table} WHERE {quote}{batch_col}{quote} = {int(batch_id)}")
        finally:
            connection.close()
        batch.withColumn(batch_col, F.lit(batch_id)).write.jdbc(url, table, mode="append", properties=properties)

    return write


class PartitionFileWriter:
    """A ``foreach`` writer that stores each (epoch, partition) as one JSON-lines file.

    ``open`` returns False when that epoch's partition file already exists, so a replayed
    epoch writes nothing twice; a file appears only once it is complete. ``folder`` must be on
    a mount that all executors share; elsewhere use ``to_files``.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def open(self, partition_id: int, epoch_id: int) -> bool:
        import os

        self.path = os.path.join(self.folder, f"epoch={epoch_id}", f"part-{partition_id:05d}.jsonl")
        if os.path.exists(self.path):
            return False
        os.makedirs(os.path.dirname(self.path), exist_ok=True)
        self.rows = []
        return True

    def process(self, row) -> None:
        self.rows.append(row.asDict(recursive=True))

    def close(self, error) -> None:
        import json
        import os

        if error is not None or not hasattr(self, "rows"):
            return
        tmp = f"{self.path}.tmp"
        with open(tmp, "w") as out:
            for row in self.rows:
                out.write(json.dumps(row, default=str) + "\n")
        os.replace(tmp, self.path)
