"""Starting, running, restarting and monitoring streaming queries."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_stream(writer: DataStreamWriter, name: str | None = None, interval: str | None = None) -> StreamingQuery:
    """Start a named query.

    With ``interval`` it triggers every interval until stopped; without it the query
    processes everything available now, in as many micro-batches as the source's rate
    limits make, and then ends.
    """
    if name is not None:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(writer: DataStreamWriter, name: str | None = None) -> StreamingQuery:
    """Process all available input, wait for the query to end and re-raise its failure."""
    query = run_stream(writer, name)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def resume_from_checkpoint(build: Callable[[], DataStreamWriter], name: str | None = None) -> StreamingQuery:
    """Restart a query from the checkpoint its writer names.

    ``build`` recreates the same writer (same checkpoint); Spark restores source offsets
    and aggregation state, so counts continue without loss or double counting.
    """
    return run_to_end(build(), name)


def fan_out(
    stream: DataFrame, branches: Mapping[str, Callable[[DataFrame], DataStreamWriter]], interval: str | None = None
) -> dict[str, StreamingQuery]:
    """Start several named queries on one input; each branch builds its own sink.

    Returns Spark's handles by name (``id``, ``name``, ``explain``, ``stop``, ``exception``).
    """
    return {name: run_stream(build(stream), name, interval) for name, build in branches.items()}


def await_all(queries: Mapping[str, StreamingQuery]) -> None:
    """Wait for every query of a fan-out; re-raise the first failure."""
    for query in queries.values():
        query.awaitTermination()
    for name, query in queries.items():
        if query.exception() is not None:
            raise RuntimeError(f"{name}: {query.exception()}")


PROGRESS_SCHEMA = (
    "id string, runId string, name string, timestamp string, batchId bigint, numInputRows bigint, "
    "inputRowsPerSecond double, processedRowsPerSecond double, durationMs map<string,bigint>, "
    "eventTime map<string,string>, "
    "stateOperators array<struct<operatorName:string,numRowsTotal:bigint,numRowsUpdated:bigint,"
    "numRowsDroppedByWatermark:bigint,memoryUsedBytes:bigint>>, "
    "sources array<struct<description:string,startOffset:string,endOffset:string,latestOffset:string,"
    "numInputRows:bigint,inputRowsPerSecond:double,processedRowsPerSecond:double>>, "
    "sink struct<description:string,numOutputRows:bigint>"
)


def progress_table(spark: SparkSession, reports: list) -> DataFrame:
    """Progress reports (dicts or JSON text, as ``recentProgress`` gives) as typed rows.

    Reports are small, one per trigger; they are parsed with ``from_json`` on executors.
    """
    texts = [r if isinstance(r, str) else json.dumps(r, default=str) if isinstance(r, dict) else r.json for r in reports]
    raw = spark.createDataFrame([(t,) for t in texts], "json string")
    return raw.select(F.from_json("json", PROGRESS_SCHEMA).alias("p")).select("p.*")


def progress_metrics(progress: DataFrame) -> DataFrame:
    """One row per trigger: rows, rates, durations, watermark and state rows."""
    return progress.select(
        "name",
        "batchId",
        F.col("timestamp").try_cast("timestamp").alias("trigger_at"),
        "numInputRows",
        "inputRowsPerSecond",
        "processedRowsPerSecond",
        F.col("durationMs")["triggerExecution"].alias("trigger_ms"),
        F.col("durationMs")["addBatch"].alias("add_batch_ms"),
        F.col("durationMs")["latestOffset"].alias("latest_offset_ms"),
        F.col("eventTime")["watermark"].try_cast("timestamp").alias("watermark"),
        F.aggregate(
            F.coalesce(F.col("stateOperators"), F.array()), F.lit(0).cast("bigint"), lambda acc, s: acc + s["numRowsTotal"]
        ).alias("state_rows"),
        F.aggregate(
            F.coalesce(F.col("stateOperators"), F.array()),
            F.lit(0).cast("bigint"),
            lambda acc, s: acc + F.coalesce(s["numRowsDroppedByWatermark"], F.lit(0).cast("bigint")),
        ).alias("rows_dropped_by_watermark"),
        F.col("sink")["numOutputRows"].alias("output_rows"),
    )


def progress_offsets(progress: DataFrame) -> DataFrame:
    """Per-source, per-topic, per-partition offsets of each trigger, with the advance.

    Broker offsets arrive as ``{"topic": {"0": 12, ...}}``; file sources report a log
    offset, which appears as partition ``log``.
    """
    per_source = progress.select("name", "batchId", F.posexplode("sources").alias("source_no", "s"))
    offsets_type = "map<string,map<string,bigint>>"
    nested = per_source.select(
        "name",
        "batchId",
        "source_no",
        F.col("s.description").alias("source"),
        F.from_json("s.startOffset", offsets_type).alias("start"),
        F.from_json("s.endOffset", offsets_type).alias("end"),
        F.get_json_object("s.startOffset", "$.logOffset").try_cast("bigint").alias("start_log"),
        F.get_json_object("s.endOffset", "$.logOffset").try_cast("bigint").alias("end_log"),
    )
    broker = (
        nested.select("name", "batchId", "source_no", "source", "start", F.explode_outer("end").alias("topic", "parts"))
        .select(
            "name",
            "batchId",
            "source_no",
            "source",
            "topic",
            F.explode_outer("parts").alias("partition", "end_offset"),
            "start",
        )
        .select(
            "name",
            "batchId",
            "source",
            "topic",
            "partition",
            F.col("start")[F.col("topic")][F.col("partition")].alias("start_offset"),
            "end_offset",
        )
        .where(F.col("topic").isNotNull())
    )
    files = nested.where(F.col("end_log").isNotNull()).select(
        "name",
        "batchId",
        "source",
        F.lit(None).cast("string").alias("topic"),
        F.lit("log").alias("partition"),
        F.col("start_log").alias("start_offset"),
        F.col("end_log").alias("end_offset"),
    )
    both = broker.unionByName(files)
    return both.withColumn("advance", F.col("end_offset") - F.coalesce(F.col("start_offset"), F.lit(-1)))


def metrics_with_offsets(progress: DataFrame) -> DataFrame:
    """``progress_metrics`` with each trigger's list of source ``offsets``, one entry per source partition."""
    offset = F.struct("source", "topic", "partition", "start_offset", "end_offset", "advance")
    offsets = progress_offsets(progress).groupBy("name", "batchId").agg(F.array_sort(F.collect_list(offset)).alias("offsets"))
    return progress_metrics(progress).join(offsets, ["name", "batchId"], "left")
