"""Word counts over the ``text_lines`` line stream: running, windowed, watermarked and late.

Tokens are the single-space split of each line, as Java's ``String.split(" ")`` gives
them: case, punctuation, tabs and empty tokens are kept.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.functions.time import utc_floor
from streamlake.operators import words as wd
from streamlake.plans.common import state_partitions, stream_to_files, stream_to_state, stream_to_table, stream_updates
from streamlake.session import run_folder, unique_name, use_utc
from streamlake.sources.files import replay_by_hour
from streamlake.sources.tables import SCHEMAS, table
from streamlake.streaming import lateness
from streamlake.streaming.runner import run_to_end
from streamlake.streaming.sinks import read_state, to_query_table, to_state
from streamlake.streaming.windows import flat_windows, sliding_counts, sorted_windows, watermarked_counts

# Most lines of one trigger that a partition of state takes.
LINES_PER_TASK = 10_000

# DuckDB: the Java-style single-space split of text_lines.value.
TOKENS_CTE = """
WITH lines AS (
  SELECT *, CASE WHEN value = '' THEN ['']
                 WHEN regexp_full_match(value, ' +') THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines),
tokens AS (
  SELECT line_id, doc_id, arrived_at, event_time, generate_subscripts(toks, 1) - 1 AS pos, unnest(toks) AS word
  FROM lines)
"""

SPLIT_WORDS_SQL = TOKENS_CTE + "SELECT line_id, CAST(pos AS INTEGER) AS pos, word FROM tokens"
TIMED_WORDS_SQL = TOKENS_CTE + """
SELECT line_id, CAST(pos AS INTEGER) AS pos, word, arrived_at AS timestamp, event_time FROM tokens"""
RUNNING_WORD_COUNT_SQL = TOKENS_CTE + "SELECT word AS value, count(*) AS count FROM tokens GROUP BY word"
WORD_COUNT_RESTART_SQL = RUNNING_WORD_COUNT_SQL
SLIDING_WORD_COUNT_SQL = TOKENS_CTE + """
SELECT to_timestamp(w * 5) AS window_start, to_timestamp(w * 5 + 10) AS window_end, word, count(*) AS count
FROM (SELECT word, epoch_us(arrived_at) // 5000000 - k AS w FROM tokens, (VALUES (0), (1)) AS t(k))
GROUP BY ALL"""
WATERMARKED_WORD_COUNT_SQL = SLIDING_WORD_COUNT_SQL
RUNNING_LINE_TOTAL_SQL = """
SELECT count(*) AS lines,
       CAST(sum(CASE WHEN value = '' THEN 1 WHEN regexp_full_match(value, ' +') THEN 0
                     ELSE len(string_split(rtrim(value, ' '), ' ')) END) AS BIGINT) AS tokens
FROM text_lines"""

# DuckDB: tokens judged against the watermark of the micro-batch before theirs, one batch per arrival hour.
LATENESS_CTE = TOKENS_CTE + """,
batches AS (SELECT DISTINCT date_trunc('hour', arrived_at) AS batch FROM text_lines),
batch_max AS (
  SELECT date_trunc('hour', arrived_at) AS batch, max(epoch_us(event_time)) AS m
  FROM tokens WHERE event_time IS NOT NULL GROUP BY 1),
thresholds AS (
  SELECT b.batch, max(m.m) OVER (ORDER BY b.batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - 600000000 AS thr
  FROM batches b LEFT JOIN batch_max m USING (batch)),
judged AS (
  SELECT date_trunc('hour', t.arrived_at) AS batch, t.word,
         (epoch_us(t.event_time) // 300000000 - k) * 300000000 AS s, epoch_us(t.event_time) AS et
  FROM tokens t, (VALUES (0), (1)) AS v(k) WHERE t.event_time IS NOT NULL),
flagged AS (
  SELECT j.*, (h.thr IS NULL OR j.s + 600000000 > h.thr) AS kept
  FROM judged j JOIN thresholds h USING (batch))
"""
LATE_WORD_COUNTS_SQL = LATENESS_CTE + """
SELECT make_timestamp(s)::TIMESTAMPTZ AS window_start, make_timestamp(s + 600000000)::TIMESTAMPTZ AS window_end, word,
       count(*) FILTER (WHERE kept) AS count, count(*) FILTER (WHERE NOT kept) AS dropped
FROM flagged GROUP BY ALL"""
FINALIZED_WINDOW_COUNTS_SQL = LATENESS_CTE + """
SELECT make_timestamp(s)::TIMESTAMPTZ AS window_start, make_timestamp(s + 600000000)::TIMESTAMPTZ AS window_end, word,
       count(*) AS count
FROM flagged WHERE kept AND s + 600000000 <= (SELECT max(et) FROM flagged WHERE kept) - 600000000
GROUP BY ALL"""
CHANGED_WORD_COUNTS_SQL = LATENESS_CTE + """
SELECT batch AS batch_start, window_start, window_end, word,
       CAST(sum(added) OVER (PARTITION BY window_start, word ORDER BY batch) AS BIGINT) AS count
FROM (SELECT batch, make_timestamp(s)::TIMESTAMPTZ AS window_start,
             make_timestamp(s + 600000000)::TIMESTAMPTZ AS window_end, word, count(*) AS added
      FROM flagged WHERE kept GROUP BY ALL)"""


def _lines(spark: SparkSession, sf_dir: str, streaming: bool = False) -> DataFrame:
    use_utc(spark)
    return table(spark, sf_dir, "text_lines", streaming=streaming)


def split_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per token: line_id, pos, word."""
    return wd.split_words(_lines(spark, sf_dir), keep=("line_id",))


def timed_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens with their line's arrival time (``timestamp``) and event time."""
    lines = _lines(spark, sf_dir).withColumnRenamed("arrived_at", "timestamp")
    tokens = wd.split_timed_words(lines, keep=("line_id", "timestamp", "event_time"))
    return tokens.select("line_id", "pos", "word", "timestamp", "event_time")


def running_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running token counts of the line stream, complete mode, named query with a checkpoint."""
    return stream_to_state(wd.word_count(_lines(spark, sf_dir, streaming=True)), "running_word_count", ["value", "count"])


def _stamped_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    lines = _lines(spark, sf_dir, streaming=True).select("value", F.col("arrived_at").alias("timestamp"))
    return wd.split_timed_words(lines, keep=("timestamp",)).select("word", "timestamp")


def sliding_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens per 10 s window sliding every 5 s on arrival time, sorted by window then word."""
    counts = sliding_counts(_stamped_words(spark, sf_dir), "timestamp", ["word"], "10 seconds", "5 seconds")
    result = stream_to_state(sorted_windows(counts, ["word"]), "sliding_word_count", ["window", "word", "count"])
    return sorted_windows(flat_windows(result, ["word", "count"]), ["word"])


def watermarked_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sliding arrival-time count with a one-minute watermark, complete mode."""
    counts = watermarked_counts(
        _stamped_words(spark, sf_dir), "timestamp", ["word"], "10 seconds", "5 seconds", "1 minute"
    )
    result = stream_to_state(counts, "watermarked_word_count", ["window", "word", "count"])
    return flat_windows(result, ["word", "count"])


def restartable_word_count(spark: SparkSession, folder: str, checkpoint: str, name: str) -> DataFrame:
    """Run the running word count over the line files in ``folder`` on a fixed checkpoint.

    Call it again after new files arrive: the query resumes from the offsets and counts
    in ``checkpoint``, so no file is counted twice and none is lost. Returns the
    complete result.
    """
    lines = spark.readStream.schema(SCHEMAS["text_lines"]).parquet(folder)
    run_to_end(to_state(wd.word_count(lines), checkpoint), name)
    return read_state(spark, checkpoint, ["value", "count"])


def running_line_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Global running count of lines and tokens: one row."""
    return stream_to_table(wd.running_total(_lines(spark, sf_dir, streaming=True)), "running_line_total", "complete")


def _judged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens with event time, micro-batched by arrival hour, judged by the 10-minute watermark."""
    lines = _lines(spark, sf_dir).withColumn("batch", utc_floor("arrived_at", 3600))
    tokens = wd.split_words(lines, keep=("batch", "event_time"))
    return lateness.batch_lateness(
        tokens, "event_time", "batch", ["word"], "10 minutes", "5 minutes", "10 minutes", batches=lines.select("batch")
    )


def _hourly_state(spark: SparkSession, sf_dir: str) -> AbstractContextManager[None]:
    """State partitions for the largest arrival hour, one for every ``LINES_PER_TASK`` lines."""
    hours = _lines(spark, sf_dir).groupBy(F.date_trunc("hour", "arrived_at")).count()
    return state_partitions(spark, -(-(hours.agg(F.max("count")).first()[0] or 1) // LINES_PER_TASK))


def _hourly_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens as a live stream that gets one arrival hour per trigger; ``hour`` is that hour."""
    lines = replay_by_hour(_lines(spark, sf_dir), "arrived_at", run_folder(spark, "hourly_lines"))
    timed = lines.withColumn("hour", F.date_trunc("hour", "arrived_at"))
    return wd.split_timed_words(timed, keep=("event_time", "hour")).select("word", "event_time", "hour")


def finalized_window_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each 10-minute window's word counts, written once when the watermark passes its end; its state is then freed."""
    counts = watermarked_counts(_hourly_tokens(spark, sf_dir), "event_time", ["word"], "10 minutes", "5 minutes", "10 minutes")
    with _hourly_state(spark, sf_dir):
        return stream_to_files(counts, "finalized_window_counts")


def late_word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Kept and watermark-dropped tokens per window and word, open windows included."""
    return lateness.late_counts(_judged(spark, sf_dir), ["word"])


def changed_word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """After every arrival hour, the windows and words whose count rose, with their count to date."""
    tokens = _hourly_tokens(spark, sf_dir).withWatermark("event_time", "10 minutes")
    # A count changes with its latest token, so that token's hour tells the trigger.
    counts = tokens.groupBy(F.window("event_time", "10 minutes", "5 minutes"), "word").agg(
        F.max("hour").alias("batch_start"), F.count(F.lit(1)).alias("count")
    )
    with _hourly_state(spark, sf_dir):
        changed = stream_updates(counts, "changed_word_counts", ["window", "word", "batch_start", "count"])
    return changed.select("batch_start", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "word", "count")


def stream_word_counts_in_batches(spark: SparkSession, folder: str, mode: str, delay: str = "10 minutes") -> DataFrame:
    """Event-time word counts of line files delivered one file per trigger, in ``mode``.

    The live counterpart of the arrival-hour reports above: the watermark is declared
    before the grouping, so append mode frees each window's state once it is emitted.
    """
    lines = spark.readStream.schema(SCHEMAS["text_lines"]).option("maxFilesPerTrigger", 1).parquet(folder)
    tokens = wd.split_timed_words(lines, keep=("event_time",)).select("word", "event_time")
    counts = watermarked_counts(tokens, "event_time", ["word"], "10 minutes", "5 minutes", delay)
    name = unique_name("word_counts_by_batch")
    run_to_end(to_query_table(counts, name, mode, run_folder(spark, name)), name)
    return spark.table(name)
