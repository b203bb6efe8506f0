import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from streamlake.operators import words as wd
from streamlake.plans import words
from streamlake.plans.common import stream_updates
from streamlake.plans.words import restartable_word_count, stream_word_counts_in_batches
from streamlake.sources.tables import SCHEMAS
from streamlake.streaming import lateness
from streamlake.streaming.runner import await_all, fan_out
from streamlake.streaming.sinks import read_state, to_files, to_state
from streamlake.streaming.windows import flat_windows, sliding_counts

UTC = dt.timezone.utc


def t(hh, mm, ss=0):
    return dt.datetime(2017, 1, 1, hh, mm, ss, tzinfo=UTC)


# Late-data replay: one file per micro-batch, (word, event time).
BATCHES = [
    [("cat", t(12, 2)), ("dog", t(12, 7))],
    [("dog", t(12, 14))],
    [("dog", t(12, 4)), ("owl", t(12, 21))],
    [("fox", t(12, 4))],
    [("donkey", t(12, 4))],
    [("end", t(12, 40))],
]

APPEND = {
    (t(11, 55), "cat", 1), (t(11, 55), "dog", 1), (t(11, 55), "fox", 1),
    (t(12, 0), "cat", 1), (t(12, 0), "dog", 2), (t(12, 0), "fox", 1),
    (t(12, 5), "dog", 2), (t(12, 10), "dog", 1), (t(12, 15), "owl", 1), (t(12, 20), "owl", 1),
}


def _write_batches(folder):
    os.makedirs(folder)
    base = 1_700_000_000
    line_id = 0
    for k, rows in enumerate(BATCHES):
        cols = {"line_id": [], "doc_id": [], "line_no": [], "value": [], "event_time": [], "arrived_at": []}
        for word, ts in rows:
            cols["line_id"].append(line_id)
            cols["doc_id"].append(1)
            cols["line_no"].append(line_id)
            cols["value"].append(word)
            cols["event_time"].append(ts)
            cols["arrived_at"].append(t(13, 0) + dt.timedelta(hours=k))
            line_id += 1
        schema = pa.schema([
            ("line_id", pa.int64()), ("doc_id", pa.int64()), ("line_no", pa.int32()), ("value", pa.string()),
            ("event_time", pa.timestamp("us", tz="UTC")), ("arrived_at", pa.timestamp("us", tz="UTC")),
        ])
        path = os.path.join(folder, f"batch-{k}.parquet")
        pq.write_table(pa.table(cols, schema=schema), path)
        os.utime(path, (base + 10 * k, base + 10 * k))


def _as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def _naive(rows):
    return {(ts.astimezone(UTC).replace(tzinfo=None), w, n) for ts, w, n in rows}


def _judged(spark):
    rows = [(k, w, ts) for k, batch in enumerate(BATCHES) for w, ts in batch]
    df = spark.createDataFrame(rows, "batch int, word string, event_time timestamp")
    return lateness.batch_lateness(df, "event_time", "batch", ["word"], "10 minutes", "5 minutes", "10 minutes")


def test_append_mode_stream_matches_expected_and_backtest(spark, scratch):
    folder = f"{scratch}/lines"
    _write_batches(folder)
    live = stream_word_counts_in_batches(spark, folder, "append")
    got = _as_set(live, ["window_start", "word", "count"])
    assert got == _naive(APPEND)
    backtest = lateness.finalized_counts_by_batch(_judged(spark), ["word"], "10 minutes")
    assert _as_set(backtest, ["window_start", "word", "count"]) == got


def test_update_mode_rows_match_backtest(spark, scratch):
    folder = f"{scratch}/lines"
    _write_batches(folder)
    live = stream_word_counts_in_batches(spark, folder, "update")
    assert live.count() == 14
    changed = lateness.changed_counts(_judged(spark), ["word"])
    assert changed.count() == 14
    assert _as_set(changed, ["window_start", "word", "count"]) == _as_set(live, ["window_start", "word", "count"])


def test_changes_of_every_trigger_come_from_the_state(spark, scratch):
    folder = f"{scratch}/lines"
    _write_batches(folder)
    lines = spark.readStream.schema(SCHEMAS["text_lines"]).option("maxFilesPerTrigger", 1).parquet(folder)
    tokens = wd.split_timed_words(lines, keep=("event_time",)).withWatermark("event_time", "10 minutes")
    counts = tokens.groupBy(F.window("event_time", "10 minutes", "5 minutes"), "word").count()
    kept = spark.conf.get("spark.sql.streaming.minBatchesToRetain")
    changed = flat_windows(stream_updates(counts, "changes", ["window", "word", "count"]), ["word", "count"])
    assert spark.conf.get("spark.sql.streaming.minBatchesToRetain") == kept
    expected = lateness.changed_counts(_judged(spark), ["word"])
    assert changed.count() == 14
    assert _as_set(changed, ["window_start", "word", "count"]) == _as_set(expected, ["window_start", "word", "count"])
    assert "changeStartBatchId=0" in changed._jdf.queryExecution().toString()


def test_late_counts_report_dropped(spark):
    late = _as_set(lateness.late_counts(_judged(spark), ["word"]), ["window_start", "word", "count", "dropped"])
    assert (dt.datetime(2017, 1, 1, 11, 55), "donkey", 0, 1) in late
    assert (dt.datetime(2017, 1, 1, 12, 0), "donkey", 0, 1) in late
    total = sum(r[2] + r[3] for r in late)
    assert total == 2 * sum(len(b) for b in BATCHES)


def test_sliding_windows_golden(spark):
    rows = [("a", t(12, 0, 3)), ("a", t(12, 0, 7)), ("b", t(12, 0, 10)), ("c", None)]
    df = spark.createDataFrame(rows, "word string, timestamp timestamp")
    got = _as_set(sliding_counts(df, "timestamp", ["word"], "10 seconds", "5 seconds"), ["window_start", "word", "count"])
    assert got == _naive({
        (t(11, 59, 55), "a", 1), (t(12, 0, 0), "a", 2), (t(12, 0, 5), "a", 1), (t(12, 0, 5), "b", 1), (t(12, 0, 10), "b", 1),
    })


def test_restart_continues_counts(spark, scratch):
    schema = pa.schema([
        ("line_id", pa.int64()), ("doc_id", pa.int64()), ("line_no", pa.int32()), ("value", pa.string()),
        ("event_time", pa.timestamp("us", tz="UTC")), ("arrived_at", pa.timestamp("us", tz="UTC")),
    ])
    folder = f"{scratch}/lines"
    os.makedirs(folder)

    def put(name, text):
        pq.write_table(pa.table({"line_id": [1], "doc_id": [1], "line_no": [1], "value": [text],
                                 "event_time": [None], "arrived_at": [t(1, 0)]}, schema=schema), f"{folder}/{name}")

    put("a.parquet", "apache spark")
    first = restartable_word_count(spark, folder, f"{scratch}/cp", "restart_first")
    assert {r.value: r["count"] for r in first.collect()} == {"apache": 1, "spark": 1}
    put("b.parquet", "apache hadoop")
    second = restartable_word_count(spark, folder, f"{scratch}/cp", "restart_second")
    assert {r.value: r["count"] for r in second.collect()} == {"apache": 2, "hadoop": 1, "spark": 1}


def test_word_count_and_totals(spark):
    lines = spark.createDataFrame([("a b",), ("a  b",), ("",), ("   ",)], "value string")
    counts = {r.value: r["count"] for r in wd.word_count(lines).collect()}
    assert counts == {"a": 2, "b": 2, "": 2}
    total = wd.running_total(lines).first()
    assert (total.lines, total.tokens) == (4, 6)
    assert lines.select(F.lit(1)).count() == 4


def test_queries_on_one_stream_keep_files_and_counts(spark, scratch):
    spark.range(100).selectExpr("id", "id % 3 as kind").write.parquet(f"{scratch}/rows")
    stream = spark.readStream.schema("id long, kind long").parquet(f"{scratch}/rows")
    counts = (F.count_if(F.col("id") < 50).alias("low"), F.count_if(F.col("id") >= 50).alias("high"))
    branches = {
        "copies": lambda s: to_files(s, f"{scratch}/copies", f"{scratch}/copies-state"),
        "kinds": lambda s: to_state(s.groupBy("kind").agg(*counts), f"{scratch}/kinds"),
    }
    running = fan_out(stream, branches)
    await_all(running)
    assert {name: query.name for name, query in running.items()} == {"copies": "copies", "kinds": "kinds"}
    assert spark.read.parquet(f"{scratch}/copies").count() == 100
    kinds = read_state(spark, f"{scratch}/kinds", ["kind", "low", "high"])
    assert sorted(map(tuple, kinds.collect())) == [(0, 17, 17), (1, 17, 16), (2, 16, 17)]


def test_hourly_streams_hold_few_state_partitions(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with words._hourly_state(spark, small_dir):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
