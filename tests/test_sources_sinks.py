import json
import os

from pyspark.sql import functions as F

from streamlake.operators import records as rec
from streamlake.sources.files import csv_stream, scan_table, scan_text
from streamlake.sources.jdbc import scan_jdbc
from streamlake.streaming.runner import progress_metrics, progress_offsets, progress_table, run_to_end
from streamlake.streaming.sinks import PartitionFileWriter, jdbc_batch_writer, to_files, to_foreach, write_jdbc


def test_jdbc_round_trip_in_embedded_derby(spark):
    url = "jdbc:derby:memory:streamlake_brands;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    brands = spark.createDataFrame([(1, "Ma"), (2, "Po"), (3, "Ge")], "id int, brand string")
    write_jdbc(brands, url, "BRANDS", "overwrite", **props)
    back = scan_jdbc(spark, url, "BRANDS", "id", 1, 3, 2, **props)
    assert sorted(r["brand"] for r in back.collect()) == ["Ge", "Ma", "Po"]


def test_csv_stream_with_declared_schema(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/users.csv", "w") as f:
        f.write("ann,31\nbob,\ncy,abc\n")
    users = csv_stream(spark, f"{scratch}/in", "name string, age int", quote="\u0000")
    run_to_end(to_files(users, f"{scratch}/out", f"{scratch}/cp"))
    got = {r.name: r.age for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {"ann": 31, "bob": None, "cy": None}


def test_file_sink_restart_adds_nothing(spark, scratch):
    spark.range(10).write.parquet(f"{scratch}/src")
    stream = spark.readStream.schema("id long").parquet(f"{scratch}/src")
    for _ in range(2):
        run_to_end(to_files(stream, f"{scratch}/out", f"{scratch}/cp"))
    assert spark.read.parquet(f"{scratch}/out").count() == 10


def test_foreach_writer_skips_committed_epochs(spark, scratch):
    spark.range(6).write.parquet(f"{scratch}/src")
    stream = spark.readStream.schema("id long").parquet(f"{scratch}/src")
    run_to_end(to_foreach(stream, PartitionFileWriter(f"{scratch}/out"), "append", f"{scratch}/cp"))
    files = [os.path.join(d, f) for d, _, fs in os.walk(f"{scratch}/out") for f in fs]
    ids = sorted(json.loads(line)["id"] for p in files for line in open(p))
    assert ids == list(range(6))
    writer = PartitionFileWriter(f"{scratch}/out")
    existing = os.path.basename(os.path.dirname(files[0]))
    epoch = int(existing.split("=")[1])
    part = int(os.path.basename(files[0])[5:10])
    assert writer.open(part, epoch) is False


def test_scan_text_spreads_lines(spark, scratch):
    spark.createDataFrame([(f"line {i}",) for i in range(50)], "value string").coalesce(1).write.text(f"{scratch}/t")
    lines = scan_text(spark, f"{scratch}/t", 5)
    assert lines.rdd.getNumPartitions() >= 5 and lines.count() == 50


def test_user_row_functions(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "c"), (3, "")], "id long, text string")
    doubled = rec.map_rows(df, lambda b: b.assign(id=b["id"] * 2), "id long, text string")
    assert sorted(r.id for r in doubled.collect()) == [2, 4, 6]
    kept = rec.filter_rows(df, lambda b: b["text"].str.len() > 0)
    assert sorted(r.id for r in kept.collect()) == [1, 2]

    def explode_words(b):
        rows = [(i, w) for i, t in zip(b["id"], b["text"]) for w in t.split()]
        import pandas as pd

        return pd.DataFrame(rows, columns=["id", "word"])

    words = rec.flat_map_rows(df, explode_words, "id long, word string")
    assert sorted(r.word for r in words.collect()) == ["a", "b", "c"]
    agg = rec.aggregate_by(df, F.col("id") % 2, F.length("text"), F.sum)
    assert {r.key: r.value for r in agg.collect()} == {1: 3, 0: 1}
    typed = rec.apply_schema(spark.createDataFrame([("d1", "2.5"), ("d2", "x")], "device string, signal string"),
                             "device string, signal double")
    assert [r.signal for r in typed.orderBy("device").collect()] == [2.5, None]


def test_progress_reports_as_rows(spark):
    # A made-up progress report with broker offsets per partition.
    start, end = {"orders": {"0": 7, "1": 40}}, {"orders": {"0": 19, "1": 40}}
    report = {
        "id": "q", "runId": "r", "name": "counts", "timestamp": "2026-03-02T08:15:00.000Z", "batchId": 6,
        "numInputRows": 12, "inputRowsPerSecond": 2.5, "processedRowsPerSecond": 48.0,
        "durationMs": {"triggerExecution": 250, "getOffset": 9},
        "eventTime": {"watermark": "2026-03-02T08:00:00.000Z"},
        "stateOperators": [{"numRowsTotal": 31, "numRowsUpdated": 4}],
        "sources": [{"description": "KafkaSource", "startOffset": json.dumps(start), "endOffset": json.dumps(end), "numInputRows": 12}],
        "sink": {"description": "MemorySink"},
    }
    table = progress_table(spark, [report])
    m = progress_metrics(table).first()
    assert (m.numInputRows, m.trigger_ms, m.state_rows) == (12, 250, 31)
    advance = {r.partition: r.advance for r in progress_offsets(table).collect()}
    assert advance == {"0": 12, "1": 0}


def test_replayed_batch_replaces_a_half_written_one(spark):
    url, props = "jdbc:derby:memory:streamlake_batches;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    write = jdbc_batch_writer(url, "REVIEWS", **props)
    rows = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    write(rows.where("id = 1"), 0)
    write(rows.where("id = 2"), 1)  # an attempt that stopped early
    write(rows.where("id > 1"), 1)
    back = scan_jdbc(spark, url, "REVIEWS", **props)
    assert sorted(map(tuple, back.select("id", "batch_id").collect())) == [(1, 0), (2, 1), (3, 1)]


def test_folder_named_by_uri_streams_all_its_rows(spark, scratch):
    spark.range(100).repartition(3).write.parquet(f"{scratch}/ids.parquet")
    stream = scan_table(spark, f"file:{scratch}/ids.parquet", "id long", streaming=True)
    run = to_files(stream, f"{scratch}/copy", f"{scratch}/state").trigger(availableNow=True).start()
    run.awaitTermination()
    assert spark.read.parquet(f"{scratch}/copy").count() == 100
