import datetime as dt

from pyspark.sql import functions as F

from streamlake.operators import devices as dev
from streamlake.plans.common import stream_to_files

LINES = [
    (1, "file", "d1\ta\t2.0\t2017-01-01"),
    (2, "file", "d2\ta\t2.2\t2017-01-01"),
    (3, "file", "d3\tb\t2.5\t2017-01-02"),
    (4, "file", "d1\ta\t12.0\t2017-01-02"),
    (5, "file", "d4\tb\t10.0\t2017-01-03\textra"),
    (6, "file", "d5\ta\tx\t2017-01-03"),
    (7, "file", "d6\ta\t1.0"),
    (8, "file", "d7\ta\t1.0\t03/02/2017"),
    (9, "socket", "d8 b NaN 2017-02-30"),
    (10, "socket", ""),
    (11, "socket", "   "),
]


def _feed(spark):
    return spark.createDataFrame(LINES, "feed_id long, channel string, line string")


def test_parse_and_rejects_partition_the_feed(spark):
    readings = dev.parse_devices(_feed(spark))
    rejects = dev.parse_rejects(_feed(spark))
    assert sorted(r.feed_id for r in readings.collect()) == [1, 2, 3, 4, 5, 9]
    reasons = {r.feed_id: r.reason for r in rejects.collect()}
    assert reasons == {6: "signal", 7: "short", 8: "date", 10: "short", 11: "short"}
    nan_row = readings.where("feed_id = 9").first()
    assert nan_row.time == dt.date(2017, 3, 2)


def test_filters_and_aggregates(spark):
    readings = dev.parse_devices(_feed(spark)).where(F.col("feed_id") <= 5)
    above = sorted(r.device for r in dev.devices_above(readings, 2.2).collect())
    assert above == ["d1", "d3", "d4"]
    strong = [r.device for r in dev.select_where(readings, ["device"], F.col("signal") > 10).collect()]
    assert strong == ["d1"]
    stats = {r.type: (r.readings, round(r.avg_signal, 4)) for r in dev.avg_by(readings, ["type"], "signal").collect()}
    assert stats == {"a": (3, 5.4), "b": (2, 6.25)}


def test_nan_semantics(spark):
    readings = dev.parse_devices(_feed(spark))
    assert 9 not in [r.feed_id for r in dev.devices_above(readings, 2.2).collect()]
    assert 9 in [r.feed_id for r in dev.select_where(readings, ["feed_id"], F.col("signal") > 10).collect()]


def test_stream_equals_batch(spark, scratch):
    _feed(spark).write.parquet(f"{scratch}/feed")
    stream = spark.readStream.schema("feed_id long, channel string, line string").parquet(f"{scratch}/feed")
    streamed = stream_to_files(dev.parse_devices(stream), "parse_check")
    batch = dev.parse_devices(_feed(spark))
    def as_text(rows):
        return sorted(tuple(str(x) for x in r) for r in rows)

    assert as_text(streamed.collect()) == as_text(batch.collect())


def test_outer_enrich_keeps_stream_side(spark):
    readings = dev.parse_devices(_feed(spark))
    types = spark.createDataFrame([("a", "climate", "degC"), ("z", "other", "x")], "type string, category string, unit string")
    outer = dev.enrich_outer(readings, types, "type")
    assert outer.count() == readings.count()
    assert dev.enrich_inner(readings, types, "type").count() == 3


def test_limit_breaches(spark):
    feed = spark.createDataFrame(
        [(1, "file", "d1\tthermo\t50\t2026-03-02"), (2, "file", "d1\tthermo\tNaN\t2026-03-02"),
         (3, "file", "d2\tthermo\tInfinity\t2026-03-02"), (4, "file", "d3\tmotion\t99\t2026-03-02"),
         (5, "file", "d4\tthermo\t45\t2026-03-02")],
        "feed_id long, channel string, line string",
    )
    types = spark.createDataFrame([("thermo", 45.0), ("motion", None)], "type string, max_signal double")
    got = {r.feed_id: r.excess for r in dev.limit_breaches(dev.parse_devices(feed), types).collect()}
    assert got == {1: 5.0, 3: float("inf")}
