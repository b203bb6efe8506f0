"""Landing files as a line stream, and rules that users write, on small made-up rows."""

import os

from pyspark.sql import functions as F

from streamlake.operators.records import findings
from streamlake.plans import devices


def test_every_landing_file_is_accounted_for(spark, scratch):
    def land(source, text):
        os.makedirs(f"{scratch}/source={source}")
        with open(f"{scratch}/source={source}/lines.txt", "w", newline="") as out:
            out.write(text)

    land("one", "hub\tt\t1.5\t2026-03-02\r\n\nhub\tt\t1.5\t2026-03-02\nhub\tt\tx\t2026-03-02\rhub\tt\tNaN\t2026-02-30\n")
    land("007", "\n")
    first = {r.source: tuple(r)[1:7] for r in devices.landing_file_intake(spark, scratch).collect()}
    dates = [str(d) for d in first["one"][4:]]
    assert first["one"][:4] == (5, 3, 2, 1) and dates == ["2026-03-02", "2026-03-02"]
    assert first["007"] == (1, 0, 1, 0, None, None)
    land("late", "hub\tt\t1\t2026-03-05\n")
    second = devices.landing_file_intake(spark, scratch).collect()
    assert {r.source: tuple(r)[1:7] for r in second if r.source != "late"} == first
    assert len(second) == 3 and all(r.read_at is not None for r in second)


def test_rules_give_none_one_or_several_findings(spark):
    rules = {"odd": lambda r: r["id"] % 2 == 1, "large": lambda r: r["id"] > 5, "unknown": lambda r: r["name"].isna()}
    rows = spark.range(8).withColumn("name", F.when(F.col("id") != 7, F.lit("x")))
    got = sorted(map(tuple, findings(rows, rules, ["id"]).collect()))
    assert got == [(1, "odd"), (3, "odd"), (5, "odd"), (6, "large"), (7, "large"), (7, "odd"), (7, "unknown")]
    assert findings(rows.limit(0), rules, ["id"]).isEmpty()
