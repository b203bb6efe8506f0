"""The warehouse folder and the closed model loop that keeps its state there."""

import datetime as dt
import os

import duckdb

from streamlake.operators.warehouse import Warehouse
from streamlake.plans import facts
from streamlake.sources.tables import table


def test_extraction_resumes_at_the_stored_cursor(spark, small_dir, scratch):
    history = table(spark, small_dir, "car_history").distinct()
    middle = dt.datetime(2026, 3, 9)
    Warehouse.create(spark, scratch)
    first = Warehouse(spark, scratch).extract(history, "recorded_at", middle).count()
    assert Warehouse(spark, scratch).extract(history, "recorded_at", middle).isEmpty()
    second = facts.incremental_extract(spark, small_dir, Warehouse(spark, scratch)).count()
    assert facts.incremental_extract(spark, small_dir, Warehouse(spark, scratch)).isEmpty()
    assert 0 < first == history.where("recorded_at < '2026-03-09'").count() and first + second == history.count()
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in history.schema)
    assert Warehouse(spark, scratch).rows("extracted", schema).exceptAll(history).isEmpty()


def test_folders_outside_the_log_do_not_count(spark, scratch):
    warehouse = Warehouse.create(spark, scratch)
    spark.range(3).write.parquet(warehouse.new_folder("accepted"))
    assert warehouse.rows("accepted", "id long").isEmpty()
    for run_at, rows in ((dt.datetime(2026, 3, 2), 3), (dt.datetime(2026, 3, 9), 4), (dt.datetime(2026, 3, 9), 5)):
        folder = warehouse.new_folder("accepted")
        spark.range(rows).write.parquet(folder)
        warehouse.add("accepted", folder, run_at)
    assert warehouse.rows("accepted", "id long").count() == 3 + 5
    assert warehouse.rows("accepted", "id long", dt.datetime(2026, 3, 9)).count() == 3
