import os

from pyspark.sql import functions as F

from streamlake.operators.keyed_table import KeyedTable
from streamlake.plans.facts import member_profile_merge


def test_only_changed_buckets_are_rewritten(spark, scratch):
    rows = spark.range(100).select(F.col("id").alias("k"), F.lit(0).alias("v")).union(spark.sql("SELECT CAST(NULL AS BIGINT), 0"))
    stored = KeyedTable.create(rows.union(rows.where("k = 7")), f"{scratch}/t", "k", 8)
    current = stored.read().withColumn("before", F.struct("*"))
    assert stored.replace(current, "before") == []
    assert len(stored.log()) == 1

    changed = stored.replace(current.withColumn("v", F.when(F.col("k") == 7, 5).otherwise(F.col("v"))), "before")
    assert len(changed) == 1
    assert len(os.listdir(stored.log()[1].folder)) <= 4  # one bucket folder and the success marker, with checksums
    after = stored.read()
    assert after.count() == 102
    assert [row.v for row in after.where("k = 7").collect()] == [5, 5]
    assert after.where("v = 0").count() == 100


def test_empty_table_stays_readable(spark, scratch):
    stored = KeyedTable.create(spark.createDataFrame([], "k long, v int"), f"{scratch}/t", "k", 4)
    assert stored.read().columns == ["k", "v"]
    assert stored.replace(stored.read().withColumn("before", F.struct("*")), "before") == []


def test_second_profile_merge_starts_from_the_stored_table_and_changes_nothing(spark, small_dir, scratch):
    members = spark.read.parquet(f"{small_dir}/members.parquet").selectExpr(
        "member_id", "role", "readers", "rating", "ability", "achievement", "balance", "CAST(NULL AS TIMESTAMP) AS updated_at"
    )
    profiles = KeyedTable.create(members, f"{scratch}/profiles", "member_id", 8)
    first = sorted(member_profile_merge(spark, small_dir, profiles).collect(), key=str)
    versions = len(profiles.log())
    assert versions == 2
    assert sorted(member_profile_merge(spark, small_dir, profiles).collect(), key=str) == first
    assert len(profiles.log()) == versions
