"""A stored table in key buckets: a merge rewrites only the buckets whose rows change, and counts from one log entry on."""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlake.session import unique_name

LOG_SCHEMA = "number long, folder string, buckets array<int>, total int, key string, schema string"


class KeyedTable:
    """Rows stored by the hash of their key. One writer at a time; readers always see a whole version.

    Choose the number of buckets so that one bucket fits a task: each is written by one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @classmethod
    def create(cls, rows: DataFrame, folder: str, key: str, buckets: int) -> KeyedTable:
        """Store ``rows`` as the first version."""
        made = cls(rows.sparkSession, folder)
        bucketed = made._bucketed(rows, key, buckets)
        made._commit(0, bucketed, None, buckets, key, rows.schema)
        return made

    def log(self) -> list[Row]:
        """One entry per version, oldest first."""
        return sorted(self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.folder}/log").collect())

    def _bucketed(self, rows: DataFrame, key: str, total: int) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(total)).cast("int"))

    def _commit(self, number: int, rows: DataFrame, buckets: list[int] | None, total: int, key: str, schema: T.StructType) -> None:
        folder = f"{self.folder}/{unique_name('rows')}"
        rows.repartition("bucket").write.partitionBy("bucket").parquet(folder)
        if buckets is None:
            stored = self.spark.read.schema(T.StructType([*schema, T.StructField("bucket", T.IntegerType())])).parquet(folder)
            buckets = [row.bucket for row in stored.select("bucket").distinct().collect()]
        entry = (number, folder, buckets, total, key, schema.json())
        self.spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")

    def read(self) -> DataFrame:
        """The current version, in one scan over the newest folder of every bucket."""
        log = self.log()
        schema = T.StructType.fromJson(json.loads(log[-1].schema))
        newest = {bucket: entry.folder for entry in log for bucket in entry.buckets}
        if not newest:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{folder}/bucket={bucket}" for bucket, folder in newest.items()))

    def replace(self, merged: DataFrame, before: str) -> list[int]:
        """Store ``merged``: every current row as it should be, with the row as read in the struct ``before``.

        Returns the rewritten buckets. If no row differs, nothing is written and no version is added.
        """
        last = self.log()[-1]
        schema = T.StructType.fromJson(json.loads(last.schema))
        rows = self._bucketed(merged, last.key, last.total).persist(StorageLevel.MEMORY_AND_DISK)
        differs = ~F.struct(*schema.names).eqNullSafe(F.col(before))
        changed = sorted(row.bucket for row in rows.where(differs).select("bucket").distinct().collect())
        if changed:
            kept = rows.where(F.col("bucket").isin(changed)).select(*schema.names, "bucket")
            self._commit(last.number + 1, kept, changed, last.total, last.key, schema)
        rows.unpersist()
        return changed
