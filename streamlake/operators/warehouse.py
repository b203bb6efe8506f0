"""A warehouse folder that remembers what it has taken from its source and which models are in use.

Every step writes its rows or models to a folder of its own and then adds one entry to the log. Only folders
named in the log count, so a step that fails half way leaves nothing behind, and a new entry
switches all readers at once.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from streamlake.session import unique_name

LOG_SCHEMA = "number long, kind string, run_at timestamp, folder string, cursor timestamp"


class Warehouse:
    """Rows extracted from a source, accepted predictions, and the forests that scoring uses."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @classmethod
    def create(cls, spark: SparkSession, folder: str, cursor: datetime | None = None) -> Warehouse:
        """An empty warehouse; rows recorded up to ``cursor`` count as extracted."""
        made = cls(spark, folder)
        made._write_log(Row(number=0, kind="created", run_at=None, folder=None, cursor=cursor))
        return made

    def _write_log(self, entry: Row) -> None:
        self.spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")

    def log(self, kind: str | None = None) -> list[Row]:
        """The entries in order, one or a few per run."""
        entries = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.folder}/log")
        return sorted(entries.where(F.col("kind") == kind).collect() if kind else entries.collect())

    def add(self, kind: str, folder: str, run_at: datetime | None = None, cursor: datetime | None = None) -> None:
        """Make ``folder`` count from now on."""
        self._write_log(Row(number=self.log()[-1].number + 1, kind=kind, run_at=run_at, folder=folder, cursor=cursor))

    def new_folder(self, kind: str) -> str:
        return f"{self.folder}/{unique_name(kind)}"

    def extract(self, source: DataFrame, recorded: str, until: datetime | None = None) -> DataFrame:
        """Append the distinct rows recorded after the stored cursor (and before ``until``), and move the cursor.

        Returns the new rows. Doing it again returns none.
        """
        cursor = max((entry.cursor for entry in self.log() if entry.cursor is not None), default=None)
        new = source
        if cursor is not None:
            new = new.where(F.col(recorded) > F.lit(cursor))
        if until is not None:
            new = new.where(F.col(recorded) < F.lit(until))
        folder = self.new_folder("extracted")
        new.distinct().write.parquet(folder)
        rows = self.spark.read.schema(source.schema).parquet(folder)
        self.add("extracted", folder, until, rows.agg(F.max(recorded)).first()[0])
        return rows

    def rows(self, kind: str, schema: str, before: datetime | None = None) -> DataFrame:
        """All rows of one kind, of runs before ``before`` where it is given; a repeated run replaces its predictions."""
        entries = [entry for entry in self.log(kind) if before is None or entry.run_at < before]
        if kind != "extracted":
            entries = list({entry.run_at: entry for entry in entries}.values())
        read = [self.spark.read.schema(schema).parquet(entry.folder) for entry in entries]
        return reduce(DataFrame.union, read) if read else self.spark.createDataFrame([], schema)

    def forests(self) -> str:
        """The folder of the forests in use."""
        return self.log("forests")[-1].folder
