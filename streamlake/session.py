"""Session helpers: UTC time, the shared working folder and unique names."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """All tables store instants; every job reads and writes them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        return value
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    return current or None


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    It is ``spark.checkpoint.dir``, which a cluster sets to a folder every executor
    can reach. Only a local session without that setting gets a fresh folder of its
    own, which is then recorded in the session so later calls agree.
    """
    found = _configured_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="streamlake-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_KEY, folder)
    return folder


def unique_name(prefix: str) -> str:
    """A name for a query, memory table or output folder that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def run_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh folder under the shared working folder, for one run of one job."""
    return f"{work_dir(spark)}/{unique_name(prefix)}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and return the stored copy.

    The frame is cached first, so the checkpoint writes the cached rows instead of
    computing the plan a second time; the cache is dropped once the copy is written.
    """
    from pyspark import StorageLevel

    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored = cached.checkpoint(eager=True)
    cached.unpersist()
    return stored


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and return the stored copy.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
