"""Top-k per group and first-per-key, written so hot groups never land whole in one task.

``top_k`` filters a ``row_number`` window; Spark inserts a partial group limit before
the shuffle, so each map task forwards at most ``k`` rows per group and a hot group
arrives at its reducer already cut to ``k`` rows per map task. ``first_by`` uses a
``min`` over a struct, an ordinary partially aggregated ``groupBy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from streamlake.session import cut_lineage


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows of each group in ``order`` (which must break every tie), ranked 1..k."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def first_by(df: DataFrame, by: Sequence[str], order: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """One row per group: the payload of the smallest ``order`` tuple (ascending, lexicographic)."""
    keyed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(p).alias(p) for p in payload])
    best = df.groupBy(*by).agg(F.min(keyed).alias("_best"))
    return best.select(*by, *[F.col("_best")[p].alias(p) for p in payload])


def last_by(df: DataFrame, by: Sequence[str], order: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """One row per group: the payload of the largest ``order`` tuple (lexicographic)."""
    keyed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(p).alias(p) for p in payload])
    best = df.groupBy(*by).agg(F.max(keyed).alias("_best"))
    return best.select(*by, *[F.col("_best")[p].alias(p) for p in payload])


def ordered_cumsum(df: DataFrame, order: Sequence[Column], value: Column, out: str = "cumsum") -> DataFrame:
    """Inclusive running sum of ``value`` in a global ``order``, without a single-task window.

    The frame is range-sorted and checkpointed (so partitions stay fixed), each
    partition's total is computed, the per-partition offsets are summed over a table
    with one row per partition, and each row adds its partition's offset.
    """
    sorted_df = df.orderBy(*order).withColumn("_v", value)
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    tagged = cut_lineage(
        sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    totals = tagged.groupBy("_pid").agg(F.sum("_v").alias("_total"))
    offsets = totals.select(
        "_pid", F.coalesce(F.sum("_total").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(out, F.col("_offset") + F.sum("_v").over(within))
        .drop("_pid", "_mid", "_v", "_offset")
    )


def global_index(df: DataFrame, order: Sequence[Column], out: str = "idx") -> DataFrame:
    """0-based position of each row in a global ``order`` that breaks every tie.

    Row ids within a sorted partition are consecutive, so a row's position is its
    partition's offset plus its id's distance from the partition start.
    """
    tagged = cut_lineage(
        df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    totals = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_total"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    start = F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (F.col("_offset") + F.col("_mid") - start).cast("int"))
        .drop("_pid", "_mid", "_offset")
    )
