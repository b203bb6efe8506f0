"""Mixing sources to target weights, with a ceiling on how often a document may repeat.

Every source asks for its weight's share of the mix but holds only so many words. Like
water filling vessels of different width and height, all sources fill in proportion to
their weights until some reach their ceiling; what those cannot take goes to the others in
the same proportion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlake.llm.shared import WORD, stored

#: Weights of the sources in code-point order, repeating; a missing source comes last.
WEIGHTS = (1, 2, 3)
#: A document is taken this often at most.
MAX_EPOCHS = 3


def fill_to_weights(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``(source, source_size, target)`` for ``sizes (source, source_size)``, one row per source.

    Targets add up to all sizes together. Sources are ordered by how soon they fill up. The
    level of a source, in words per unit of weight, is what the ones before it leave to it and
    the rest; it is full if its ceiling is no higher. All others stop at the first of their levels.
    """
    everything = Window.partitionBy()
    nth = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth % len(weights) + 1).cast("int"))
    asked = sizes.withColumn("weight", weight).withColumn("ceiling", F.col("source_size") * float(max_epochs))
    by_height = Window.orderBy(F.col("ceiling") / F.col("weight"), F.asc_nulls_last("source"))
    taken = F.coalesce(F.sum("ceiling").over(by_height.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    wide = F.sum("weight").over(by_height.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - taken) / wide
    levels = asked.withColumn("level", level).withColumn("open", F.col("ceiling") > F.col("weight") * F.col("level"))
    shared = F.col("weight") * F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.when(F.col("open"), shared).otherwise(F.col("ceiling")).alias("target"))


def mix(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 11
) -> DataFrame:
    """``(doc_id, size, source_size, target, copies)``: how often the mix takes each row of ``docs``.

    A source's documents are all taken as many whole times as its target allows. For the
    remaining fraction they are taken once more in an order that ``seed`` and ``doc_id`` fix,
    as long as they fit; the last one is whichever fills the gap best. That order is cut into
    1,024 pieces which are summed first, so only the piece in which the words run out is
    ordered row by row. Sizes are in words. Null and wordless texts have size 0 and change no
    source's words; a null source is a source of its own; equal ids are taken equally often.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    place = F.xxhash64(F.lit(seed), "doc_id")
    rows = stored(docs.select("doc_id", "source", size.alias("size"), place.alias("place")), "mix-sizes")
    targets = fill_to_weights(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    whole = F.coalesce(F.floor(F.col("target") / F.expr("nullif(source_size, 0)") + 1e-9), F.lit(0))
    targets = stored(targets.withColumn("whole", whole), "mix-targets").select(
        F.col("source").alias("of"), "source_size", "target", "whole",
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("more"),
    )
    asked = rows.withColumn("piece", F.shiftrightunsigned("place", 54))
    pieces = asked.groupBy("source", "piece").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)))
    pieces = pieces.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("source")
    same = asked["source"].eqNullSafe(F.col("of")) & (asked["piece"] == pieces["piece"])
    placed = asked.join(pieces, same).drop(pieces["piece"], F.col("of"))
    runs_out = (F.col("start") <= F.col("more")) & (F.col("start") + F.col("words") > F.col("more"))
    so_far = F.sum("size").over(Window.partitionBy("source", "piece").orderBy("place"))
    taken = stored(
        placed.where(runs_out)
        .withColumn("again", F.col("start") + so_far <= F.col("more"))
        .unionByName(placed.where(~runs_out).withColumn("again", F.col("start") < F.col("more"))),
        "mix-taken",
    )
    gap = taken.groupBy("source").agg((F.max("more") - F.sum(F.when(F.col("again"), F.col("size")).otherwise(0))).alias("gap"))
    left = taken.where(~F.col("again")).join(gap.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    misses = F.abs(F.col("gap") - F.col("size"))
    last = left.where(misses < F.col("gap")).groupBy("source").agg(F.min(F.struct(misses, "place")).alias("best"))
    last = last.select(F.col("source").alias("of"), F.col("best.place").alias("last"))
    chosen = taken.join(last, F.col("source").eqNullSafe(F.col("of")), "left")
    again = (F.col("again") | F.coalesce(F.col("place") == F.col("last"), F.lit(False))).cast("int")
    copies = F.least(F.col("whole") + again, F.lit(max_epochs)).cast("int")
    return chosen.select("doc_id", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 11
) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken, with its columns unchanged."""
    copies = mix(docs, weights, max_epochs, seed).where("copies > 0")
    copies = copies.groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("taken_copies"))
    rows = docs.select(F.struct("*").alias("document"))
    taken = rows.join(copies, F.col("document.doc_id").eqNullSafe(F.col("taken_id")))
    repeated = taken.select("document", F.explode(F.sequence(F.lit(1), F.col("taken_copies"))))
    return repeated.select("document.*")
