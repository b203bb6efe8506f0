"""Join helpers: size-checked broadcasts and neighbour joins along a position axis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, NumericType, StringType, StructField, StructType


def _width(field: StructField) -> Column:
    """About how many bytes a value takes."""
    kind, value = field.dataType, F.col(f"`{field.name}`")
    if isinstance(kind, (StringType, BinaryType)):
        return F.octet_length(value)
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return F.size(value) * 8
    if isinstance(kind, (ArrayType, MapType, StructType)):
        return F.octet_length(F.to_json(value))
    return F.lit(8)


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000, max_bytes: int = 1 << 27) -> DataFrame:
    """Broadcast a side only after checking its rows and their size; a larger one is shuffle-joined."""
    size = sum((F.coalesce(_width(f), F.lit(0)).cast("long") for f in df.schema.fields), F.lit(0))
    rows, held = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(size)).first()
    return F.broadcast(df) if rows <= max_rows and (held or 0) <= max_bytes else df


def neighbours(
    left: DataFrame,
    right: DataFrame,
    group: str,
    pos: str,
    offsets: Sequence[int],
    right_cols: Sequence[str],
    prefix: str = "n_",
) -> DataFrame:
    """Pair each left row with the right rows at ``pos + offset`` in the same group.

    An equi-join on (group, position), so work spreads evenly whatever the group sizes:
    a group holding a large share of all rows never lands in one task. It is always a merge
    join: Spark judges rows made from lines by the compressed size of the lines, far too
    low, and would broadcast them.
    """
    shifted = left.withColumn("offset", F.explode(F.array(*[F.lit(o) for o in offsets])))
    shifted = shifted.withColumn("_target", F.col(pos) + F.col("offset"))
    r = right.select(
        F.col(group).alias("_g"), F.col(pos).alias("_target_pos"), *[F.col(c).alias(prefix + c) for c in right_cols]
    )
    joined = shifted.join(r.hint("merge"), (F.col(group) == F.col("_g")) & (F.col("_target") == F.col("_target_pos")))
    return joined.drop("_g", "_target", "_target_pos")
