"""Reading embedding columns for the vector searches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_direction() -> Column:
    """False for an ``embedding`` that is null, empty or zero, or holds a null, NaN or infinite component."""
    own = F.col("embedding")

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return F.coalesce(F.forall(own, finite) & F.exists(own, lambda x: x != 0), F.lit(False))


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the vectors that have a direction."""
    return vectors.select("vec_id", "embedding").where(has_direction())


def by_length(vectors: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """The usable vectors of each length, which can only be compared with each other; a table has few lengths."""
    fit, size = usable(vectors), F.size("embedding")
    for (length,) in sorted(fit.select(size).distinct().collect()):
        yield length, fit.where(size == length)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column whose rows have one length, as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
