"""Space-separated tokens of line streams, and their running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlake.functions.text import java_split


def split_words(lines: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token, with its 0-based position, case and punctuation kept."""
    return lines.select(*keep, F.posexplode(java_split(F.col(col), " ")).alias("pos", "word"))


def split_timed_words(lines: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Tokens with the line's times copied to each; input of the windowed counts."""
    return split_words(lines, col, keep)


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Running count per token: ``value, count``."""
    tokens = lines.select(F.explode(java_split(F.col(col), " ")).alias("value"))
    return tokens.groupBy("value").agg(F.count(F.lit(1)).alias("count"))


def running_total(lines: DataFrame, col: str = "value") -> DataFrame:
    """Global running count of lines and tokens: one row, the streaming form of ``count()``."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.size(java_split(F.col(col), " "))).cast("bigint").alias("tokens"),
    )
