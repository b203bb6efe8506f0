"""User logic over rows: declared schemas, and map, filter, flat-map and keyed aggregation.

Built-in column expressions are preferred everywhere; these functions are for logic that
has none. They run as Arrow-batched pandas code on executors, never row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_schema(df: DataFrame, schema: str) -> DataFrame:
    """Impose names and types by name (``"device string, signal double"``); text that does not fit becomes null."""
    parsed = T._parse_datatype_string(schema)
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in parsed.fields])


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """One output row per input row; ``fn`` maps a batch of rows to a batch of the same length."""

    def run(batches):
        for batch in batches:
            out = fn(batch)
            if len(out) != len(batch):
                raise ValueError("map_rows: fn must return one row per input row")
            yield out

    return df.mapInPandas(run, schema)


def filter_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.Series], columns: list[str] | None = None) -> DataFrame:
    """Rows for which ``fn`` (a batch of rows to a boolean Series) is true."""
    cols = columns or df.columns

    @F.pandas_udf(T.BooleanType())
    def keep(*series: pd.Series) -> pd.Series:
        batch = pd.concat(series, axis=1)
        batch.columns = cols
        return fn(batch).fillna(False).astype(bool)

    return df.where(keep(*[F.col(c) for c in cols]))


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Any number of output rows per input row; ``fn`` maps a batch of rows to the output rows."""

    def run(batches):
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def aggregate_by(df: DataFrame, key: Column, value: Column, agg: Callable[[Column], Column], name: str = "value") -> DataFrame:
    """A built-in aggregate of a computed value per computed key: ``key, <name>``."""
    return df.groupBy(key.alias("key")).agg(agg(value).alias(name))


def findings(df: DataFrame, rules: Mapping[str, Callable[[pd.DataFrame], pd.Series]], keep: list[str]) -> DataFrame:
    """A row ``(*keep, finding)`` for every rule that holds for a row: none, one or several per row.

    A rule maps a batch of rows to booleans; its name is the finding.
    """

    def check(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([batch.loc[rule(batch).fillna(False).astype(bool), keep].assign(finding=name) for name, rule in rules.items()])

    types = ", ".join(f"`{name}` {df.schema[name].dataType.simpleString()}" for name in keep)
    return flat_map_rows(df, check, f"{types}, finding string")
