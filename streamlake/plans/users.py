"""Comma-separated user files streamed into append-only Parquet with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlake.sources.files import csv_stream
from streamlake.streaming.runner import run_to_end
from streamlake.streaming.sinks import to_files

USER_SCHEMA = "name string, age int"


def users_to_parquet(spark: SparkSession, csv_folder: str, out_folder: str) -> DataFrame:
    """Store every CSV line of ``csv_folder`` as a ``name, age`` row under ``out_folder``.

    Fields are read without quoting; an empty or non-integer age is null, further
    fields are ignored. The checkpoint beside the data makes a restart pick up only new
    files, so files are never stored twice.
    """
    users = csv_stream(spark, csv_folder, USER_SCHEMA, sep=",", quote="\u0000", escape="\u0000")
    run_to_end(to_files(users, f"{out_folder}/data", f"{out_folder}/checkpoint"))
    return spark.read.schema(USER_SCHEMA).parquet(f"{out_folder}/data")
