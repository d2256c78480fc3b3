"""Streaming readers for the service's tables.

A table arrives as Parquet files in a folder; the stream picks up each new
file once.  Every reader gives the table's declared schema, so nothing is
inferred from the files.  A path may also name one Parquet file: the stream
then watches that file's folder for files of that name only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderweave.sources.tables import SCHEMAS, table_path


def read_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame of table ``name`` arriving under ``path``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        folder, file_name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def table_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of table ``name`` of the folder ``base``."""
    return read_stream(spark, table_path(base, name), name, max_files_per_trigger)
