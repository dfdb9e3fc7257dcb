"""Streaming readers of the raw report tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pvcohort.session import is_folder
from pvcohort.sources.tables import table_path


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over table ``name`` of ``folder`` (a Parquet directory or file).

    New Parquet files landing in the table's directory are picked up as they arrive; the
    source's progress is kept in the consuming query's checkpoint.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def string_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])
