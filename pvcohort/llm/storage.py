"""Intermediate tables in the shared folder that the cluster names for checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pvcohort.session import checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that every executor reaches and continue from the copy.

    That cuts the lineage: what is lost with an executor is read again, not computed again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
