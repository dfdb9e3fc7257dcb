"""Extract lines parsed as they land.

Lines of one file may arrive over several micro-batches and the header is not necessarily
first.  Per batch, new header lines are added to a header table (one short row per file);
data lines whose header is known are parsed, and the rest wait in a pending table until
their header arrives.  Outputs (parsed rows, quarantined lines, the pending set and the
headers) are written to directories named by the batch id, so a batch replayed after a
stop rewrites the same files and the result never holds a line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcohort.session import path_exists
from pvcohort.sources import extract as X
from pvcohort.streaming.sources import stream_table

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def _read(spark: SparkSession, path: str, upto: int | None, schema: str) -> DataFrame:
    """Batch-partitioned table at ``path`` up to batch ``upto`` (a single batch directory
    when ``upto`` is None); empty when nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    if upto is None:
        return df
    return df.where(F.col("batch") <= upto).drop("batch")


def run_extract_stream(spark: SparkSession, folder: str, root: str, checkpoint: str,
                       files_per_trigger: int | None = None) -> None:
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                           T.StructField("line", T.StringType())])
    root = root.rstrip("/")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new_heads = batch.where(F.col("line_no") == 1)
            new_heads.write.mode("overwrite").parquet(f"{root}/headers/batch={batch_id}")
            heads = _read(spark, f"{root}/headers", batch_id, LINE_SCHEMA)
            pending = _read(spark, f"{root}/pending/batch={batch_id - 1}", None, LINE_SCHEMA) \
                if batch_id > 0 else spark.createDataFrame([], LINE_SCHEMA)
            waiting = batch.where(F.col("line_no") > 1).unionByName(pending)
            known = heads.select("file_name").distinct()
            ready = waiting.join(known, "file_name", "left_semi")
            still = waiting.join(known, "file_name", "left_anti")
            split = X.split_lines(ready.unionByName(heads))
            split.write.mode("overwrite").parquet(f"{root}/split/batch={batch_id}")
            still.write.mode("overwrite").parquet(f"{root}/pending/batch={batch_id}")
        finally:
            batch.unpersist()

    q = (stream_table(spark, folder, "extract_lines", schema, files_per_trigger).writeStream
         .foreachBatch(on_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def parsed_so_far(spark: SparkSession, root: str) -> DataFrame:
    split = spark.read.parquet(f"{root.rstrip('/')}/split").drop("batch")
    return (split.where("ok")
            .select("entity", "file_name", F.col("line_no").cast("bigint").alias("line_no"),
                    F.map_from_arrays("header", "values").alias("fields")))


def quarantined_so_far(spark: SparkSession, root: str) -> DataFrame:
    split = spark.read.parquet(f"{root.rstrip('/')}/split").drop("batch")
    return split.where(~F.col("ok")).select("file_name", F.col("line_no").cast("bigint").alias("line_no"),
                                            "reason", "line")
