"""Locations a job writes to, taken from the running session.

Curated tables and lineage cuts go to the shared folder the cluster names in
``spark.checkpoint.dir``; ``pvcohort.output.dir`` overrides the location of curated
tables and result files.  Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when none is configured."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "curated tables and lineage cuts are written there"
        )
    return d.rstrip("/")


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for curated tables and result files, below the configured output root."""
    base = spark.conf.get("pvcohort.output.dir", None) or f"{checkpoint_dir(spark)}/pvcohort"
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts if p]])


def source_tag(folder: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs differ."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from the copy."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)


def _file_system(spark: SparkSession, path: str):
    """The path and its store as Hadoop objects, so that any store Spark reaches can be asked."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _file_system(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none when it does not exist."""
    p, fs = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file; an error when it exists."""
    p, fs = _file_system(spark, path)
    fs.create(p, False).close()


def path_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Size, number of files and modification time of a table: they change when data lands."""
    p, fs = _file_system(spark, path)
    content = fs.getContentSummary(p)
    return content.getLength(), content.getFileCount(), fs.getFileStatus(p).getModificationTime()


def file_ages(spark: SparkSession, path: str, prefix: str) -> dict[str, float]:
    """Seconds since each file in ``path`` whose name begins with ``prefix`` was last written."""
    p, fs = _file_system(spark, path)
    found = [s for s in (fs.listStatus(p) if fs.exists(p) else []) if s.getPath().getName().startswith(prefix)]
    return {s.getPath().getName(): time.time() - s.getModificationTime() / 1000 for s in found}


def remove_own(spark: SparkSession, path: str, recursive: bool = False) -> None:
    """Remove a file or folder that the caller made in this run; a folder with content only if ``recursive``."""
    p, fs = _file_system(spark, path)
    fs.delete(p, recursive)
