"""Writers for curated tables and result files.

Tables are replaced whole.  Each write goes to a version folder of its own below the table's
path, and a small marker file publishes that version once every task has finished.  A run that
stops midway leaves the published version as it was, and DataFrames that read an earlier version
keep working.

``expire_versions`` removes superseded versions, but none that is still being read: readers announce
themselves through ``reading``, which keeps a small file in the version's folder.  It only removes versions
that this process has written.  Those of earlier runs stay until their owner removes them.

``materialize_clustered`` deals the rows of a table into buckets by a key.  Tables with the same key and
number of buckets join on that key without a shuffle.  A small file in the version's folder names both, so
that ``read_version`` gives the same benefit to later sessions.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pvcohort.session import create_file, file_ages, path_exists, remove_own, subfolders

MARKER = "_published"
READER = "_reader-"
CLUSTERED = "_clustered-"
#: A reader that hasn't ended after so many seconds counts as lost.
LONGEST_READ = 7 * 24 * 3600.0

#: Version folders that this process has written and not removed.
_written: set[str] = set()


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Version folders of the table at ``path``, published or not, oldest first."""
    return sorted(name for name in subfolders(spark, path) if re.fullmatch(r"v\d{6}-\w+", name))


def _new_version(spark: SparkSession, path: str) -> str:
    latest = max((int(name[1:7]) for name in _versions(spark, path)), default=0)
    return f"{path}/v{latest + 1:06d}-{uuid.uuid4().hex[:12]}"


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest published version of the table at ``path``; None when there is none."""
    return next((f"{path}/{v}" for v in reversed(_versions(spark, path)) if path_exists(spark, f"{path}/{v}/{MARKER}")), None)


def sink_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the new version of the Parquet table at ``path``; returns its folder."""
    version = _new_version(df.sparkSession, path)
    _written.add(version)
    df.write.partitionBy(*partition_by).parquet(version)
    create_file(df.sparkSession, f"{version}/{MARKER}")
    return version


def materialize_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` and return the written version, cutting the lineage.

    Readers that filter on the ``partition_by`` columns, which should have few values, open only what they need.
    """
    version = sink_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(version).select(*df.columns)


def _catalog_name(version: str) -> str:
    """Each version has a name of its own in the session's catalog, which is where Spark keeps bucketing."""
    return "pvcohort_" + version.rsplit("/", 1)[1].replace("-", "_")


def materialize_clustered(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Like ``materialize_table``, with the rows dealt into ``buckets`` by ``key`` and sorted by it."""
    spark = df.sparkSession
    version = _new_version(spark, path)
    _written.add(version)
    (df.repartition(buckets, key).write.format("parquet").option("path", version)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(_catalog_name(version)))
    create_file(spark, f"{version}/{CLUSTERED}{buckets}-{key}")
    create_file(spark, f"{version}/{MARKER}")
    return spark.table(_catalog_name(version))


def read_version(spark: SparkSession, version: str) -> DataFrame:
    """The Parquet table in a version's folder, with its buckets if it has any."""
    table, layout = spark.read.parquet(version), next(iter(file_ages(spark, version, CLUSTERED)), None)
    if layout is None:
        return table
    buckets, key = layout.removeprefix(CLUSTERED).split("-", 1)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_catalog_name(version)} ({columns}) USING parquet "
              f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {int(buckets)} BUCKETS LOCATION '{version}'")
    return spark.table(_catalog_name(version))


def sink_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write a result table as headed CSV, as the new version of ``path``; returns its folder.

    Result tables hold a few rows per group, so by default they are written as one file;
    pass ``single_file=False`` for anything whose size grows with the data.
    """
    out = df.repartition(1) if single_file else df
    version = _new_version(df.sparkSession, path)
    _written.add(version)
    out.write.option("header", True).csv(version)
    create_file(df.sparkSession, f"{version}/{MARKER}")
    return version


@contextmanager
def reading(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """The newest version of the Parquet table at ``path``, safe from removal until the block ends.

    The version may be withdrawn between finding it and announcing the reader.  Its marker is gone then, and
    the next newest version is taken.
    """
    while True:
        version = current_version(spark, path)
        if version is None:
            raise FileNotFoundError(f"no published version of {path}")
        announced = f"{version}/{READER}{uuid.uuid4().hex}"
        create_file(spark, announced)
        if path_exists(spark, f"{version}/{MARKER}"):
            break
        remove_own(spark, announced)
    try:
        yield read_version(spark, version)
    finally:
        remove_own(spark, announced)


def expire_versions(spark: SparkSession, path: str, longest_read: float = LONGEST_READ) -> list[str]:
    """Remove the superseded versions of the table at ``path`` that nobody reads; returns their folders.

    A version is withdrawn first, so that no new reader takes it, and comes back if one was quicker.
    Unfinished versions and those that another process has written are left alone.
    """
    def is_read(version: str) -> bool:
        return any(age <= longest_read for age in file_ages(spark, version, READER).values())

    newest, removed = current_version(spark, path), []
    for version in (f"{path}/{name}" for name in _versions(spark, path)):
        if newest is None or version >= newest or version not in _written or not path_exists(spark, f"{version}/{MARKER}") or is_read(version):
            continue
        remove_own(spark, f"{version}/{MARKER}")
        if is_read(version):
            create_file(spark, f"{version}/{MARKER}")
            continue
        spark.sql(f"DROP TABLE IF EXISTS {_catalog_name(version)}")  # the catalog's entry alone: the files are external
        remove_own(spark, version, recursive=True)
        _written.discard(version)
        removed.append(version)
    return removed
