"""Tables are replaced whole, and what was read before stays readable."""

import pytest
from pyspark.sql import functions as F

from pvcohort.session import create_file
from pvcohort.sources import sinks
from pvcohort.sources.sinks import current_version, materialize_table, sink_csv


def test_versions(spark, tmp_path):
    path = str(tmp_path / "table")
    assert current_version(spark, path) is None
    first = materialize_table(spark.range(3), path)
    published = current_version(spark, path)
    with pytest.raises(Exception, match="stopped midway"):
        materialize_table(spark.range(5).withColumn("id", F.when(F.col("id") < 4, F.col("id")).otherwise(
            F.raise_error(F.lit("stopped midway")))), path)
    assert current_version(spark, path) == published
    second = materialize_table(spark.range(7), path)
    assert (first.count(), second.count()) == (3, 7)
    assert spark.read.parquet(current_version(spark, path)).count() == 7


def test_result_files_have_headers(spark, tmp_path):
    sink_csv(spark.range(2), str(tmp_path / "result"))
    folder = current_version(spark, str(tmp_path / "result"))
    assert sorted(r.id for r in spark.read.csv(folder, header=True).collect()) == ["0", "1"]


def test_superseded_versions_go_when_nobody_reads_them(spark, tmp_path):
    path = f"{tmp_path}/table"
    first = sinks.sink_parquet(spark.range(10), path)
    (tmp_path / "table" / "notes.txt").write_text("made up: the owner's own file")
    with sinks.reading(spark, path) as table:
        second, third = sinks.sink_parquet(spark.range(20), path), sinks.sink_parquet(spark.range(30), path)
        assert sinks.expire_versions(spark, path) == [second] and table.count() == 10
    assert sinks.expire_versions(spark, path) == [first] and sinks.expire_versions(spark, path) == []
    assert sinks.current_version(spark, path) == third and spark.read.parquet(third).count() == 30
    assert sorted(p.name for p in (tmp_path / "table").iterdir() if not p.name.startswith(".")) == ["notes.txt", third.rsplit("/", 1)[1]]


def test_versions_of_other_runs_and_lost_readers(spark, tmp_path):
    path = f"{tmp_path}/table"
    first, second = sinks.sink_parquet(spark.range(1), path), sinks.sink_parquet(spark.range(2), path)
    sinks.sink_parquet(spark.range(3), path)
    sinks._written.discard(first)  # as if an earlier process had written it
    create_file(spark, f"{second}/{sinks.READER}gone")
    assert sinks.expire_versions(spark, path) == []
    assert sinks.expire_versions(spark, path, longest_read=-1) == [second]
    with pytest.raises(FileNotFoundError), sinks.reading(spark, f"{tmp_path}/nothing"):
        pass


def test_clustered_tables_join_without_a_shuffle(spark, tmp_path):
    left = spark.range(1000).select(F.col("id").cast("string").alias("report"), (F.col("id") % 7).alias("a"))
    right = spark.range(0, 2000, 2).select(F.col("id").cast("string").alias("report"), F.array("id").alias("b"))
    written = [sinks.materialize_clustered(df, f"{tmp_path}/{n}", "report", 4) for n, df in (("left", left), ("right", right))]
    versions = [current_version(spark, f"{tmp_path}/{n}") for n in ("left", "right")]
    for version in versions:
        spark.sql(f"DROP TABLE {sinks._catalog_name(version)}")  # as in a later session
    for a, b in (written, [sinks.read_version(spark, v) for v in versions]):
        joined = a.hint("merge").join(b, "report")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 500 and joined.columns == ["report", "a", "b"]
    assert "Exchange" in left.hint("merge").join(right, "report")._jdf.queryExecution().executedPlan().toString()


def test_partitioned_tables_keep_columns_and_types(spark, tmp_path):
    df = spark.createDataFrame([("01", True, 1), ("x", False, 2), (None, None, 3)], "kind string, ok boolean, n int")
    table = materialize_table(df, f"{tmp_path}/table", partition_by=("kind", "ok"))
    assert table.dtypes == df.dtypes and sorted(map(str, table.collect())) == sorted(map(str, df.collect()))
    assert [r.n for r in table.where("kind = '01'").collect()] == [1]
