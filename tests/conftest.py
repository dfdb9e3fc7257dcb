import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession
from reference_cohort import cohort_tables


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pvcohort-test-")
    s = (SparkSession.builder.master("local[4]")
         .appName("pvcohort-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.driver.memory", "4g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    s.conf.set("pvcohort.output.dir", os.path.join(scratch, "out"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def duck(data_root):
    """DuckDB connection factory with the raw tables of a folder and its cohort steps as views."""
    known = {}

    def make(folder):
        con = duckdb.connect()
        for name in ("report_demo", "report_drug", "report_reac", "extract_lines"):
            path = os.path.join(folder, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        if folder not in known:
            known[folder] = cohort_tables(con)
        for name, table in known[folder].items():
            con.register(name, table)
        return con
    return make
