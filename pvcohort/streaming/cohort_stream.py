"""The cohort kept current while report lines stream in.

One streaming query reads the demographics, drug and reaction streams (tagged and
unioned) and, per micro-batch, folds the new lines into three state tables keyed by
report, then rebuilds the cohort from the state:

* ``demographics``: cleaned demographics rows (repeats kept), appended per batch;
* ``exposure_parts``: the batch's partial per-report drug summary (PS line count,
  co-medication count, PS target and dose); the summaries merge by sum and max, so
  exposures are exact however the lines of a report are split across batches, and a
  report whose later line adds a second PS line leaves the cohort;
* ``reaction_pairs``: the batch's distinct (report, normalised term) pairs.

* ``touched``: the distinct reports the batch has lines for.

Every write goes to a directory named by the batch id and replaces it, and the source
offsets live in the query checkpoint: a batch replayed after a stop rewrites exactly the
same files, so nothing is lost or counted twice.  The state holds aggregated rows, not raw
lines, and is read back through Spark like any table.

Only the touched reports can change, so a batch re-derives just their rows: the state tables
are cut to those reports by a semi join, whatever the size of the batch.  Unless the reports are
few, state rows are dealt out by report to as many tasks as their files' size asks for, so that
the memory of one task does not grow with the state.  When everything a
batch derives is written, a marker named by the batch id follows; readers take the newest
marked batch, so a result that became empty is read as empty and a batch that stopped midway
is not read at all.

Every ``pvcohort.stream.compactEvery`` batches each state table is also written merged
(one drug summary per report, distinct reaction pairs) as of that batch, from the
previous merged copy and the parts since.  Readers start from the newest merged copy at
or before the batch they need and add the few parts after it, so a batch never reads
more than that many part directories.  Merged copies are named by batch id too and are
rewritten unchanged when a batch is replayed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcohort.operators import cohort as C
from pvcohort.session import path_exists
from pvcohort.spec import DEFAULT_SPEC, CohortSpec
from pvcohort.streaming.sources import stream_table, string_schema
from pvcohort.sources.tables import DEMO_COLUMNS, DRUG_COLUMNS, REAC_COLUMNS

SOURCES = {
    "demo": ("report_demo", DEMO_COLUMNS),
    "drug": ("report_drug", DRUG_COLUMNS),
    "reac": ("report_reac", REAC_COLUMNS),
}


# Each stream is cleaned inside the streaming plan, so the micro-batch holds narrow typed
# rows: kept demographics rows, normalised drug lines and usable reaction terms.
_CLEANED = {
    "demo": (C.clean_demographics, C.DEMOGRAPHICS_COLUMNS),
    "drug": (C.normalized_drug_lines, ["primaryid", "role", "drugname", "dose_amt", "dose_unit"]),
    "reac": (C.normalized_reactions, ["primaryid", "pt"]),
}
_TYPES = {"age_years": "double", "weight_kg": "double", "dose_amt": "double"}


def _all_columns(kinds: list[str]) -> list[str]:
    cols: list[str] = []
    for kind in kinds:
        cols += [c for c in _CLEANED[kind][1] if c not in cols]
    return cols


def tagged_union(spark: SparkSession, folder: str, kinds: list[str],
                 files_per_trigger: int | None = None) -> DataFrame:
    """The chosen report streams, each cleaned row by row, as one stream over the union of
    their cleaned columns; ``kind`` tags the source (columns a kind lacks are NULL)."""
    every = _all_columns(kinds)
    out = None
    for kind in kinds:
        table, raw_cols = SOURCES[kind]
        clean, cols = _CLEANED[kind]
        s = clean(stream_table(spark, folder, table, string_schema(raw_cols), files_per_trigger))
        s = s.select(F.lit(kind).alias("kind"),
                     *[F.col(c) if c in cols else F.lit(None).cast(_TYPES.get(c, "string")).alias(c)
                       for c in every])
        out = s if out is None else out.unionByName(s)
    return out


def _rows(batch: DataFrame, kind: str) -> DataFrame:
    return batch.where(F.col("kind") == kind).select(*_CLEANED[kind][1])


COMPACT_EVERY = 32

#: Bytes of state files behind one task: about 100,000 reports.
TASK_BYTES = 4 << 20
#: Ids of touched reports are sent to every task while their files are no larger.
FEW_KEYS_BYTES = 1 << 20

STATE_TABLES = {"demo": "demographics", "drug": "exposure_parts", "reac": "reaction_pairs"}


def _merged(table: str, rows: DataFrame) -> DataFrame:
    """State rows reduced to what later merges need: partial drug summaries add up per
    report, reaction pairs are a set, demographics rows stay as they are."""
    if table == "exposure_parts":
        return rows.groupBy("primaryid").agg(
            F.sum("ps_lines").alias("ps_lines"), F.sum("num_concomitant_drugs").alias("num_concomitant_drugs"),
            F.max("ps_target").alias("ps_target"), F.max("ps_dose").alias("ps_dose"))
    if table == "reaction_pairs":
        return rows.distinct()
    return rows


def _size(rows: DataFrame) -> int:
    """Bytes of the files that ``rows`` are read from."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _tasks(spark: SparkSession, size: int) -> int:
    return max(size // TASK_BYTES + 1, spark.sparkContext.defaultParallelism)


class CohortState:
    """Paths of the state tables and snapshots below ``root``.

    The readers take ``keys``, a DataFrame of distinct report ids, to restrict every state
    table to those reports right after the scan; without it they read all reports.
    """

    def __init__(self, spark: SparkSession, root: str, spec: CohortSpec = DEFAULT_SPEC):
        self.spark, self.root, self.spec = spark, root.rstrip("/"), spec

    def part(self, table: str, batch_id: int) -> str:
        return f"{self.root}/state/{table}/batch={batch_id}"

    def merged_path(self, table: str, batch_id: int) -> str:
        return f"{self.root}/state_merged/{table}/batch={batch_id}"

    def compact_every(self) -> int:
        return max(1, int(self.spark.conf.get("pvcohort.stream.compactEvery", str(COMPACT_EVERY))))

    def _rows(self, table: str, upto: int, base: int) -> DataFrame:
        """Rows of batches up to ``upto``: the merged copy as of ``base`` (when there is one)
        and the parts of the batches after it.  Every batch has written its part."""
        frames = []
        if base >= 0 and path_exists(self.spark, self.merged_path(table, base)):
            frames.append(self.spark.read.parquet(self.merged_path(table, base)))
        else:
            base = -1
        parts = [self.part(table, b) for b in range(base + 1, upto + 1)]
        if parts:
            frames.append(self.spark.read.parquet(*parts))
        return frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])

    def table(self, table: str, upto: int, keys: DataFrame | None = None) -> DataFrame:
        """The rows of one state table; all tables are dealt out alike, so they join in place."""
        k = self.compact_every()
        tables = {t: self._rows(t, upto, (upto + 1) // k * k - 1) for t in STATE_TABLES.values()}
        if keys is not None and _size(keys) <= FEW_KEYS_BYTES:
            return tables[table].join(F.broadcast(keys), "primaryid", "left_semi")
        tasks = _tasks(self.spark, sum(map(_size, tables.values())))
        rows = tables[table].repartition(tasks, "primaryid")
        return rows if keys is None else rows.join(keys.repartition(tasks, "primaryid"), "primaryid", "left_semi")

    def compact(self, batch_id: int, kinds: list[str]) -> None:
        """Write each state table merged as of ``batch_id`` when it ends a compaction period."""
        k = self.compact_every()
        if (batch_id + 1) % k:
            return
        for kind in kinds:
            table = STATE_TABLES[kind]
            rows = self._rows(table, batch_id, batch_id - k)
            _merged(table, rows).write.mode("overwrite").parquet(self.merged_path(table, batch_id))

    def fold(self, batch: DataFrame, batch_id: int, kinds: list[str]) -> None:
        """Write the batch's contribution (cleaned rows, partial drug summaries, distinct
        terms, touched reports) to each state table."""
        spec = self.spec
        if "demo" in kinds:
            _rows(batch, "demo").write.mode("overwrite").parquet(self.part("demographics", batch_id))
        if "drug" in kinds:
            C.suspect_summary_of_lines(_rows(batch, "drug"), spec).write.mode("overwrite") \
                .parquet(self.part("exposure_parts", batch_id))
        if "reac" in kinds:
            _rows(batch, "reac").distinct().write.mode("overwrite").parquet(self.part("reaction_pairs", batch_id))
        batch.select("primaryid").where(F.col("primaryid").isNotNull()).distinct() \
            .write.mode("overwrite").parquet(self.part("touched", batch_id))
        self.compact(batch_id, kinds)

    def touched_keys(self, batch_id: int) -> DataFrame | None:
        """The distinct reports the batch has lines for; None for the first batch, which has touched
        every report of the state."""
        return self.spark.read.parquet(self.part("touched", batch_id)) if batch_id > 0 else None

    def exposures(self, upto: int, keys: DataFrame | None = None) -> DataFrame:
        return C.exposures_from_summary(_merged("exposure_parts", self.table("exposure_parts", upto, keys)), self.spec)

    def reactions(self, upto: int, keys: DataFrame | None = None) -> DataFrame:
        """Distinct (report, term) rows of the exposure reports."""
        pairs = self.table("reaction_pairs", upto, keys).distinct()
        return pairs.join(self.exposures(upto, keys).select("primaryid"), "primaryid", "left_semi")

    def cohort(self, upto: int, keys: DataFrame | None = None) -> DataFrame:
        return C.build_case_cohort_from_terms(self.table("demographics", upto, keys), self.exposures(upto, keys),
                                              self.table("reaction_pairs", upto, keys), self.spec)


def run_stream(
    spark: SparkSession,
    folder: str,
    kinds: list[str],
    root: str,
    checkpoint: str,
    publish: Callable[[CohortState, int], None],
    files_per_trigger: int | None = None,
) -> None:
    """Process every available line of the chosen streams, then stop.

    After each micro-batch is folded into the state, ``publish`` writes the derived
    snapshot for that batch.  Rerunning resumes from the checkpoint.
    """
    state = CohortState(spark, root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            state.fold(batch, batch_id, kinds)
        finally:
            batch.unpersist()
        publish(state, batch_id)
        spark.range(1).write.mode("overwrite").parquet(f"{state.root}/finished/batch={batch_id}")

    q = (tagged_union(spark, folder, kinds, files_per_trigger).writeStream
         .foreachBatch(on_batch)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def newest_batch(spark: SparkSession, root: str) -> int:
    """The last batch whose results are all written."""
    return spark.read.parquet(f"{root}/finished").agg(F.max("batch")).first()[0]


def latest_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` as the newest finished batch has left it, possibly without rows."""
    return spark.read.parquet(f"{root}/{name}/batch={newest_batch(spark, root)}")


def current_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current rows of a per-report table published as per-batch changes.

    ``<name>_changes/batch=B`` holds the rows, as of batch B, of the reports touched by B.  A
    report's current rows are those of the newest batch that touched it; a touched report
    without rows has left.  One aggregate and one equi-join on the report id, both over the
    same shares of bounded size, so the read scales like the batch job.
    """
    done = F.col("batch") <= newest_batch(spark, root)
    changes = spark.read.parquet(f"{root}/{name}_changes").where(done)
    touched = spark.read.parquet(f"{root}/state/touched").where(done)
    tasks = _tasks(spark, _size(changes) + _size(touched))
    last = touched.repartition(tasks, "primaryid").groupBy("primaryid").agg(F.max("batch").alias("newest"))
    # No batch is newer than the newest; an equality would join by both columns and deal all rows out again.
    return (changes.repartition(tasks, "primaryid").join(last, "primaryid")
            .where(F.col("batch") >= F.col("newest")).drop("batch", "newest"))
