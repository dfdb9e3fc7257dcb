"""The cohort steps wired to an extract folder, as one lazy plan per job.

``cohort_steps`` reads the three raw report tables once and returns every intermediate
result of the cohort build.  Catalyst prunes the scans to the columns each job uses and
reuses the shuffle of a step that appears twice in one plan (for example the exposure
summary, which feeds both the reaction semi join and the cohort join).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pvcohort.operators import cohort as C
from pvcohort.operators.order_stats import count_values
from pvcohort.session import path_state
from pvcohort.sources.tables import read_report_tables, table_path
from pvcohort.spec import DEFAULT_SPEC, CohortSpec


@dataclass(frozen=True)
class CohortSteps:
    demo: DataFrame
    drug: DataFrame
    reac: DataFrame
    demographics: DataFrame
    exposures: DataFrame
    reactions: DataFrame
    reaction_counts: DataFrame
    cohort: DataFrame


def cohort_steps(spark: SparkSession, folder: str, spec: CohortSpec = DEFAULT_SPEC) -> CohortSteps:
    _forget_outdated(spark, folder)
    raw = read_report_tables(spark, folder)
    demographics = C.clean_demographics(raw.demo, spec)
    exposures = C.single_suspect_exposures(raw.drug, spec)
    reactions = C.exposure_reactions(raw.reac, exposures)
    return CohortSteps(
        demo=raw.demo,
        drug=raw.drug,
        reac=raw.reac,
        demographics=demographics,
        exposures=exposures,
        reactions=reactions,
        reaction_counts=C.reaction_counts(reactions),
        cohort=C.build_case_cohort(demographics, exposures, raw.reac, spec),
    )


def case_cohort(spark: SparkSession, folder: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """The analysis table of an extract folder, as a lazy plan from the raw tables."""
    return cohort_steps(spark, folder, spec).cohort


def shared_cohort(spark: SparkSession, folder: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """The analysis table of ``folder``, computed once per session and shared by jobs.

    The cohort is registered as a cached temporary view (memory, spilling to disk), so the
    many analyses of one study scan and shuffle the raw tables once.  Lost cache blocks are
    rebuilt from the raw tables.  When the raw tables change, the next job of any kind drops
    the copy and builds a new one.
    """
    name = _view_name(folder, spec)
    _forget_outdated(spark, folder)
    _shared.setdefault(_place(spark, folder), (_state(spark, folder), set()))[1].add(name)
    if not spark.catalog.tableExists(name):
        case_cohort(spark, folder, spec).createOrReplaceTempView(name)
        spark.catalog.cacheTable(name)
    return spark.table(name)


def shared_values(spark: SparkSession, folder: str, column: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """The distinct values of a cohort column by drug and sex with their number of rows, ``cnt``.

    Counted once per session and shared like the cohort itself: medians, quantiles, box plots, Q-Q points
    and rank tests of a study all start from this table.
    """
    cohort, name = shared_cohort(spark, folder, spec), f"{_view_name(folder, spec)}_{column}"
    if not spark.catalog.tableExists(name):
        count_values(cohort, ["drugname", "sex"], column).createOrReplaceTempView(name)
        spark.catalog.cacheTable(name)
        _shared[_place(spark, folder)][1].add(name)
    return spark.table(name)


#: For each session and folder: the raw tables' state and the cohort views built from it.
_shared: dict[tuple[str, str], tuple[list, set[str]]] = {}


def _place(spark: SparkSession, folder: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, folder.rstrip("/")


def _state(spark: SparkSession, folder: str) -> list:
    return [path_state(spark, table_path(folder, t)) for t in ("report_demo", "report_drug", "report_reac")]


def _forget_outdated(spark: SparkSession, folder: str) -> None:
    """Drop the shared cohorts of ``folder`` if its raw tables have changed since.

    Spark would otherwise put the cached rows into every plan that reads the same tables.
    """
    state, names = _shared.get(_place(spark, folder), (None, set()))
    if names and state != _state(spark, folder):
        for name in names:
            if spark.catalog.tableExists(name):
                spark.catalog.uncacheTable(name)
                spark.catalog.dropTempView(name)
        del _shared[_place(spark, folder)]


def _view_name(folder: str, spec: CohortSpec) -> str:
    import hashlib

    digest = hashlib.sha1(f"{folder.rstrip('/')}|{spec!r}".encode()).hexdigest()[:16]
    return f"pvcohort_cohort_{digest}"
