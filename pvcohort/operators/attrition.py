"""How many rows each cleaning stage keeps, and why single reports drop out.

Each raw table is reduced by itself to figures per report, and one aggregate brings the three
together.  Every stage's count and every report's fate are then sums and conditions over these
figures, so nothing is scanned or joined twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvcohort.functions.text import normalize_code
from pvcohort.operators.cohort import mark_demographics
from pvcohort.sources.tables import ReportTables
from pvcohort.spec import DEFAULT_SPEC, CohortSpec

FIGURES = ["demo_lines", "demo_kept", "drug_lines", "ps_lines", "ps_exact", "ps_named", "reac_lines", "terms"]


def report_stages(raw: ReportTables, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Figures of each report that any raw table holds; lines without an id are one report with a NULL id.

    ``demo_lines`` and ``demo_kept`` (usable ones), ``drug_lines``, ``ps_lines`` (suspect ones),
    ``ps_exact`` (suspect lines that name exactly a target), ``ps_named`` (bits of the targets that
    occur as words in a suspect name), ``reac_lines`` and ``terms`` (distinct usable ones).
    """
    def figures(df: DataFrame, **columns: Column) -> DataFrame:
        grouped = df.groupBy("primaryid").agg(*[c.alias(name) for name, c in columns.items()])
        return grouped.select("primaryid", *[(F.col(c) if c in columns else F.lit(0)).cast("bigint").alias(c) for c in FIGURES])

    one = F.count(F.lit(1))
    suspect = normalize_code("role_cod") == spec.suspect_role
    drug = raw.drug.select("primaryid", F.when(suspect, F.lit(True)).alias("ps"), normalize_code("drugname").alias("drugname"))
    words = F.split("drugname", " ")
    named = sum((F.when(F.array_contains(words, t), F.lit(1 << i)).otherwise(F.lit(0)) for i, t in enumerate(spec.targets)), F.lit(0))
    term = normalize_code("pt")
    usable = F.col("primaryid").isNotNull() & term.isNotNull() & (term != "")
    pairs = raw.reac.groupBy("primaryid", F.when(usable, term).alias("term")).agg(one.alias("lines"))
    parts = [
        figures(mark_demographics(raw.demo, spec), demo_lines=one, demo_kept=F.count_if("kept")),
        figures(drug, drug_lines=one, ps_lines=F.count("ps"), ps_exact=F.count_if(F.col("ps") & F.col("drugname").isin(*spec.targets)),
                ps_named=F.bit_or(F.when(F.col("ps"), F.coalesce(named, F.lit(0))).otherwise(F.lit(0)))),
        figures(pairs, reac_lines=F.sum("lines"), terms=F.count("term")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("primaryid").agg(*[F.sum(c).alias(c) for c in FIGURES])


def _exposed() -> Column:
    return F.col("primaryid").isNotNull() & (F.col("ps_lines") == 1) & (F.col("ps_exact") == 1)


def stage_counts(stages: DataFrame) -> DataFrame:
    """Row count after each cleaning stage, from ``report_stages``; one row per stage."""
    def total(column: str, condition: Column | None = None) -> Column:
        return F.sum(F.col(column) if condition is None else F.when(condition, F.col(column)).otherwise(0))

    counts = {
        "demo_all": total("demo_lines"), "demo_final": total("demo_kept"), "drug_all": total("drug_lines"),
        "drug_ps": total("ps_lines"), "single_ps_cases": F.count_if(F.col("ps_lines") == 1), "drug_final": F.count_if(_exposed()),
        "reac_all": total("reac_lines"), "reac_clean": total("terms"), "reac_final": total("terms", _exposed()),
        "cohort": total("demo_kept", _exposed() & (F.col("terms") > 0)),
    }
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("stage"), F.coalesce(name, F.lit(0)).cast("bigint").alias("row_count")) for name in counts]))
    return stages.agg(*[c.alias(name) for name, c in counts.items()]).select(rows.alias("r")).select("r.*")


def report_outcomes(stages: DataFrame, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """For each report with a target's name on a suspect line: ``targets``, the names found, and ``outcome``.

    The outcome is the first that applies: ``several_suspects``, ``other_name`` (the name holds more than
    the target's), ``no_demographics``, ``demographics`` (no usable line), ``no_reactions`` or ``kept``.
    """
    found = F.array_sort(F.filter(F.array(*[F.when(F.col("ps_named").bitwiseAND(1 << i) > 0, F.lit(t)) for i, t in enumerate(spec.targets)]),
                                  lambda t: t.isNotNull()))
    outcome = (F.when(F.col("ps_lines") > 1, "several_suspects").when(F.col("ps_exact") == 0, "other_name")
               .when(F.col("demo_lines") == 0, "no_demographics").when(F.col("demo_kept") == 0, "demographics")
               .when(F.col("terms") == 0, "no_reactions").otherwise("kept"))
    return (stages.where(F.col("primaryid").isNotNull() & (F.col("ps_named") > 0))
            .select("primaryid", found.alias("targets"), outcome.alias("outcome")))
