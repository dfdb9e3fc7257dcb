"""Safety signals and duplicate reports, over the raw report tables.

* ``disproportionality`` compares how often a drug and a reaction term are reported together
  with how often each is reported otherwise.
* ``interactions`` asks the same of two drugs taken together.
* ``signals_by_quarter`` tells when a pair of drug and term became a signal.
* ``matching_cases`` finds different cases that agree in date, person, drugs and reactions.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvcohort.functions.text import normalize_code
from pvcohort.operators.cohort import normalized_reactions

Z975 = NormalDist().inv_cdf(0.975)


def suspect_drugs(drug: DataFrame, role: str) -> DataFrame:
    """(primaryid, drugname) of every line with the suspect role; drugname may be NULL or empty."""
    return (drug.where(F.col("primaryid").isNotNull() & (normalize_code("role_cod") == role))
            .select("primaryid", normalize_code("drugname").alias("drugname")))


def single_drug_terms(drug: DataFrame, reac: DataFrame, role: str = "PS") -> DataFrame:
    """(primaryid, drugname, pt): the distinct terms of each report with exactly one suspect line, which names a drug."""
    one_drug = (suspect_drugs(drug, role).groupBy("primaryid")
                .agg(F.count(F.lit(1)).alias("lines"), F.max("drugname").alias("drugname"))
                .where((F.col("lines") == 1) & (F.col("drugname") != "")).drop("lines"))
    return normalized_reactions(reac).distinct().join(one_drug, "primaryid")


def disproportionality(drug: DataFrame, reac: DataFrame, role: str = "PS") -> DataFrame:
    """Report counts, PRR and ROR (with its 95 % interval) of each drug and term seen together.

    A report counts when it has exactly one suspect line, that line names a drug, and it has a
    reaction term; its repeated terms count once.  ``a`` reports have both, ``b`` the drug only,
    ``c`` the term only and ``d`` neither.  Ratios that a zero count leaves undefined are NULL.

    Reports are reduced to (drug, term) counts first.  As a report has one drug, these counts
    add up to the reports of each term; only the reports of each drug are counted apart.
    """
    both = single_drug_terms(drug, reac, role)
    pairs = both.groupBy("drugname", "pt").agg(F.count(F.lit(1)).alias("a"))
    of_drug = both.select("primaryid", "drugname").distinct().groupBy("drugname").agg(F.count(F.lit(1)).alias("n_drug"))
    of_term = pairs.groupBy("pt").agg(F.sum("a").alias("n_term"))
    counts = (pairs.join(of_drug, "drugname").join(of_term, "pt")
              .withColumn("total", of_drug.select(F.sum("n_drug")).scalar())
              .select("drugname", "pt", "a", (F.col("n_drug") - F.col("a")).alias("b"), (F.col("n_term") - F.col("a")).alias("c"),
                      (F.col("total") - F.col("n_drug") - F.col("n_term") + F.col("a")).alias("d")))
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    ror = F.when((b > 0) & (c > 0) & (d > 0), a * d / (b * c))
    spread = F.when(F.col("ror").isNotNull(), Z975 * F.sqrt(1 / a + 1 / b + 1 / c + 1 / d))
    return (counts.withColumn("prr", F.when(c > 0, (a / (a + b)) / (c / (c + d)))).withColumn("ror", ror)
            .withColumn("ror_low", F.exp(F.log("ror") - spread)).withColumn("ror_high", F.exp(F.log("ror") + spread)))


def matching_cases(people: DataFrame, drug: DataFrame, reac: DataFrame, same: Sequence[str], role: str = "PS") -> DataFrame:
    """Groups of different cases whose reports agree in the columns ``same``, suspect drugs and terms.

    ``people`` has primaryid, caseid and the columns ``same``.  Reports with a NULL event date or
    country, without a drug or without a term match nothing.  Returns ``same``, drugs, terms, caseids
    and n_cases; lists are sorted and free of repeats.  Repeated lines collapse before each join.
    """
    drugs = suspect_drugs(drug, role).where(F.col("drugname") != "").distinct()
    drugs = drugs.groupBy("primaryid").agg(F.sort_array(F.collect_set("drugname")).alias("drugs"))
    terms = normalized_reactions(reac).distinct().groupBy("primaryid").agg(F.sort_array(F.collect_set("pt")).alias("terms"))
    reports = people.dropna(subset=["event_dt", "country"]).distinct().join(drugs, "primaryid").join(terms, "primaryid")
    return (reports.groupBy(*same, "drugs", "terms").agg(F.sort_array(F.collect_set("caseid")).alias("caseids"))
            .withColumn("n_cases", F.size("caseids").cast("bigint")).where(F.col("n_cases") > 1))


def interactions(drug: DataFrame, reac: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Reactions reported with a target drug and another drug together, against what either explains alone.

    Reports are those with a named drug and a term; roles don't matter and repeats count once.  ``n`` reports
    have both drugs and the term, ``n_both`` both drugs.  ``expected`` follows from the term's odds with neither
    drug and with one of them, ``omega`` is the log2 ratio of observed and expected with a shrinkage of 0.5, and
    ``omega_low`` its lower 95 % bound.

    Only reports of a target are expanded to all their pairs of another drug and a term; what the other
    reports add is counted by drug and term.
    """
    drugs = (drug.where(F.col("primaryid").isNotNull()).select("primaryid", normalize_code("drugname").alias("drugname"))
             .where(F.col("drugname") != "").distinct())
    terms = normalized_reactions(reac).distinct()
    drugs, terms = drugs.join(terms.select("primaryid").distinct(), "primaryid", "left_semi"), terms.join(drugs.select("primaryid").distinct(), "primaryid", "left_semi")
    count = F.count(F.lit(1))
    with_target = drugs.where(F.col("drugname").isin(*targets)).withColumnRenamed("drugname", "target")
    together = with_target.join(drugs.withColumnRenamed("drugname", "other_drug"), "primaryid").where("target != other_drug")
    both = together.groupBy("target", "other_drug").agg(count.alias("n_both"))
    triples = together.join(terms, "primaryid").groupBy("target", "other_drug", "pt").agg(count.alias("n"))
    of_drug = drugs.groupBy("drugname").agg(count.alias("n_drug"))
    of_term = terms.groupBy("pt").agg(count.alias("n_pt"))
    pairs = drugs.join(terms, "primaryid").groupBy("drugname", "pt").agg(count.alias("n_drug_pt"))
    table = (triples.join(both, ["target", "other_drug"]).join(of_term, "pt")
             .join(of_drug.toDF("target", "n_t"), "target").join(of_drug.toDF("other_drug", "n_o"), "other_drug")
             .join(pairs.toDF("target", "pt", "n_t_pt"), ["target", "pt"]).join(pairs.toDF("other_drug", "pt", "n_o_pt"), ["other_drug", "pt"])
             .withColumn("total", terms.select(F.count_distinct("primaryid")).scalar()))

    def share(with_term: str, reports: str) -> Column:
        return F.coalesce(F.try_divide(F.expr(with_term).cast("double"), F.expr(reports)), F.lit(0.0))

    table = table.withColumns({"p00": share("n_pt - n_t_pt - n_o_pt + n", "total - n_t - n_o + n_both"),
                               "p10": share("n_t_pt - n", "n_t - n_both"), "p01": share("n_o_pt - n", "n_o - n_both")})
    o00, o10, o01 = (F.try_divide(F.col(p), 1 - F.col(p)) for p in ("p00", "p10", "p01"))
    certain = F.greatest("p00", "p10", "p01") == 1
    expected = F.when(certain, F.col("n_both").cast("double")).otherwise(
        F.col("n_both") * (1 - 1 / (F.greatest(o00, o10) + F.greatest(o00, o01) - o00 + 1)))
    omega = F.log2((F.col("n") + 0.5) / (F.col("expected") + 0.5))
    return (table.withColumn("expected", expected).withColumn("omega", omega)
            .select("target", "other_drug", "pt", "n", "n_both", "expected", "omega",
                    (F.col("omega") - Z975 / (F.log(F.lit(2.0)) * F.sqrt("n"))).alias("omega_low")))


def _running(changes: DataFrame, keys: Sequence[str], last: int, name: str) -> DataFrame:
    """The sum of ``change`` up to each quarter, from the first one with a change to ``last``."""
    sums = changes.groupBy(*keys, "quarter").agg(F.sum("change").alias("change"))
    every = sums.groupBy(*keys).agg(F.min("quarter").alias("first")).select(*keys, F.explode(F.sequence("first", F.lit(last))).alias("quarter"))
    upto = Window.partitionBy(*keys).orderBy("quarter")
    return every.join(sums, [*keys, "quarter"], "left").select(*keys, "quarter", F.sum(F.coalesce("change", F.lit(0))).over(upto).alias(name))


def signals_by_quarter(demo: DataFrame, drug: DataFrame, reac: DataFrame, role: str = "PS") -> DataFrame:
    """Drug and term pairs that were a signal at the end of any quarter, with the first such quarter.

    A case counts once, with the report that is its newest version by then.  So a quarter's new versions change
    the counts of the quarter before: the report they replace leaves, and they enter.  Only these changes are
    joined to drugs and terms, and their running sums give every quarter's counts.
    """
    quarter = F.substring("src_file", 5, 4)
    quarters = sorted(r[0] for r in demo.select(quarter).distinct().collect())
    if not quarters:
        quarters = [""]
    last = len(quarters) - 1
    newest = F.max(F.struct("fda_dt", "primaryid")).alias("newest")
    versions = (demo.where(F.col("primaryid").isNotNull() & F.col("caseid").isNotNull())
                .groupBy("caseid", (F.array_position(F.lit(quarters), quarter) - 1).cast("int").alias("quarter")).agg(newest))
    of_case = Window.partitionBy("caseid").orderBy("quarter")
    stands = versions.withColumn("now", F.max("newest").over(of_case)["primaryid"])
    stands = stands.withColumn("before", F.lag("now").over(of_case)).where(F.col("before").isNull() | (F.col("before") != F.col("now")))
    moves = stands.select("quarter", F.explode(F.array(F.struct(F.col("now").alias("primaryid"), F.lit(1).alias("change")),
                                                       F.struct(F.col("before").alias("primaryid"), F.lit(-1).alias("change")))).alias("m"))
    moves = moves.select("quarter", "m.*").where(F.col("primaryid").isNotNull()).groupBy("primaryid", "quarter").agg(F.sum("change").alias("change"))
    # A report that stands for several cases counts once, until it stands for none.
    of_report = Window.partitionBy("primaryid").orderBy("quarter")
    moves = moves.withColumn("cases", F.sum("change").over(of_report))
    moves = moves.withColumn("change", (F.col("cases") > 0).cast("int") - (F.col("cases") > F.col("change")).cast("int")).where("change != 0")
    both = single_drug_terms(drug, reac, role).join(moves.select("primaryid", "quarter", "change"), "primaryid")
    reports = both.select("primaryid", "drugname", "quarter", "change").distinct()
    counts = (_running(both, ["drugname", "pt"], last, "a").join(_running(reports, ["drugname"], last, "n_drug"), ["drugname", "quarter"])
              .join(_running(both, ["pt"], last, "n_term"), ["pt", "quarter"])
              .join(_running(reports.withColumn("all", F.lit(0)), ["all"], last, "total").drop("all"), "quarter"))
    a, b, c = F.col("a").cast("double"), (F.col("n_drug") - F.col("a")).cast("double"), (F.col("n_term") - F.col("a")).cast("double")
    n = F.col("total").cast("double")
    d = n - a - b - c
    excess = F.greatest(F.lit(0.0), F.abs(a * d - b * c) - n / 2)
    counts = (counts.withColumn("chi2", F.try_divide(n * excess * excess, (a + b) * (c + d) * (a + c) * (b + d)))
              .withColumn("prr", F.when(c > 0, F.try_divide(a, a + b) / (c / (c + d)))))
    found = counts.where((a >= 3) & (F.col("chi2") >= 4) & ((F.col("prr") >= 2) | (c == 0)))
    first = found.groupBy("drugname", "pt").agg(F.min(F.struct("quarter", "a", "prr", "chi2")).alias("f"), (F.max("quarter") == last).alias("still_signal"))
    return first.select("drugname", "pt", F.element_at(F.lit(quarters), F.col("f.quarter") + 1).alias("first_quarter"), "f.a", "f.prr", "f.chi2", "still_signal")
