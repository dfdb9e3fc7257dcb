import os

import pytest
from compare import assert_df_matches_sql

from pvcohort.plans import reports as R

CASES = [
    (R.nausea_rate_by_drug, R.NAUSEA_RATE_BY_DRUG_SQL),
    (R.cases_per_drug, R.CASES_PER_DRUG_SQL),
    (R.cohort_preview, R.COHORT_PREVIEW_SQL),
    (R.event_rates_by_drug, R.EVENT_RATES_BY_DRUG_SQL),
    (R.nausea_percent_by_drug_levels, R.NAUSEA_PERCENT_BY_DRUG_LEVELS_SQL),
    (R.factor_levels, R.FACTOR_LEVELS_SQL),
    (R.success_failure_counts, R.SUCCESS_FAILURE_COUNTS_SQL),
    (R.nausea_contingency_table, R.NAUSEA_CONTINGENCY_TABLE_SQL),
    (R.mosaic_cells, R.MOSAIC_CELLS_SQL),
    (R.reaction_means_pivot, R.REACTION_MEANS_PIVOT_SQL),
    (R.reaction_cell_means, R.REACTION_CELL_MEANS_SQL),
    (R.case_duplication_by_drug, R.CASE_DUPLICATION_BY_DRUG_SQL),
    (R.weight_missingness_by_drug, R.WEIGHT_MISSINGNESS_BY_DRUG_SQL),
    (R.weight_describe_by_drug, R.WEIGHT_DESCRIBE_BY_DRUG_SQL),
    (R.reactions_describe_by_drug_sex, R.REACTIONS_DESCRIBE_BY_DRUG_SEX_SQL),
    (R.stage_row_counts, R.STAGE_ROW_COUNTS_SQL),
    (R.demographics_summary, R.DEMOGRAPHICS_SUMMARY_SQL),
    (R.sex_distribution, R.SEX_DISTRIBUTION_SQL),
    (R.top_countries, R.TOP_COUNTRIES_SQL),
    (R.drug_line_counts, R.DRUG_LINE_COUNTS_SQL),
    (R.target_suspect_counts, R.TARGET_SUSPECT_COUNTS_SQL),
    (R.dose_profile_by_drug, R.DOSE_PROFILE_BY_DRUG_SQL),
    (R.top_reaction_terms, R.TOP_REACTION_TERMS_SQL),
    (R.target_top_reaction_terms, R.TARGET_TOP_REACTION_TERMS_SQL),
    (R.top_terms_per_drug, R.TOP_TERMS_PER_DRUG_SQL),
    (R.reaction_count_summary, R.REACTION_COUNT_SUMMARY_SQL),
    (R.unit_code_audit, R.UNIT_CODE_AUDIT_SQL),
    (R.table_profile, R.TABLE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, duck, data_root, job, sql, which):
    folder = os.path.join(data_root, which)
    assert_df_matches_sql(job(spark, folder), duck(folder), sql)


def test_curated_tables_are_written_and_rewritten(spark, sf001):
    first = R.case_cohort_table(spark, sf001).count()
    again = R.case_cohort_table(spark, sf001).count()
    assert first == again > 0
