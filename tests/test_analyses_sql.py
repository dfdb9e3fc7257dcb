import os

import pytest
from compare import assert_df_matches_sql

from pvcohort.plans import analyses as A

CASES = [
    (A.ozempic_age_cohens_d, A.OZEMPIC_AGE_COHENS_D_SQL),
    (A.nausea_expected_counts, A.NAUSEA_EXPECTED_COUNTS_SQL),
    (A.age_histogram, A.AGE_HISTOGRAM_SQL),
    (A.age_boxplot_by_drug, A.AGE_BOXPLOT_BY_DRUG_SQL),
    (A.weight_boxplot_by_drug, A.WEIGHT_BOXPLOT_BY_DRUG_SQL),
    (A.reactions_boxplot_by_drug_sex, A.REACTIONS_BOXPLOT_BY_DRUG_SEX_SQL),
    (A.weight_residuals_vs_fitted, A.WEIGHT_RESIDUALS_VS_FITTED_SQL),
    (A.reactions_residuals_vs_fitted, A.REACTIONS_RESIDUALS_VS_FITTED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_analysis_matches_reference_sql(spark, duck, data_root, job, sql, which):
    folder = os.path.join(data_root, which)
    assert_df_matches_sql(job(spark, folder), duck(folder), sql)
