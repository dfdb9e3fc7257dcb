import os

import pytest
from compare import assert_df_matches_sql
from pvcohort.plans.build import cohort_steps


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_cohort_steps_match_plain_python(spark, duck, data_root, which):
    folder = os.path.join(data_root, which)
    steps = cohort_steps(spark, folder)
    con = duck(folder)
    assert_df_matches_sql(steps.demographics, con, "SELECT * FROM demographics")
    assert_df_matches_sql(steps.exposures, con, "SELECT * FROM exposures")
    assert_df_matches_sql(steps.reactions, con, "SELECT * FROM reactions")
    assert_df_matches_sql(steps.reaction_counts, con, "SELECT * FROM reaction_counts")
    assert_df_matches_sql(steps.cohort, con, "SELECT * FROM cohort")
