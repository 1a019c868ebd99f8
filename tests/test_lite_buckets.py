"""Tests for bucketed computation of the lite feature tables. All test data is synthetic."""

import pytest

from tests.builders import matches
from tests.comparing import assert_same_rows
from tests.test_form_arrays import make_edge_case_matches
from tests.test_plans import explain_plan
from touchline.operators.features import full_features, lite_features


@pytest.mark.parametrize(("lite", "full"), [(lite_features, full_features)])
def test_lite_features_match_full_features_without_sorting(spark, lite, full):
    matches_df = matches(spark, *make_edge_case_matches(200))
    lite_df = lite(matches_df)
    assert "Sort" not in explain_plan(lite_df)
    assert_same_rows(lite_df, full(matches_df).select(lite_df.columns))
