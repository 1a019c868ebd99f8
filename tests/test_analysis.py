"""Tests for analysis reports that have no SQL reference implementation."""

import os

import numpy as np
import pytest

from tests.builders import make_match, matches
from touchline.errors import MissingColumnError
from touchline.plans.analysis import analyse_draws


def test_analyse_draws_reports_missing_columns(spark, tmp_path):
    with pytest.raises(MissingColumnError, match="div_code"):
        analyse_draws(matches(spark, make_match()).drop("div_code"), str(tmp_path))
