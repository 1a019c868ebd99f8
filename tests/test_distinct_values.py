"""Tests for exact column profiling. All rows are synthetic."""

import pytest

from tests.builders import sorted_tuples
from tests.conftest import with_settings
from tests.test_plans import explain_plan
from touchline.frames import distinct_values
from touchline.frames.profiling import profile

COLUMNS = {
    "small": "nullif(int(id % 9), 4)",
    "large": "9007199254740992 + id % 50",
    "day": "date_add(DATE '2020-09-12', nullif(int(id % 30), 0))",
    "odd": "array(double('NaN'), -double('NaN'), NULL, -0D, 0D, 1.5D, double('inf'))[id % 7]",
    "name": "array('a', 'A', 'a ', '', NULL)[id % 5]",
    "empty": "double(NULL)",
}


@pytest.mark.parametrize("count", [0, 500])
def test_profiles_common_types_exactly_in_one_pass(spark, monkeypatch, count):
    monkeypatch.setattr(distinct_values, "_COUNTED_AT_ONCE_BYTES", 2000)
    df = spark.range(count).selectExpr(
        *[f"{expr} AS {name}" for name, expr in COLUMNS.items()]
    )
    assert explain_plan(profile(df)).count("Range (") <= 1
    stats_sql = ", ".join(
        f"struct('{name}', count({name}), count(DISTINCT {name}))" for name in COLUMNS
    )
    expected_df = df.selectExpr(f"array({stats_sql}) AS figures").selectExpr(
        "inline(figures)"
    )
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}):
        actual = sorted_tuples(
            profile(df), "column_name", "non_null", "distinct_values", "nulls"
        )
    assert actual == [
        (name, non_null, distinct, count - non_null)
        for name, non_null, distinct in sorted_tuples(expected_df)
    ]
