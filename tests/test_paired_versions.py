"""Tests for joining two versions of a table. All test data is synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.builders import sorted_tuples
from tests.conftest import with_settings
from tests.test_plans import explain_plan
from touchline.frames import bundles
from touchline.sources.tables import write_table


@pytest.mark.parametrize("count", [0, 900])
def test_bundled_join_matches_full_outer_join(spark, monkeypatch, count):
    monkeypatch.setattr(bundles, "_CELLS_PER_BUCKET", 800)
    join_keys = {"path": "nullif(string(id % 7), '3')", "line": "int(id % 100)"}
    value_exprs = (
        "nullif(id * -12345678901, 0) AS large",
        "array(double('NaN'), NULL, -0D, 1.5D)[id % 4] AS odd",
    )
    old_df, new_df = (
        ids_df.selectExpr(
            *[f"{expr} AS {name}" for name, expr in join_keys.items()], *value_exprs
        )
        for ids_df in (spark.range(count), spark.range(600, 800))
    )
    joined_df = bundles.full_outer_join_bundled(old_df, new_df, list(join_keys))
    left_df = old_df.selectExpr(*join_keys, "struct(large, odd) AS old")
    right_df = new_df.selectExpr(*join_keys, "struct(large, odd) AS new")
    assert repr(sorted_tuples(joined_df)) == repr(
        sorted_tuples(left_df.join(right_df, list(join_keys), "full"))
    )
    assert "Sort" not in explain_plan(joined_df)


@pytest.mark.parametrize(
    ("settings", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, tmp_path, settings, codec
):
    with with_settings(spark, settings):
        write_table(spark.range(5).coalesce(1), f"{tmp_path}/table")
    (file,) = tmp_path.glob("table/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == codec
