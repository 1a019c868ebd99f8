"""Tests for publishing from a materialized feature table. All test data is synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import matches
from tests.conftest import with_settings
from touchline.frames.ordering import is_sorted
from touchline.operators.features import full_features
from touchline.sources.tables import write_table


def read_in_filename_order(path: str) -> pa.Table:
    return pa.concat_tables(map(pq.read_table, sorted(Path(path).glob("*.parquet"))))


@pytest.mark.parametrize(
    ("key", "expected"),
    [
        ("id div 3", True),
        ("nullif(id, 39)", True),
        ("nullif(id, 0)", False),
        ("id % 20", False),
        ("id ^ 4", False),
    ],
)
def test_is_sorted_checks_within_and_across_batches_and_partitions(
    spark, key, expected
):
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert (
            is_sorted(spark.range(0, 40, 1, 2).selectExpr(f"{key} AS key"), ["key"])
            == expected
        )
