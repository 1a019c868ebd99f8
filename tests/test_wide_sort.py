"""Tests for sorting wide tables before writing. All test data is synthetic."""

import pytest

from tests.builders import matches
from touchline.frames import ordering
from touchline.frames.ordering import nulls_last, sort_wide_for_write
from touchline.sources.tables import write_table


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_wide_sort_preserves_values_and_bounds_partition_size(
    spark, monkeypatch, count
):
    monkeypatch.setattr(ordering, "_CELLS_PER_FILE", 1500)
    df = spark.range(count).selectExpr(
        "id",
        "IF(id % 7 = 0, NULL, date_add(DATE '2020-09-12', int(id % 3))) AS day",
        "array('Z', 'a', 'É', '', NULL)[id % 5] AS name",
        "array(double('NaN'), NULL, -0D, 1.5D)[id % 4] AS `B365>2.5`",
        "timestamp_seconds(id) AS seen",
    )
    sort_keys = ["day", "name", "id"]
    sorted_rows = (
        sort_wide_for_write(df, sort_keys)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert repr([tuple(row[:-1]) for row in sorted_rows]) == repr(
        [*map(tuple, df.orderBy(nulls_last(*sort_keys)).collect())]
    )
    partition_ids = [row.task for row in sorted_rows]
    assert all(
        partition_ids.count(partition_id) < 450 for partition_id in set(partition_ids)
    )
