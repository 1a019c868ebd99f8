"""Tests for the generic DataFrame utilities, checked against plain Python and NumPy."""

import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, desc

from tests.builders import column, sorted_tuples
from touchline.errors import VerificationError
from touchline.frames.checkpoints import CHECKPOINT_DIR, checkpoint_rows, stored
from touchline.frames.column_pairs import correlation_matrix, find_duplicate_columns
from touchline.frames.columns import create_local_df
from touchline.frames.hot_groups import (
    SEGMENT_COLUMN,
    split_into_segments,
    find_hot_groups,
)
from touchline.frames.ordering import with_global_row_number, with_running_totals
from touchline.frames.profiling import approximate_profile, profile, require_no_nulls
from touchline.frames.quantiles import quantiles
from touchline.frames.sampling import sampling_hash, sample_rows, undersample


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows and their DataFrame, where most keys are null or "big"."""
    rng = random.Random(3)
    keys = rng.choices(
        [None, "big", *"abcdefghijklmnopqrstuvwxyz"], weights=[40, 60, *[1] * 26], k=400
    )
    rows = [(row_id, key, rng.randrange(5)) for row_id, key in enumerate(keys)]
    return rows, create_local_df(spark, rows, "id bigint, key string, amount int")


def test_only_oversized_groups_are_hot(skewed):
    _, df = skewed
    assert sorted_tuples(
        df.where(find_hot_groups(df, ["key"], max_rows=50)).select("key").distinct()
    ) == [
        ("big",),
        (None,),
    ]
    assert find_hot_groups(df, ["id"], max_rows=50) is None


def test_detects_hot_group_from_sample(spark):
    df = spark.range(900_000).selectExpr("IF(id % 3 = 0, -1, id % 5000) AS key")
    assert sorted_tuples(df.where(find_hot_groups(df, ["key"])).distinct()) == [(-1,)]


def test_splits_group_into_balanced_ordered_segments(spark):
    segments = column(
        split_into_segments(spark.range(4000), ["id"], 4), SEGMENT_COLUMN, order="id"
    )
    assert segments == sorted(segments)
    assert max(Counter(segments).values()) < 1500


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals(skewed, either_way, keys):
    rows, df = skewed
    expected = []
    for row_id, key, _ in rows:
        group = [row for row in rows if not keys or row[1] == key]
        expected.append(
            (
                row_id,
                sum(row[2] for row in group if row[0] >= row_id),
                sum(row[2] for row in group),
            )
        )
    result_df = with_running_totals(df, keys, [desc("id")], ["amount"])
    assert (
        sorted(sorted_tuples(result_df, "id", "amount_so_far", "amount_total"))
        == expected
    )


def test_global_row_numbers_are_consecutive_and_ordered(skewed):
    rows, df = skewed
    numbered_df = with_global_row_number(df, ["amount", "id"], "place", "total")
    assert column(numbered_df, "id", order="place") == [
        row[0] for row in sorted(rows, key=lambda row: (row[2], row[0]))
    ]
    assert sorted(sorted_tuples(numbered_df, "place", "total")) == [
        (row_number, 400) for row_number in range(1, 401)
    ]


def test_quantiles_interpolate_and_count_nulls(spark, either_way):
    rng = random.Random(5)
    rows = [
        (rng.choice("aaab"), rng.choice([None, *range(40)]), rng.randint(1, 3))
        for _ in range(120)
    ]
    df = create_local_df(
        spark, [*rows, ("none", None, 2)], "key string, value double, frequency bigint"
    )
    probabilities = {"least": 0.0, "low": 0.3, "middle": 0.5, "most": 1.0}
    actual = {
        key: stats for key, *stats in quantiles(df, ["key"], probabilities).collect()
    }
    for key in "ab":
        values = [
            value
            for group, value, frequency in rows
            if group == key
            for _ in range(frequency)
        ]
        non_null = [value for value in values if value is not None]
        assert actual[key] == pytest.approx(
            [*np.quantile(non_null, list(probabilities.values())), values.count(None)]
        )
    assert actual["none"] == [None, None, None, None, 2]


def test_sample_depends_on_seed_not_row_order_or_partitioning(skewed):
    _, df = skewed
    baseline = sorted_tuples(sample_rows(df, "id", 10, seed=1))
    assert len(set(baseline)) == 10
    assert (
        sorted_tuples(
            sample_rows(df.orderBy(desc("id")).repartition(7), "id", 10, seed=1)
        )
        == baseline
    )
    assert sorted_tuples(sample_rows(df, "id", 10, seed=2)) != baseline
    assert sample_rows(df.limit(3), "id", 10, seed=1).count() == 3


def test_sampling_is_approximately_uniform(spark):
    hashes = (
        spark.range(20)
        .select(array(*[sampling_hash(seed, "id") for seed in range(600)]))
        .collect()
    )
    sampled_ids = np.argsort([row[0] for row in hashes], axis=0)[:5]
    assert np.abs(np.bincount(sampled_ids.ravel()) - 150).max() < 45


def test_undersampling_is_exact_and_deterministic(spark, either_way):
    df = spark.range(30_000).selectExpr(
        "id", "substr('DDAAAHHHHX', int(id % 10) + 1, 1) AS ftr"
    )
    sampled_df = undersample(
        df, "ftr", ("H", "D", "A", "absent"), seed=4, id_column="id"
    )
    rows = sorted_tuples(sampled_df)
    assert Counter(ftr for _, ftr in set(rows)) == {"H": 6000, "D": 6000, "A": 6000}
    assert sum(row_id < 15_000 for row_id, ftr in rows if ftr == "H") == pytest.approx(
        3000, abs=150
    )
    assert (
        sorted_tuples(
            undersample(
                df.repartition(3), "ftr", ("H", "D", "A"), seed=4, id_column="id"
            )
        )
        == rows
    )
    assert undersample(df, "ftr", ("absent",), seed=4, id_column="id").isEmpty()


def test_correlation_matrix_handles_large_offsets_and_constant_columns(spark):
    values = np.random.default_rng(0).normal(size=(5000, 3))
    pdf = pd.DataFrame(
        {
            "a": values[:, 0] + 1e7,
            "b": values[:, 0] + values[:, 1],
            "c": values[:, 2],
            "flat": 0.1,
        }
    )
    actual = correlation_matrix(spark.createDataFrame(pdf).repartition(9), list(pdf))
    non_constant_columns = ["a", "b", "c"]
    np.testing.assert_allclose(
        actual.loc[non_constant_columns, non_constant_columns],
        pdf[non_constant_columns].corr(),
        atol=1e-9,
    )
    assert actual["flat"].isna().all()


def test_columns_differing_in_one_row_are_not_duplicates(spark):
    df = spark.range(30_000, numPartitions=5).selectExpr(
        "id AS a",
        "id + 1e-10D AS b",
        "IF(id = 29999, 0, id) AS nearly",
        "1 AS one",
        "1D AS unit",
    )
    assert sorted_tuples(find_duplicate_columns(df, df.columns)) == [
        ("a", "b", False),
        ("one", "unit", True),
    ]


def test_profiling_handles_special_characters_in_column_names(spark):
    df = create_local_df(
        spark,
        [("2", 1), ("2.0", None), ("", None), (None, None)],
        "`B365>2.5` string, `it's` int",
    )
    assert sorted_tuples(profile(df), "column_name", "nulls", "distinct_values") == [
        ("it's", 3, 1),
        ("B365>2.5", 1, 3),
    ]
    assert sorted_tuples(
        approximate_profile(df), "column_name", "distinct_estimate"
    ) == [("it's", 1), ("B365>2.5", 3)]
    with pytest.raises(VerificationError, match=r"it's \(3\), B365>2.5 \(1\)"):
        require_no_nulls(df, "The table")


def test_checkpoints_are_written_to_configured_directory(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR)
    assert all(
        checkpoint_dir in path for path in stored(spark.range(3), "trial").inputFiles()
    )
    assert checkpoint_rows(spark.range(3)).count() == 3
    assert any(
        name.startswith("rdd-")
        for _, dir_names, _ in os.walk(checkpoint_dir)
        for name in dir_names
    )


def test_large_group_is_not_hot_when_small_relative_to_partition(spark, hot):
    assert (
        find_hot_groups(spark.range(10_000).selectExpr("id % 50 AS key"), ["key"])
        is None
    )
