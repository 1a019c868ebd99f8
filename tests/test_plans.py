"""Tests for physical query plans: scans, shuffle counts and skew handling."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from tests.conftest import with_settings
from touchline.frames.checkpoints import stored
from touchline.frames.columns import ensure_columns
from touchline.frames.hot_groups import partition_count
from touchline.operators import team_form, timeline, zscores
from touchline.operators.features import full_features, lite_features
from touchline.operators.head_to_head import list_previous_meetings
from touchline.operators.hot_spots import HotSpots
from touchline.operators.timeline import team_features
from touchline.operators.zscores import compute_whole_season_zscores
from touchline.queries import cleaning, features
from touchline.queries.inputs import load_matches
from touchline.schema import MATCH_TYPES
from touchline.session import HOT_GROUP_ROWS_KEY, get_shuffle_partitions


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def make_skewed_matches(
    spark, num_matches: int, days: int, host: str = "'Ash'"
) -> DataFrame:
    """Materialize a synthetic season played by the same two teams, unless the ``host`` SQL expression varies."""
    matches_df = spark.range(num_matches).selectExpr(
        *("id AS match_id", "'north' AS competition", "'20-21' AS season"),
        *(f"{host} AS home_team", "'Elm' AS away_team"),
        *(
            f"date_add(DATE '2020-09-12', int(id % {days})) AS match_date",
            "int(id % 3) AS fthg",
            "'D' AS ftr",
        ),
    )
    return stored(ensure_columns(matches_df, MATCH_TYPES), "copies")


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (features.compute_odds_probabilities, 0),
        (cleaning.find_missing_team_rows, 0),
        (features.compute_team_moving_averages, 1),
        (features.compute_venue_form_last5, 1),
        (features.compute_league_form_zscores, 1),
        (features.compute_prematch_form_zscores, 1),
        (features.compute_side_differentials, 1),
        (features.compute_h2h_totals, 1),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_joins_or_python_udfs(
    spark, small_data, query, shuffles
):
    plan = explain_plan(query(spark, small_data))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert not re.search("Join|Cartesian|Python|InArrow|InPandas", plan)


@pytest.mark.parametrize("build", [full_features, lite_features])
def test_feature_tables_use_one_scan_and_two_shuffles(spark, small_data, build):
    plan = explain_plan(build(load_matches(spark, small_data)))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        2,
        0,
    )


def test_scans_prune_unused_columns(spark, small_data):
    schema = re.search(
        r"ReadSchema: struct<(.*)>",
        explain_plan(features.compute_team_rest_days(spark, small_data), "formatted"),
    )[1]
    assert (
        re.findall(r"(\w+):", schema)
        == "match_id season competition match_date home_team away_team".split()
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda df: team_features(df, team_form.points_per_game()),
        compute_whole_season_zscores,
        lite_features,
    ],
    ids=["timelines", "zscores", "lite table"],
)
def test_skewed_team_pair_is_balanced_across_partitions(spark, hot, build):
    matches_df = make_skewed_matches(spark, 4000, days=50)
    partition_ids = (
        build(matches_df).withColumn("task", spark_partition_id()).toPandas().task
    )
    assert partition_ids.value_counts(normalize=True).max() < 1.3 / partition_count(
        matches_df
    )


def test_detects_highly_compressible_hot_pair_with_default_settings(spark):
    hot_spots = HotSpots.of(make_skewed_matches(spark, 1_000_000, days=50))
    assert (len(hot_spots.pairs), len(hot_spots.leagues), len(hot_spots.timelines)) == (
        1,
        1,
        2,
    )


def test_hot_leagues_use_one_head_to_head_shuffle_and_no_window_in_broadcast(
    spark, monkeypatch
):
    plans = []

    def materialize_spy(df: DataFrame, *args, **kwargs) -> DataFrame:
        plans.append(explain_plan(df))
        return stored(df, *args, **kwargs)

    for module in (timeline, zscores):
        monkeypatch.setattr(module, "stored", materialize_spy)
    with with_settings(spark, {HOT_GROUP_ROWS_KEY: "100"}):
        matches_df = make_skewed_matches(
            spark, 4000, days=50, host="string(id % 200)"
        ).withColumn("away_team", col("home_team"))
        final_plan = explain_plan(full_features(matches_df))

    h2h_shuffle_counts = [
        plan.count("Exchange hashpartitioning(_pair") for plan in (*plans, final_plan)
    ]
    has_team_window = [
        bool(re.search(r"Window \[.*_tally_pts", plan)) for plan in plans
    ]
    assert h2h_shuffle_counts == [1, 0, 0, 0] and has_team_window == [
        False,
        True,
        False,
    ]
    assert (
        final_plan.count("BroadcastExchange") == 1
        and "Window" not in final_plan.partition("BroadcastExchange")[2]
    )


def test_previous_meetings_of_one_pair_on_two_dates_are_balanced_across_partitions(
    spark,
):
    meetings_df = list_previous_meetings(make_skewed_matches(spark, 6000, days=2))
    partition_sizes = [
        size for _, size in meetings_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9_000_000 and max(
        partition_sizes
    ) < 1.2 * 9_000_000 / get_shuffle_partitions(spark)
