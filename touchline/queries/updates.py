"""Queries that apply the result feed, in one batch or replayed as a stream."""

from pyspark.sql import DataFrame, SparkSession

from touchline.frames.checkpoints import new_scratch_path
from touchline.plans.refresh import apply_updates
from touchline.queries.inputs import load_table, load_matches, get_table_path
from touchline.sources.match_store import MatchStore
from touchline.streaming.current_results import start_current_results_stream
from touchline.streaming.feeds import replay_as_stream
from touchline.streaming.summaries import (
    start_scoreboard_stream,
    start_team_form_stream,
    start_weekly_draw_rates_stream,
)


def _replay_result_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_as_stream(load_table(spark, data_dir, "result_updates"))


def merge_result_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all updates into the match table and return it with each match's ``change_kind``."""
    store = MatchStore(spark, new_scratch_path(spark, "matches")).start_from(
        load_matches(spark, data_dir)
    )
    store.merge(load_table(spark, data_dir, "result_updates"))
    return store.matches("change_kind")


def refresh_features_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lite feature table, refresh it incrementally with the updates, and return it."""
    matches_path = get_table_path(data_dir, "match_results")
    updates_path = get_table_path(data_dir, "result_updates")
    return apply_updates(
        spark, matches_path, updates_path, new_scratch_path(spark, "refresh")
    )


def stream_current_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed to completion and return the current version of each match."""
    return start_current_results_stream(
        _replay_result_updates(spark, data_dir),
        new_scratch_path(spark, "current-results"),
    ).finish()


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed to completion and return each team's totals and form over its last five matches."""
    history_df = load_matches(spark, data_dir)
    return start_team_form_stream(
        _replay_result_updates(spark, data_dir),
        history_df,
        new_scratch_path(spark, "team-form"),
    ).finish()


def stream_weekly_draw_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed to completion and return each competition's weekly draw rate."""
    return start_weekly_draw_rates_stream(
        _replay_result_updates(spark, data_dir), new_scratch_path(spark, "weekly-rates")
    ).finish()


def stream_settle_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed to completion and return the scoreboard for the weekly picks."""
    fixtures_df = load_table(spark, data_dir, "upcoming_fixtures")
    return start_scoreboard_stream(
        _replay_result_updates(spark, data_dir),
        fixtures_df,
        new_scratch_path(spark, "scoreboard"),
    ).finish()
