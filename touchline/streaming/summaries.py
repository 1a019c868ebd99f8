"""Streaming summaries of the results feed: team form, weekly draw rates and the picks scoreboard.

A correction must retract the previous version's contribution, which a streaming aggregation cannot do.
Instead, each micro-batch is merged into a match store and the affected summary rows are replaced.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, try_divide

from touchline.frames.checkpoints import stored
from touchline.frames.joins import semi_join_null_safe
from touchline.frames.ordering import top_n_per_group
from touchline.operators.picks import (
    with_week_start,
    market_scores,
    select_weekly_picks,
)
from touchline.operators.team_form import SUMMED_MEASURES
from touchline.operators.timeline import (
    FORM_MATCHES,
    HAS_TIMELINE_KEYS,
    TIMELINE_KEYS,
    to_appearances,
    newest_first,
)
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.match_store import MatchStore, RefreshFn
from touchline.sources.storage import is_complete
from touchline.sources.tables import read_table, write_table
from touchline.streaming.feeds import RunningJob, start_foreach_batch

_FORM_INPUT_COLUMNS = (
    *TIMELINE_KEYS,
    "match_id",
    "match_date",
    "is_home",
    *SUMMED_MEASURES.values(),
    "is_draw",
)
_LEAGUE_WEEK_KEYS = ("week_start", "competition")
_WEEKLY_COUNT_CONDITIONS = {
    "matches": "true",
    "draws": "ftr = 'D'",
    "without_goals": "fthg IS NULL OR ftag IS NULL",
}


def _start_summary_stream(
    feed: DataFrame,
    folder: str,
    every: str | None,
    store: MatchStore,
    summary_table: KeyedTable,
    build_summary: Callable[[], DataFrame],
    refresh_summary: RefreshFn,
) -> RunningJob:
    if summary_table.version() is None:
        summary_table.create(build_summary(), store.version())

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.merge(batch_df)
        store.bring_up_to_date(summary_table, refresh_summary)

    return RunningJob(
        start_foreach_batch(feed, folder, process_batch, every), summary_table.read
    )


def compute_latest_form(appearances: DataFrame) -> DataFrame:
    """Aggregate appearances into season totals and sums over the last five matches for each team timeline."""
    season_totals = appearances.groupBy(*TIMELINE_KEYS).agg(
        count("*").alias("played"),
        F.sum("points").alias("points"),
        F.max("match_date").alias("last_match_date"),
    )
    sum_exprs = [
        F.sum(measure).alias(f"{prefix}_last5")
        for prefix, measure in {**SUMMED_MEASURES, "draws": "is_draw"}.items()
    ]
    recent_form = (
        top_n_per_group(
            appearances, TIMELINE_KEYS, newest_first(), FORM_MATCHES, "_age"
        )
        .groupBy(*TIMELINE_KEYS)
        .agg(*sum_exprs)
    )
    return season_totals.join(recent_form, list(TIMELINE_KEYS))


def start_team_form_stream(
    feed: DataFrame, history: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Start a stream that maintains each team's totals and last-five form, seeded with the matches in ``history``."""
    store = MatchStore(
        feed.sparkSession, f"{folder}/matches", by_league=True
    ).start_from(history)
    form_table = KeyedTable(feed.sparkSession, f"{folder}/form", TIMELINE_KEYS)

    def build_summary() -> DataFrame:
        return compute_latest_form(
            to_appearances(store.matches()).filter(HAS_TIMELINE_KEYS)
        )

    def refresh_summary(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
        affected_teams = changes.selectExpr(
            "competition", "season", "explode(array(home_team, away_team)) AS team"
        )
        affected_teams = stored(
            affected_teams.filter(HAS_TIMELINE_KEYS).distinct(), "affected-teams"
        )
        affected_appearances = semi_join_null_safe(
            to_appearances(store.matches_around(changes)).select(*_FORM_INPUT_COLUMNS),
            affected_teams,
            TIMELINE_KEYS,
        )
        return (
            compute_latest_form(stored(affected_appearances, "affected-appearances")),
            affected_teams,
        )

    return _start_summary_stream(
        feed, folder, every, store, form_table, build_summary, refresh_summary
    )


def _compute_weekly_counts(signed_matches: DataFrame) -> DataFrame:
    count_exprs = [
        f"bigint(IF({condition}, sign, 0)) AS {name}"
        for name, condition in _WEEKLY_COUNT_CONDITIONS.items()
    ]
    return with_week_start(signed_matches).selectExpr(*_LEAGUE_WEEK_KEYS, *count_exprs)


def _compute_weekly_rates(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy(*_LEAGUE_WEEK_KEYS).agg(
        *[F.sum(name).alias(name) for name in _WEEKLY_COUNT_CONDITIONS]
    )
    return totals.filter("matches > 0").withColumn(
        "draw_rate", try_divide("draws", "matches")
    )


def start_weekly_draw_rates_stream(
    feed: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Start a stream that maintains each competition's weekly draw rate and count of matches without a score."""
    store = MatchStore(feed.sparkSession, f"{folder}/matches").start_from()
    rates_table = KeyedTable(
        feed.sparkSession,
        f"{folder}/weekly_rates",
        _LEAGUE_WEEK_KEYS,
        ["unix_date(week_start) DIV 7"],
    )

    def build_summary() -> DataFrame:
        return _compute_weekly_rates(_compute_weekly_counts(store.matches("1 AS sign")))

    def refresh_summary(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
        count_deltas = _compute_weekly_counts(changes)
        affected_weeks = count_deltas.select(*_LEAGUE_WEEK_KEYS).distinct()
        return (
            _compute_weekly_rates(
                rates_table.read(only=affected_weeks)
                .drop("draw_rate")
                .unionByName(count_deltas)
            ),
            affected_weeks,
        )

    return _start_summary_stream(
        feed, folder, every, store, rates_table, build_summary, refresh_summary
    )


def build_scoreboard(picks: DataFrame, match_versions: DataFrame) -> DataFrame:
    """Return weekly counts of total, pending, voided, settled and correct draw picks, with draw precision."""
    picks_by_week = picks.join(
        match_versions.select("match_id", "annulled", "ftr"), "match_id", "left"
    ).groupBy("week_start")
    return picks_by_week.agg(
        count("*").alias("picks"),
        expr("count_if(annulled IS NULL) AS pending"),
        expr("count_if(annulled) AS voided"),
        expr("count_if(NOT annulled) AS settled"),
        expr("count_if(NOT annulled AND ftr = 'D') AS hits"),
    ).withColumn("draw_precision", try_divide("hits", "settled"))


def start_scoreboard_stream(
    feed: DataFrame, fixtures: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Start a stream that settles the market's weekly draw picks. Picks are computed once and reused on restart."""
    spark = feed.sparkSession
    picks_path = f"{folder}/picks"
    if is_complete(spark, picks_path):
        picks = read_table(spark, picks_path)
    else:
        picks = write_table(
            select_weekly_picks(market_scores(fixtures), "prob_d").select(
                "week_start", "match_id"
            ),
            picks_path,
        )
    store = MatchStore(spark, f"{folder}/matches").start_from()
    scoreboard_table = KeyedTable(spark, f"{folder}/scoreboard", ["week_start"])

    def build_summary() -> DataFrame:
        return build_scoreboard(picks, store.versions())

    def refresh_summary(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
        affected_weeks = picks.join(changes, "match_id", "left_semi").select(
            "week_start"
        )
        affected_picks = picks.join(affected_weeks, "week_start", "left_semi")
        return (
            build_scoreboard(affected_picks, store.versions(only=affected_picks)),
            affected_weeks,
        )

    return _start_summary_stream(
        feed.join(picks, "match_id", "left_semi"),
        folder,
        every,
        store,
        scoreboard_table,
        build_summary,
        refresh_summary,
    )
