"""Point-in-time features for unplayed matches, computed from earlier results. Fixtures never count as history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, last, lit, max_by

from touchline.frames.checkpoints import stored
from touchline.frames.columns import ensure_columns, with_sql_columns
from touchline.frames.joins import (
    NO_BROADCAST_HINT,
    join_null_safe,
    prefilter_by_keys,
    union_all,
    semi_join_null_safe,
)
from touchline.operators import team_form
from touchline.operators.features import (
    LITE_FEATURES,
    LITE_FORM,
    with_comparisons,
    with_odds_features,
)
from touchline.operators.head_to_head import (
    LOOK_BACK_DAYS,
    PAIR_KEYS,
    HAS_PAIR_AND_DATE,
    with_head_to_head,
    with_pair,
)
from touchline.operators.team_form import VENUE_CONDITIONS
from touchline.operators.timeline import (
    HAS_TIMELINE_KEYS,
    INCLUDE_CURRENT,
    TIMELINE_KEYS,
    to_appearances,
    team_features,
)
from touchline.schema import (
    FIXTURE_COLUMNS,
    LEAGUE_SEASON,
    MATCH_COLUMNS,
    MATCH_TYPES,
    SIDES,
)

_TEAM_DAY_KEYS = (*TIMELINE_KEYS, "match_date")


def _join_form_as_of(
    team_days: DataFrame, results: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """As-of join each requested team and date to the team's ``form`` after its latest result on an earlier date.

    Both inputs are aggregated to one row per team and day before sorting, so the window partition size
    is bounded by the number of days regardless of how many matches a team has.
    """
    post_match_df = team_features(
        results, team_form.get_features_by_name(*feature_names, history=INCLUDE_CURRENT)
    ).filter(HAS_TIMELINE_KEYS)
    post_match_df = post_match_df.selectExpr(
        *_TEAM_DAY_KEYS,
        "struct(match_id, NOT is_home) AS place",
        f"struct(match_date AS last_played, {', '.join(feature_names)}) AS form",
    )
    daily_df = (
        union_all([post_match_df, team_days.withColumn("wanted", lit(True))])
        .groupBy(*_TEAM_DAY_KEYS)
        .agg(max_by("form", "place").alias("form"), F.max("wanted").alias("wanted"))
    )
    prior_days_window = (
        Window.partitionBy(*TIMELINE_KEYS)
        .orderBy("match_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_df.withColumn(
        "form", last("form", ignorenulls=True).over(prior_days_window)
    ).filter("wanted")


def fixture_features(
    fixtures: DataFrame, results: DataFrame, extra_features: Sequence[str] = ()
) -> DataFrame:
    """Return each fixture with the lite features, plus the team features in ``extra_features`` for both sides."""
    fixtures = ensure_columns(fixtures.select(*FIXTURE_COLUMNS), MATCH_TYPES)
    results = results.select(*MATCH_COLUMNS).filter("match_date IS NOT NULL")

    feature_names = (*LITE_FORM, *extra_features)
    appearances_df = to_appearances(fixtures)
    seasons_df = stored(fixtures.select(*LEAGUE_SEASON).distinct(), "current-seasons")
    season_results_df = semi_join_null_safe(results, seasons_df, LEAGUE_SEASON)
    form_df = (
        join_null_safe(
            appearances_df,
            _join_form_as_of(
                appearances_df.select(*_TEAM_DAY_KEYS), season_results_df, feature_names
            ),
            _TEAM_DAY_KEYS,
        )
        .groupBy("match_id")
        .agg(
            *[
                expr(f"first(IF({condition}, form, NULL), true) AS _{side}")
                for side, condition in VENUE_CONDITIONS.items()
            ]
        )
    )
    form_exprs = {
        f"{side}_{name}": f"_{side}.{name}" for side in SIDES for name in feature_names
    }
    form_exprs |= {
        f"{side}_rest_days": f"datediff(match_date, _{side}.last_played)"
        for side in SIDES
    }

    first_dates_df = (
        with_pair(fixtures.filter(HAS_PAIR_AND_DATE))
        .groupBy(*PAIR_KEYS)
        .agg(F.min("match_date").alias("_first_day"))
    )
    first_dates_df = stored(first_dates_df, "fixture-pairs")
    pair_results_df = prefilter_by_keys(
        with_pair(results.filter(HAS_PAIR_AND_DATE)), first_dates_df, PAIR_KEYS
    ).join(first_dates_df, list(PAIR_KEYS))
    recent_results_df = pair_results_df.filter(
        f"datediff(_first_day, match_date) <= {LOOK_BACK_DAYS}"
    ).select(*MATCH_COLUMNS)
    meetings_df = stored(
        union_all([fixtures.withColumn("_is_fixture", lit(True)), recent_results_df]),
        "meetings",
    )
    h2h_df = with_head_to_head(meetings_df).filter("_is_fixture")
    joined_df = with_sql_columns(
        h2h_df.join(form_df.hint(NO_BROADCAST_HINT), "match_id"), form_exprs
    )
    return with_comparisons(with_odds_features(joined_df), LITE_FEATURES).drop(
        "_is_fixture", "_home", "_away"
    )
