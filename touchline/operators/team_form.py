"""Per-team feature definitions, expressed as SQL window expressions over a team's timeline.

Null values count toward the window size but are ignored by aggregates. A window with no non-null
values returns null.
"""

from collections.abc import Iterable

from touchline.operators.timeline import (
    EXCLUDE_CURRENT,
    FORM_MATCHES,
    HAS_TIMELINE_KEYS,
    HistoryWindow,
)

AVERAGED_MEASURES = (
    "goals_for",
    "goals_against",
    "goal_diff",
    "points",
    "is_draw",
    "red_cards",
    "yellow_cards",
)
SUMMED_MEASURES = {"gf": "goals_for", "ga": "goals_against", "pts": "points"}
VENUE_CONDITIONS = {"home": "is_home", "away": "(NOT is_home)"}


def _null_unless_on_timeline(formula: str) -> str:
    """Make a formula null if any timeline key is null. Needed for features that have a value even without history."""
    return f"IF({HAS_TIMELINE_KEYS}, {formula}, NULL)"


def match_number() -> dict[str, str]:
    """Define the row's 1-based position in its timeline."""
    return {
        "match_no": _null_unless_on_timeline(
            f"int(coalesce({EXCLUDE_CURRENT.total('played')}, 0) + 1)"
        )
    }


def previous_match() -> dict[str, str]:
    """Define the ID of the team's previous match."""
    return {"previous_match_id": EXCLUDE_CURRENT.latest("match_id")}


def moving_averages(
    window_sizes: Iterable[int], history: HistoryWindow = EXCLUDE_CURRENT
) -> dict[str, str]:
    """Define each measure's moving average and the match count for every window size."""
    features = {}
    for size in window_sizes:
        if size < 1:
            raise ValueError(f"A window holds at least one match, not {size}")
        features |= {
            f"{measure}_ma_{size}": f"avg({measure}) OVER {history.last(size)}"
            for measure in AVERAGED_MEASURES
        }
        features[f"matches_played_{size}"] = _null_unless_on_timeline(
            f"count(match_id) OVER {history.last(size)}"
        )
    return features


def recent_form(history: HistoryWindow = EXCLUDE_CURRENT) -> dict[str, str]:
    """Define five-match rolling sums of goals, points and expected goals, plus the latest match's outcome."""
    window = history.last(FORM_MATCHES)
    return {
        **{
            f"{prefix}_last5": f"sum({measure}) OVER {window}"
            for prefix, measure in {**SUMMED_MEASURES, "xg": "xg"}.items()
        },
        **{
            f"last_{measure}": history.latest(measure)
            for measure in ("points", "goal_diff", "is_draw")
        },
    }


def venue_form(history: HistoryWindow = EXCLUDE_CURRENT) -> dict[str, str]:
    """Define rolling sums of goals and points over the last five home matches and the last five away matches."""
    return {
        f"{prefix}_last5_{venue}only": history.venue_sum(
            measure, condition, FORM_MATCHES
        )
        for venue, condition in VENUE_CONDITIONS.items()
        for prefix, measure in SUMMED_MEASURES.items()
    }


def masked_venue_form() -> dict[str, str]:
    """Define venue form compatible with existing feature tables, where the venue mask is off by one match.

    Among the last five rows, including the current one, each row at the venue contributes the value of
    the *previous* match, regardless of that match's venue. A team that alternates venues therefore has its
    away matches counted as "home only". New models should use :func:`venue_form`.
    """
    window = HistoryWindow(gap=0).last(FORM_MATCHES)
    return {
        f"{prefix}_last5_{venue}only": _null_unless_on_timeline(
            f"sum(CASE {condition} WHEN true THEN {EXCLUDE_CURRENT.latest(measure)} WHEN false THEN 0 END) OVER {window}"
        )
        for venue, condition in VENUE_CONDITIONS.items()
        for prefix, measure in SUMMED_MEASURES.items()
    }


def venue_totals(
    history: HistoryWindow = EXCLUDE_CURRENT, suffix: str = "season_td"
) -> dict[str, str]:
    """Define season-to-date goals and points, split by home and away."""
    measures = [
        f"{prefix}_{venue}" for venue in VENUE_CONDITIONS for prefix in SUMMED_MEASURES
    ]
    return {f"{measure}_{suffix}": history.total(measure) for measure in measures}


def season_record(history: HistoryWindow = EXCLUDE_CURRENT) -> dict[str, str]:
    """Define season-to-date points and match counts. Without history, the overall count is 0 and the rest are null."""
    return {
        "pts_season_td": history.total("pts"),
        "matches_played_overall_season_td": _null_unless_on_timeline(
            f"coalesce({history.total('played')}, 0)"
        ),
        **{
            f"matches_played_{venue}_season_td": history.total(f"played_{venue}")
            for venue in VENUE_CONDITIONS
        },
    }


def points_per_game(history: HistoryWindow = EXCLUDE_CURRENT) -> dict[str, str]:
    """Define season-to-date points per game: overall, home and away. Each is null if it covers no matches."""
    return {
        f"ppg{scope}_season_td": f"try_divide({history.total('pts' + scope)}, {history.total('played' + scope)})"
        for scope in ("", "_home", "_away")
    }


def rest_days() -> dict[str, str]:
    """Define the number of days since the team's previous match."""
    return {
        "rest_days": f"datediff(match_date, {EXCLUDE_CURRENT.latest('match_date')})"
    }


def scoring_pace(history: HistoryWindow = EXCLUDE_CURRENT) -> dict[str, str]:
    """Define the five-match median and sample standard deviation of total goals. Low scoring makes draws more likely."""
    window = history.last(FORM_MATCHES)
    return {
        "goals_total_median_5": f"percentile(goals_total_match, 0.5D) OVER {window}",
        "goals_total_std_5": f"stddev_samp(goals_total_match) OVER {window}",
    }


def get_features_by_name(
    *names: str, history: HistoryWindow = EXCLUDE_CURRENT
) -> dict[str, str]:
    """Look up features by name, so narrow tables compute only what they need. Venue form is the unmasked variant."""
    builders = (
        recent_form,
        venue_form,
        venue_totals,
        season_record,
        points_per_game,
        scoring_pace,
    )
    features = moving_averages([FORM_MATCHES], history) | rest_days()
    features |= {
        name: formula
        for builder in builders
        for name, formula in builder(history).items()
    }
    return {name: features[name] for name in names}
