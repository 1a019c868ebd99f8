"""Head-to-head history: previous meetings between two teams in the same competition, at either venue.

The look-back window covers 1 to ``days`` days before the match, across seasons and divisions. A match with a null
competition, team or date has no history and is excluded from the history of other matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_list, count, explode, expr

from touchline.frames.checkpoints import stored
from touchline.frames.columns import with_sql_columns
from touchline.frames.hot_groups import find_hot_groups, group_hash, in_groups
from touchline.frames.joins import join_null_safe
from touchline.operators.hot_spots import PAIR_FORMULAS, TEAMS_IN_ORDER, HotSpots
from touchline.schema import SIDES
from touchline.session import hot_group_rows, get_shuffle_partitions

# Five years, with one leap day.
LOOK_BACK_DAYS = 1826

PAIR_KEYS = ("competition", *TEAMS_IN_ORDER)
HAS_PAIR_AND_DATE = " AND ".join(
    f"{name} IS NOT NULL"
    for name in ("competition", "home_team", "away_team", "match_date")
)

_PAIR_DAY_KEYS = (*PAIR_KEYS, "_day")

# Per-meeting measures, relative to the team whose name sorts first. Unplayed fixtures have no result and contribute 0.
_MEASURES = {
    "_low_goals": "coalesce(IF(home_team = team_low, fthg, ftag), 0)",
    "_high_goals": "coalesce(IF(home_team = team_low, ftag, fthg), 0)",
    "_low_wins": "IF(ftr = IF(home_team = team_low, 'H', 'A'), 1, 0)",
    "_high_wins": "IF(ftr = IF(home_team = team_low, 'A', 'H'), 1, 0)",
    "_draws": "IF(ftr = 'D', 1, 0)",
    "_meetings": "IF(ftr IS NOT NULL, 1, 0)",
}


def _side_feature_formulas(side: str) -> dict[str, str]:
    is_low = f"{side}_team = team_low"
    return {
        f"h2h_{side}_gf_5y": f"IF({is_low}, _low_goals, _high_goals)",
        f"h2h_{side}_ga_5y": f"IF({is_low}, _high_goals, _low_goals)",
        f"h2h_{side}_pts_5y": f"3 * IF({is_low}, _low_wins, _high_wins) + _draws",
    }


_FEATURE_FORMULAS = {
    **{
        name: formula
        for side in SIDES
        for name, formula in _side_feature_formulas(side).items()
    },
    "h2h_meetings_5y": "_meetings",
    "h2h_draws_5y": "_draws",
    "h2h_draw_rate_5y": "try_divide(_draws, _meetings)",
}
HEAD_TO_HEAD_FEATURES = tuple(_FEATURE_FORMULAS)

# Listing meetings is quadratic in a pair's match count, so the hot-group threshold is divided by this factor.
_LISTING_HOT_DIVISOR = 25
_BLOCK_MATCHES = 128


def with_pair(matches: DataFrame) -> DataFrame:
    """Add ``team_low`` and ``team_high``: the team names in code point order, regardless of venue."""
    return with_sql_columns(matches, TEAMS_IN_ORDER)


def _look_back_window_sql(keys: tuple[str, ...], start: int | str, end: int) -> str:
    return f"(PARTITION BY {', '.join(keys)} ORDER BY _day RANGE BETWEEN {start} PRECEDING AND {end} PRECEDING)"


def _sum_over_look_back(df: DataFrame, keys: tuple[str, ...], days: int) -> DataFrame:
    """Replace each measure with its sum over the look-back window.

    Subtracting two running sums has a constant cost per row, whereas a sliding frame is re-aggregated for every row.
    """
    prior_window = _look_back_window_sql(keys, "UNBOUNDED", 1)
    expired_window = _look_back_window_sql(keys, "UNBOUNDED", days + 1)
    return with_sql_columns(
        df,
        {
            name: f"sum({name}) OVER {prior_window} - coalesce(sum({name}) OVER {expired_window}, 0)"
            for name in _MEASURES
        },
    )


def _with_measures(matches: DataFrame) -> DataFrame:
    return with_sql_columns(
        with_pair(matches), {**_MEASURES, "_day": "unix_date(match_date)"}
    )


def _look_back_by_match(matches: DataFrame, days: int) -> DataFrame:
    """Compute look-back sums for non-skewed pairs. Only one hash is added before the shuffle; other helpers come after."""
    # Partition matches with a null key by match_id, so they have no meetings and null keys cannot cause skew.
    partition_key = f"IF({HAS_PAIR_AND_DATE}, {group_hash(PAIR_FORMULAS)}, match_id)"
    partitioned = with_sql_columns(matches, {"_pair": partition_key}).repartition(
        "_pair"
    )
    return _sum_over_look_back(
        _with_measures(partitioned), ("_pair", *PAIR_KEYS), days
    ).drop("_pair")


def _look_back_by_day(matches: DataFrame, days: int) -> DataFrame:
    """Compute look-back sums for hot pairs, pre-aggregating to limit each window partition to one row per day."""
    measures_df = _with_measures(matches)
    daily_totals = measures_df.groupBy(*_PAIR_DAY_KEYS).agg(
        *[F.sum(name).alias(name) for name in _MEASURES]
    )
    rolling_totals = stored(
        _sum_over_look_back(daily_totals, PAIR_KEYS, days), "pair-days"
    )
    return join_null_safe(
        measures_df.drop(*_MEASURES), rolling_totals, _PAIR_DAY_KEYS, "left"
    )


def with_head_to_head(
    matches: DataFrame, days: int = LOOK_BACK_DAYS, hot: HotSpots | None = None
) -> DataFrame:
    """Add each side's goals and points from previous meetings, plus the meeting count, draw count and draw rate.

    All nine features are null if there are no previous meetings. Match-to-match pairs are never generated.
    """
    if hot_pairs := (hot or HotSpots.of(matches)).pairs:
        is_hot = in_groups(PAIR_FORMULAS, hot_pairs) & expr(HAS_PAIR_AND_DATE)
        totals = _look_back_by_match(matches.filter(~is_hot), days)
        totals = totals.unionByName(_look_back_by_day(matches.filter(is_hot), days))
    else:
        totals = _look_back_by_match(matches, days)
    feature_exprs = {
        name: f"IF(_meetings > 0, {formula}, NULL)"
        for name, formula in _FEATURE_FORMULAS.items()
    }
    return with_sql_columns(totals, feature_exprs).drop(
        *TEAMS_IN_ORDER, *_MEASURES, "_day"
    )


def _list_meetings_by_window(df: DataFrame, days: int) -> DataFrame:
    meetings = df.withColumn(
        "_past",
        expr(f"collect_list(_match) OVER {_look_back_window_sql(PAIR_KEYS, days, 1)}"),
    )
    return meetings.select(*PAIR_KEYS, "_match", explode("_past").alias("_past"))


def _list_meetings_by_tiles(df: DataFrame, days: int) -> DataFrame:
    """List previous meetings for hot pairs using a block self-join.

    Each day's matches are hashed into blocks, and a tile pairs a block with another in its look-back window.
    Tiles are repartitioned evenly before exploding, because their size is a poor predictor of their output size.
    """
    block_counts = df.groupBy(*_PAIR_DAY_KEYS).agg(
        ceil(count("*") / _BLOCK_MATCHES).alias("_blocks")
    )
    block_counts = stored(block_counts, "pair-days")
    salted = df.join(block_counts, list(_PAIR_DAY_KEYS)).withColumn(
        "_block", expr("pmod(xxhash64(_match), _blocks)")
    )
    blocks = stored(
        salted.groupBy(*_PAIR_DAY_KEYS, "_block").agg(
            collect_list("_match").alias("_matches")
        ),
        "blocks",
    )

    block_ids = expr("explode(sequence(0, _blocks - 1)) AS _block")
    prior_days = expr(
        f"collect_list(struct(_day, _blocks)) OVER {_look_back_window_sql(PAIR_KEYS, days, 1)}"
    )
    day_history = block_counts.withColumn("_earlier", prior_days)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    current_blocks = (
        day_history.select("*", block_ids)
        .join(blocks, [*_PAIR_DAY_KEYS, "_block"])
        .repartition(num_partitions)
    )
    replicated_blocks = current_blocks.selectExpr(
        *PAIR_KEYS, "_matches AS _later", "inline(_earlier)"
    ).select("*", block_ids)
    tiles = replicated_blocks.join(blocks, [*_PAIR_DAY_KEYS, "_block"]).repartition(
        num_partitions
    )
    matches = tiles.selectExpr(
        *PAIR_KEYS, "_matches", "explode_outer(_later) AS _match"
    )
    return matches.selectExpr(*PAIR_KEYS, "_match", "explode_outer(_matches) AS _past")


def list_previous_meetings(matches: DataFrame, days: int = LOOK_BACK_DAYS) -> DataFrame:
    """Return one row per match and previous meeting. The cost is proportional to the number of output rows."""
    keyed_df = with_pair(matches.filter(HAS_PAIR_AND_DATE)).selectExpr(
        *PAIR_KEYS,
        "unix_date(match_date) AS _day",
        "struct(match_id, match_date, home_team = team_low AS low_is_host) AS _match",
    )
    is_hot = find_hot_groups(
        keyed_df,
        PAIR_KEYS,
        max(1, hot_group_rows(matches.sparkSession) // _LISTING_HOT_DIVISOR),
    )
    if is_hot is None:
        pairs = _list_meetings_by_window(keyed_df, days)
    else:
        pairs = _list_meetings_by_window(keyed_df.filter(~is_hot), days).unionByName(
            _list_meetings_by_tiles(keyed_df.filter(is_hot), days)
        )
    return pairs.selectExpr(
        "_match.match_id",
        "_past.match_id AS past_match_id",
        "team_low",
        "team_high",
        "datediff(_match.match_date, _past.match_date) AS days_before",
        "_match.low_is_host = _past.low_is_host AS same_venue",
    )
