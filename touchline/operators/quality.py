"""Data quality reports that identify invalid rows without modifying them."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    when,
)

from touchline.frames.checkpoints import stored
from touchline.frames.joins import join_null_safe, union_all
from touchline.frames.ordering import nulls_last, number_rows, top_n_per_group
from touchline.functions.results import parse_result
from touchline.functions.text import is_blank, parse_count, parse_number
from touchline.operators.bookmakers import price_columns
from touchline.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    group_keys,
    is_excluded,
)

# Columns needed to trace a row back to its source file.
CONTEXT_COLUMNS = (
    *("row_id", "season", "competition", "division", "div_code", "match_date"),
    *("home_team", "away_team", "fthg", "ftag", "ftr"),
)

COUNTED_RULES = (
    "invalid_result",
    "missing_teams",
    "missing_away_odds",
    "excluded_season",
)
PREVIEW_ROWS = {
    "incomplete": 30,
    "invalid_result": 50,
    "missing_teams": 50,
    "missing_away_odds": 5,
}

_RESULT_BY_GOALS = "CASE WHEN fthg > ftag THEN 'H' WHEN fthg = ftag THEN 'D' WHEN fthg < ftag THEN 'A' END"

# Row-level consistency checks for cleaned matches. Comparisons with null are not flagged.
_CONSISTENCY_CHECKS = {
    "result_against_goals": f"ftr <> {_RESULT_BY_GOALS}",
    "half_time_above_full_time": "hthg > fthg OR htag > ftag",
    "same_team": "home_team = away_team",
    "impossible_odds": "least(odds_h, odds_d, odds_a) <= 1",
}
_MATCH_KEYS = ("competition", "match_date", "home_team", "away_team")


def both_teams_missing() -> Column:
    """Return a predicate that is true when both team names are null or blank."""
    return is_blank("home_team") & is_blank("away_team")


def row_rules(rules: CleaningRules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the predicates that flag invalid rows in the unified table, keyed by rule name."""
    invalid_result = parse_result("ftr").isNull()
    return {
        "invalid_result": invalid_result,
        "incomplete": invalid_result
        | parse_count("fthg").isNull()
        | parse_count("ftag").isNull(),
        "missing_teams": both_teams_missing(),
        "missing_away_odds": coalesce(
            *map(parse_number, price_columns("A", rules.bookmakers))
        ).isNull(),
        "excluded_season": is_excluded(rules),
    }


def _flag_rows(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Return one row per input row and matching condition, evaluating all conditions in a single scan."""
    labels = array(*[when(condition, label) for label, condition in conditions.items()])
    return df.withColumn(label_col, explode(labels)).filter(col(label_col).isNotNull())


def find_violations(
    unified: DataFrame, rule_names: Iterable[str], rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each row once per named rule that it violates, with the rule in ``rule_name``."""
    conditions = row_rules(rules)
    return _flag_rows(
        unified, {name: conditions[name] for name in rule_names}, "rule_name"
    )


def violations_by_group(
    unified: DataFrame,
    rule_names: Iterable[str] = COUNTED_RULES,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Count violations per rule and division season, ranked by descending count within each rule."""
    keys = group_keys(unified)
    counts = (
        find_violations(unified, rule_names, rules)
        .groupBy("rule_name", *keys)
        .agg(count("*").alias("offending_rows"))
    )
    sort_order = [desc("offending_rows"), *nulls_last(*keys)]
    return number_rows(counts, ["rule_name"], sort_order, "group_rank")


def preview_violations(
    unified: DataFrame,
    rows_per_rule: Mapping[str, int] = PREVIEW_ROWS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the first violating rows for each rule, with their context columns."""
    violations = find_violations(unified, rows_per_rule, rules).select(
        "rule_name", *CONTEXT_COLUMNS
    )
    ranked = top_n_per_group(
        violations, ["rule_name"], ["row_id"], max(rows_per_rule.values()), "preview_no"
    )
    limits = map_from_arrays(
        lit(list(rows_per_rule)), lit(list(rows_per_rule.values()))
    )
    return ranked.filter(col("preview_no") <= limits[col("rule_name")]).select(
        "rule_name", "preview_no", *CONTEXT_COLUMNS
    )


def find_consistency_issues(matches: DataFrame) -> DataFrame:
    """Return one row per cleaned match and ``issue``. Duplicates reference the original in ``first_match_id``."""
    columns = ("match_id", "issue", "competition", "season")
    row_issues = _flag_rows(
        matches,
        {issue: expr(condition) for issue, condition in _CONSISTENCY_CHECKS.items()},
        "issue",
    )

    keyed_df = matches.dropna(subset=list(_MATCH_KEYS))
    key_counts = keyed_df.groupBy(*_MATCH_KEYS).agg(
        F.min("match_id").alias("first_match_id"), count("*").alias("n")
    )
    duplicate_keys = stored(key_counts.filter("n > 1"), "repeated-matches")
    duplicates = join_null_safe(keyed_df, duplicate_keys, _MATCH_KEYS).filter(
        "match_id > first_match_id"
    )
    duplicates = duplicates.withColumn("issue", lit("repeated_match"))
    return union_all(
        [row_issues.select(*columns), duplicates.select(*columns, "first_match_id")]
    )
