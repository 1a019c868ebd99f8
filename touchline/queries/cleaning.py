"""Queries that profile, validate and clean the unified table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from touchline.frames import profiling
from touchline.frames.checkpoints import new_scratch_path
from touchline.frames.columns import ensure_columns
from touchline.frames.hot_groups import repartition_if_small
from touchline.operators import bookmakers, cleaning, quality
from touchline.operators.extracts import extract_recent_league
from touchline.plans.clean import clean_table
from touchline.plans.export import export_spot_check
from touchline.queries.inputs import (
    load_table,
    load_matches,
    load_unified,
    get_table_path,
)
from touchline.schema import CARDS, MATCH_TYPES, ODDS, UNIFIED_TYPES

CLEANED_TYPES = {
    "row_id": "bigint",
    **{
        name: data_type
        for name, data_type in MATCH_TYPES.items()
        if name not in ("match_id", "home_xg", "away_xg")
    },
    "match_date": "string",
}
RECENT_COLUMNS = (
    *("row_id", "season", "start_year", "match_date", "competition", "div_code"),
    *("home_team", "away_team", "fthg", "ftag", "ftr", *ODDS),
)


def type_unified_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the unified table's columns to their declared types."""
    row_id, season, *other_columns = UNIFIED_TYPES
    typed_df = cleaning.typed(repartition_if_small(load_unified(spark, data_dir)))
    return typed_df.selectExpr(row_id, season, "season_start_year", *other_columns)


def clean_unified_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the match columns of its output. Dropped columns are returned as null."""
    cleaning_result = clean_table(
        spark,
        get_table_path(data_dir, "unified_matches"),
        new_scratch_path(spark, "cleaned"),
    )
    return ensure_columns(cleaning_result.matches, CLEANED_TYPES).selectExpr(
        *CLEANED_TYPES
    )


def report_removed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return its saved report of removed rows by division season and reason."""
    return clean_table(
        spark,
        get_table_path(data_dir, "unified_matches"),
        new_scratch_path(spark, "cleaned"),
    ).losses


def audit_cleaning_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row or null counts before and after each filter and imputation step of the cleaning job."""
    return cleaning.audit(load_unified(spark, data_dir))


def compute_column_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the unified table's columns by null count and flag those sparse enough to drop."""
    null_rates_df = profiling.null_rates(load_unified(spark, data_dir).drop("row_id"))
    return null_rates_df.select(
        "column_name", "nulls", "null_pct", "is_sparse", "null_rank"
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and distinct count of every column in the raw and cleaned tables."""
    raw_profile_df, cleaned_profile_df = (
        profiling.profile(load_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("unified_matches", "match_results")
    )
    return raw_profile_df.union(cleaned_profile_df)


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's null count and approximate distinct count per season."""
    return profiling.approximate_profile(load_unified(spark, data_dir), ["season"])


def find_incomplete_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return division seasons with missing results, flagging those that exceed the removal threshold."""
    group_quality_df = cleaning.group_quality(
        cleaning.with_parsed_results(load_unified(spark, data_dir))
    )
    incomplete_df = group_quality_df.filter("uninformed_count > 0").withColumn(
        "removed", col("reason").eqNullSafe("incomplete")
    )
    return incomplete_df.drop("with_result", "reason")


def removed_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the competition seasons that cleaning removes entirely or by division, with the reason."""
    return cleaning.removed_seasons(
        cleaning.with_parsed_results(load_unified(spark, data_dir))
    )


def count_violations_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank division seasons by descending violation count for each data quality rule."""
    return quality.violations_by_group(load_unified(spark, data_dir))


def preview_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows that violate each data quality rule."""
    return quality.preview_violations(load_unified(spark, data_dir))


def find_missing_team_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows where both team names are missing."""
    return (
        load_unified(spark, data_dir)
        .filter(quality.both_teams_missing())
        .select(*quality.CONTEXT_COLUMNS)
    )


def check_match_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned matches that are internally inconsistent or duplicate another match."""
    return quality.find_consistency_issues(load_matches(spark, data_dir))


def merge_bookmaker_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce each row's bookmaker odds into one value per outcome and record its source column."""
    merged_df = bookmakers.merge_odds(load_unified(spark, data_dir), sources=True)
    return merged_df.select("row_id", *ODDS, *bookmakers.ODDS_SOURCES)


def compute_odds_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage of the merged odds and each bookmaker's contribution."""
    return bookmakers.odds_coverage(load_unified(spark, data_dir))


def preview_fallback_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten matches per outcome whose odds come from a fallback bookmaker."""
    return bookmakers.fallback_preview(load_unified(spark, data_dir))


def fill_cards_and_half_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing card counts with the mode and missing half-time scores with full-time scores."""
    imputed_df = cleaning.fill_half_time(
        cleaning.fill_cards(load_matches(spark, data_dir))
    )
    return imputed_df.select("match_id", *CARDS, *cleaning.HALF_TIME)


def get_recent_league_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one league's recent matches with merged odds."""
    return bookmakers.merge_odds(
        extract_recent_league(load_unified(spark, data_dir))
    ).select(*RECENT_COLUMNS)


def sample_recent_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return ten random recent league matches for a spot check. Also writes each odds column's coverage."""
    return export_spot_check(
        get_recent_league_matches(spark, data_dir),
        new_scratch_path(spark, "spot-check"),
        "row_id",
    )
