"""Queries that impute, publish, export and validate the processed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchline.frames.checkpoints import new_scratch_path
from touchline.operators import exports, features, imputation, team_form
from touchline.operators.imputation import ODDS_COMPLETE
from touchline.plans.end_to_end import run_stages
from touchline.plans.export import export_matches
from touchline.plans.impute import ALL_ROWS, COMPLETE_ODDS, impute_table
from touchline.plans.publish import (
    publish_exports,
    publish_lite_variants,
    publish_processed,
)
from touchline.queries.inputs import load_table, load_matches, get_table_path
from touchline.schema import ODDS, SIDES, SOURCE_HEADERS
from touchline.sources.tables import with_file_position, write_table

_PPG_COLUMNS = ("ppg_season_td", "ppg_home_season_td", "ppg_away_season_td")
REST_AND_PPG_COLUMNS = (
    *("match_id", "home_rest_days", "away_rest_days", "rest_days_diff"),
    *[f"{side}_{name}" for side in SIDES for name in _PPG_COLUMNS],
    *("ppg_diff_season_td", "ppg_homeaway_ctx_diff_season_td"),
)

# A subset of the processed table's columns that covers every imputation strategy.
_OVERVIEW_SIDE_COLUMNS = (
    *(
        "goals_for_ma_5",
        "pts_last5",
        "gf_last5_homeonly",
        "pts_away_season_todate",
        *_PPG_COLUMNS,
    ),
    *("rest_days", "goals_total_std_5", "pts_last5_z"),
)
PROCESSED_OVERVIEW_COLUMNS = (
    *("match_id", "season", "competition", "match_date", "home_team", "away_team"),
    *("fthg", "ftag", "ftr", "hthg", "htr", "hy", *ODDS, "home_xg"),
    *[f"{side}_{name}" for side in SIDES for name in _OVERVIEW_SIDE_COLUMNS],
    *(
        "h2h_meetings_5y",
        "h2h_draw_rate_5y",
        *features.ODDS_FEATURES,
        "draw_tendency_mean_5",
    ),
    *(
        "pts_last5_diff",
        "rest_days_diff",
        "ppg_diff_season_td",
        "ppg_homeaway_ctx_diff_season_td",
    ),
)

# Columns returned when reading back the exported tables.
EXPORT_OVERVIEW_COLUMNS = (
    *(
        "match_id",
        "season",
        "division",
        "competition",
        "div_code",
        "match_date",
        "home_team",
        "away_team",
    ),
    *("fthg", "ftag", "ftr", "htr", "hy", *ODDS),
    *[
        f"{side}_{name}"
        for side in SIDES
        for name in ("pts_last5", "ppg_season_td", "rest_days", "pts_last5_z")
    ],
    *(
        "h2h_meetings_5y",
        "h2h_draw_rate_5y",
        "prob_d",
        "bookmaker_margin",
        "ppg_diff_season_td",
    ),
)


def impute_odds_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing odds with medians and compute the implied probabilities."""
    imputed_df = features.with_odds_features(
        imputation.fill_odds(load_matches(spark, data_dir))
    )
    return imputed_df.select(
        "match_id", ODDS_COMPLETE, *ODDS, *features.PROBABILITIES, "bookmaker_margin"
    ).fillna(0)


def fill_rest_and_ppg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null rest days and points per game, and recompute their home-away differences."""
    feature_exprs = team_form.get_features_by_name("rest_days", *_PPG_COLUMNS)
    side_features_df = features.with_side_features(
        load_matches(spark, data_dir), ["match_id"], feature_exprs
    )
    comparisons_df = features.with_comparisons(side_features_df, REST_AND_PPG_COLUMNS)
    return imputation.fill_rest_and_ppg(comparisons_df).select(*REST_AND_PPG_COLUMNS)


def impute_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table, run the imputation job on it and return the overview columns for all rows."""
    scratch_dir = new_scratch_path(spark, "imputed")
    write_table(
        features.full_features(load_matches(spark, data_dir)), f"{scratch_dir}/features"
    )
    snapshots = impute_table(
        spark, f"{scratch_dir}/features", f"{scratch_dir}/snapshots"
    )
    return snapshots.all_rows.selectExpr(*PROCESSED_OVERVIEW_COLUMNS, ODDS_COMPLETE)


def profile_feature_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in the feature table and in both processed tables."""
    return imputation.nulls_before_and_after(load_matches(spark, data_dir))


def publish_processed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publish job and return the overview columns for matches with complete odds."""
    cleaned_path = get_table_path(data_dir, "match_results")
    scratch_dir = new_scratch_path(spark, "published")
    processed = publish_processed(
        spark, cleaned_path, f"{scratch_dir}/features", f"{scratch_dir}/processed"
    )
    return processed.complete_odds.selectExpr(*PROCESSED_OVERVIEW_COLUMNS)


def export_processed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both processed tables as gzipped CSV with source headers, and read them back with row positions."""
    cleaned_path = get_table_path(data_dir, "match_results")
    scratch_dir = new_scratch_path(spark, "exported")
    output_dir = f"{scratch_dir}/processed"
    exported = publish_processed(
        spark,
        cleaned_path,
        f"{scratch_dir}/features",
        output_dir,
        ".csv.gz",
        source_names=True,
    )

    def select_overview(dataset: str, df: DataFrame) -> DataFrame:
        overview_df = df.selectExpr(
            *[
                f"{SOURCE_HEADERS.get(name, name)} AS {name}"
                for name in EXPORT_OVERVIEW_COLUMNS
            ]
        )
        return with_file_position(overview_df, "export_position").select(
            lit(dataset).alias("dataset"), "*"
        )

    return select_overview(ALL_ROWS, exported.all_rows).union(
        select_overview(COMPLETE_ODDS, exported.complete_odds)
    )


def lite_table_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both lite tables and return their union, labeled by variant."""
    variants = publish_lite_variants(
        spark,
        get_table_path(data_dir, "match_results"),
        new_scratch_path(spark, "lite-variants"),
    )
    imputed_df, filtered_df = (
        df.select(lit(name).alias("variant"), "*") for name, df in variants.items()
    )
    return imputed_df.union(filtered_df)


def process_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the season files and return the lite columns for each retained record."""
    processed_df = run_stages(
        spark,
        get_table_path(data_dir, "season_files"),
        new_scratch_path(spark, "stages"),
    ).all_rows
    return processed_df.selectExpr(
        "file_path",
        "row_no",
        *features.LITE_BASE,
        *features.LITE_FEATURES,
        ODDS_COMPLETE,
    )


def export_chronological_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the matches as CSV in date order, and read them back with row positions."""
    exported_df = export_matches(
        load_matches(spark, data_dir),
        f"{new_scratch_path(spark, 'export')}/matches.csv",
    )
    return with_file_position(exported_df, "export_position")


def publish_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and validate the latest snapshot of each dataset."""
    return publish_exports(
        load_table(spark, data_dir, "match_snapshots"),
        new_scratch_path(spark, "published-exports"),
    )


def compare_published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each published table contains exactly the rows of its latest snapshot."""
    return exports.compare_published(load_table(spark, data_dir, "match_snapshots"))


def check_snapshot_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the remaining nulls per column in the latest snapshot of each dataset."""
    return exports.count_snapshot_nulls(load_table(spark, data_dir, "match_snapshots"))
