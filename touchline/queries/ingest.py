"""Queries on the raw season files."""

from pyspark.sql import DataFrame, SparkSession

from touchline.frames.checkpoints import new_scratch_path
from touchline.frames.columns import ensure_columns
from touchline.operators import raw_files
from touchline.operators.unified import with_standard_names
from touchline.plans.unify import unify_files
from touchline.queries.inputs import load_table, get_table_path
from touchline.schema import BOOKMAKER_COLUMNS, CARDS, IDENTIFYING_HEADERS
from touchline.sources.season_files import read_season_files
from touchline.streaming.feeds import replay_as_stream
from touchline.streaming.season_files import start_unified_table_stream

CORE_COLUMNS = (
    *IDENTIFYING_HEADERS,
    "fthg",
    "ftag",
    "ftr",
    "hthg",
    "htag",
    "htr",
    *CARDS,
    *BOOKMAKER_COLUMNS,
)


def _load_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_season_files(spark, get_table_path(data_dir, "season_files"))


def _select_core_columns(unified_df: DataFrame, *extra_columns: str) -> DataFrame:
    standardized_df = ensure_columns(
        with_standard_names(unified_df), dict.fromkeys(CORE_COLUMNS, "string")
    )
    return standardized_df.selectExpr(
        "file_path", "row_no", *CORE_COLUMNS, *extra_columns
    )


def discover_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the input files in the download directory and parse metadata from their paths."""
    return raw_files.describe_paths(load_table(spark, data_dir, "season_files"))


def decode_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded text and detected encoding of each input file."""
    decoded_df = raw_files.decode(load_table(spark, data_dir, "season_files"))
    return decoded_df.selectExpr(
        "file_path",
        "encoding",
        "had_bom",
        "bigint(length(file_text)) AS char_count",
        "file_text",
    )


def scan_csv_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the CSV files to one row per non-null cell, labeled with its source header."""
    return raw_files.unpivot_cells(_load_season_files(spark, data_dir))


def audit_file_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report kept, padded and dropped row counts and any missing expected columns for each file."""
    return raw_files.ingest_audit(_load_season_files(spark, data_dir))


def build_raw_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source column with its position in the unified table, file count and non-null row count."""
    return raw_files.column_catalog(_load_season_files(spark, data_dir))


def resolve_xg_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract expected goals (xG) for each record, resolving header aliases per file."""
    return raw_files.extract_expected_goals(_load_season_files(spark, data_dir))


def assign_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, consecutive IDs to all records."""
    return raw_files.match_ids(_load_season_files(spark, data_dir))


def unify_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the unify job and return the identifier, result, card and odds columns of its output."""
    result = unify_files(
        spark,
        get_table_path(data_dir, "season_files"),
        new_scratch_path(spark, "unified"),
    )
    return _select_core_columns(result.table, "filled_cells")


def stream_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the season files in micro-batches and return the core columns of the unified table."""
    job = start_unified_table_stream(
        replay_as_stream(load_table(spark, data_dir, "season_files")),
        new_scratch_path(spark, "unified-stream"),
    )
    return _select_core_columns(job.finish())
