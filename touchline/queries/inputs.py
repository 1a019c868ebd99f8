"""Loaders for the input tables, each stored as ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.schema import (
    FIXTURE_COLUMNS,
    MATCH_TYPES,
    SEASON_FILE_TYPES,
    UPDATE_TYPES,
    to_ddl,
)

TABLES = (
    "season_files",
    "unified_matches",
    "match_results",
    "upcoming_fixtures",
    "result_updates",
    "match_snapshots",
)

# Schemas for the other tables are inferred because their columns depend on the source data.
_TABLE_SCHEMAS = {
    "season_files": SEASON_FILE_TYPES,
    "match_results": MATCH_TYPES,
    "upcoming_fixtures": {name: MATCH_TYPES[name] for name in FIXTURE_COLUMNS},
    "result_updates": UPDATE_TYPES,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path for a table."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one of :data:`TABLES`, using its explicit schema if one is defined."""
    reader = (
        spark.read.schema(to_ddl(_TABLE_SCHEMAS[name]))
        if name in _TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(get_table_path(data_dir, name))


def load_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned, typed table of played matches."""
    return load_table(spark, data_dir, "match_results")


def load_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unified table of raw source records, with values stored as strings."""
    return load_table(spark, data_dir, "unified_matches")
