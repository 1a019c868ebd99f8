"""Immutable, timestamped snapshots stored at ``<folder>/<dataset>/<yyyyMMdd_HHmmss>``."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.errors import MissingInputError
from touchline.sources.storage import complete_children
from touchline.sources.tables import write_table

STAMP_FORMAT = "%Y%m%d_%H%M%S"


def run_stamp() -> str:
    """Return the current UTC time formatted as a run timestamp."""
    return datetime.datetime.now(datetime.timezone.utc).strftime(STAMP_FORMAT)


def write_snapshot(
    df: DataFrame, folder: str, dataset: str, timestamp: str, suffix: str = ""
) -> DataFrame:
    """Write a new snapshot and read it back. Fails if the snapshot path already exists."""
    return write_table(
        df, f"{folder}/{dataset}/{timestamp}{suffix}", mode="errorifexists"
    )


def find_latest_snapshot(spark: SparkSession, folder: str, dataset: str) -> str:
    """Return the path of the dataset's most recently committed snapshot, breaking ties by latest run timestamp."""
    commit_times = complete_children(spark, f"{folder}/{dataset}")
    if not commit_times:
        raise MissingInputError(
            f"There is no complete snapshot of {dataset} in {folder}"
        )
    return f"{folder}/{dataset}/{max(commit_times, key=lambda name: (commit_times[name], name))}"
