"""Find each dataset's latest snapshot in the export catalogue and compare published copies against it.

The catalogue contains the exported rows, each tagged with ``folder``, ``dataset``, ``run_stamp`` and
``modified_at``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from touchline.frames.checkpoints import stored
from touchline.frames.comparison import row_differences
from touchline.frames.joins import join_null_safe
from touchline.frames.profiling import null_rates, require_no_nulls

SNAPSHOT_FOLDER = "intermediate"
PUBLISHED_FOLDER = "processed"

_RUN_KEYS = ("dataset", "run_stamp")


def get_latest_runs(exports: DataFrame) -> DataFrame:
    """Return the latest run per dataset by modification time, breaking ties by the greatest ``run_stamp``."""
    snapshots_df = exports.filter(col("folder") == SNAPSHOT_FOLDER)
    runs_df = snapshots_df.groupBy(*_RUN_KEYS).agg(
        F.max("modified_at").alias("written_at")
    )
    latest_df = runs_df.groupBy("dataset").agg(
        F.max(struct("written_at", "run_stamp")).run_stamp.alias("run_stamp")
    )
    return stored(latest_df, "newest-runs")


def get_run_snapshots(exports: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the snapshot rows written by the given runs, with ``dataset`` and ``run_stamp`` as the leading columns."""
    snapshots_df = join_null_safe(
        exports.filter(col("folder") == SNAPSHOT_FOLDER),
        runs_df,
        _RUN_KEYS,
        "left_semi",
    )
    return snapshots_df.select(
        *_RUN_KEYS,
        *[
            name
            for name in exports.columns
            if name not in (*_RUN_KEYS, "folder", "modified_at")
        ],
    )


def compare_published(exports: DataFrame) -> DataFrame:
    """Report whether each dataset's published table has exactly the same rows as its latest snapshot."""
    runs_df = get_latest_runs(exports)
    snapshot_df = get_run_snapshots(exports, runs_df).drop("run_stamp")
    published_df = exports.filter(col("folder") == PUBLISHED_FOLDER).drop(
        "folder", "run_stamp", "modified_at"
    )
    diff_df = row_differences(
        snapshot_df, published_df, ["dataset"], ("snapshot", "published")
    )
    return diff_df.join(runs_df, "dataset", "left").select(
        *_RUN_KEYS, *diff_df.columns[1:]
    )


def count_snapshot_nulls(exports: DataFrame, strict: bool = False) -> DataFrame:
    """Return ranked null counts per column for each latest snapshot. With ``strict``, raise on any null."""
    snapshots_df = get_run_snapshots(exports, get_latest_runs(exports))
    if strict:
        require_no_nulls(snapshots_df.drop(*_RUN_KEYS), "A newest snapshot")
    return null_rates(snapshots_df, _RUN_KEYS).selectExpr(
        *(
            "dataset",
            "column_name",
            "run_stamp",
            "nulls",
            "null_rank",
            "row_count",
            "total_nulls",
        ),
        "total_nulls = 0 AS passed",
    )
