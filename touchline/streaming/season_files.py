"""Streaming ingestion of season files into the unified table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from touchline.frames.checkpoints import checkpoint_rows
from touchline.frames.columns import create_local_df
from touchline.frames.hot_groups import repartition_if_small
from touchline.operators.unified import Layout, file_headers, skipped_files, unify
from touchline.plans.reporting import write_report
from touchline.schema import SEASON_FILE_TYPES, to_ddl
from touchline.sources.storage import complete_children
from touchline.sources.tables import write_table
from touchline.streaming.feeds import RunningJob, start_foreach_batch


def _get_batch_path(table_path: str, batch_id: int) -> str:
    return f"{table_path}/batch-{batch_id:010d}"


def _list_completed_batches(spark: SparkSession, table_path: str) -> list[str]:
    return [
        f"{table_path}/{name}" for name in sorted(complete_children(spark, table_path))
    ]


def read_unified(spark: SparkSession, folder: str) -> DataFrame:
    """Read the unified table written by the stream. Columns added by later batches are null in earlier ones."""
    batch_paths = _list_completed_batches(spark, f"{folder}/unified")
    if not batch_paths:
        return unify(create_local_df(spark, [], to_ddl(SEASON_FILE_TYPES)), Layout())
    return spark.read.schema(spark.read.parquet(batch_paths[-1]).schema).parquet(
        *batch_paths
    )


def find_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the input files that were skipped as empty or unreadable and have no records in the unified table."""
    skipped_df = spark.read.schema("file_path string").parquet(
        *_list_completed_batches(spark, f"{folder}/skipped_files")
    )
    return skipped_df.distinct().join(
        read_unified(spark, folder), "file_path", "left_anti"
    )


def start_unified_table_stream(
    files_df: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Start a stream that appends each file exactly once to the unified table in ``folder``.

    Each batch is written to its own folder with all columns seen so far, so the latest batch
    has the full table schema and a retried batch overwrites only its own output.
    """
    spark = files_df.sparkSession

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Source files may change during processing, so checkpoint the batch to give both passes the same data.
        checkpointed_df = checkpoint_rows(batch_df)
        if checkpointed_df.isEmpty():
            return
        output_path = _get_batch_path(f"{folder}/unified", batch_id)
        previous_paths = [
            path
            for path in _list_completed_batches(spark, f"{folder}/unified")
            if path < output_path
        ]
        layout = (
            Layout.of(spark.read.parquet(previous_paths[-1]).schema)
            if previous_paths
            else Layout()
        )
        headers_df = checkpoint_rows(
            file_headers(repartition_if_small(checkpointed_df))
        )
        report_path = _get_batch_path(f"{folder}/skipped_files", batch_id)
        write_report(
            skipped_files(headers_df),
            report_path,
            "Skipped empty or unreadable files",
            logging.WARNING,
        )
        write_table(
            unify(repartition_if_small(checkpointed_df), layout.extended(headers_df)),
            output_path,
        )

    return RunningJob(
        start_foreach_batch(files_df, folder, append_batch, every),
        lambda: read_unified(spark, folder),
    )
