"""Helpers for reading the result feed, processing micro-batches and replaying a static table as a stream."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.frames.checkpoints import write_to_scratch
from touchline.schema import UPDATE_TYPES, to_ddl

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class RunningJob:
    """A running streaming query and a callable that reads its output table."""

    query: StreamingQuery
    table: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.table()


def read_result_feed(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream result updates from Parquet files arriving in a folder."""
    return (
        spark.readStream.schema(to_ddl(UPDATE_TYPES))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_as_stream(df: DataFrame, num_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a static table in about ``num_batches`` micro-batches, to backfill a streaming job from an archive."""
    spark = df.sparkSession
    writer = df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_batches))
    replay_path = write_to_scratch(spark, "replay", writer.parquet)
    files_per_batch = math.ceil(
        len(spark.read.schema(df.schema).parquet(replay_path).inputFiles())
        / num_batches
    )
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(replay_path)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    batch_fn: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, resuming from the checkpoint in ``folder``.

    If ``every`` gives a trigger interval, such as "5 minutes", the query runs until stopped; otherwise it ends after
    processing all available data. Spark replays an unfinished batch on restart, so ``batch_fn`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.option("checkpointLocation", f"{folder}/progress")
    return writer.trigger(**trigger).foreachBatch(batch_fn).start()
