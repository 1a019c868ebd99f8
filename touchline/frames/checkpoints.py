"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.errors import TouchlineError
from touchline.session import get_file_system_and_path

CHECKPOINT_DIR = "spark.checkpoint.dir"


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise TouchlineError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="touchline-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_checkpoint_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def write_to_scratch(
    spark: SparkSession, prefix: str, write: Callable[[str], None]
) -> str:
    """Call ``write`` with a new scratch path and return that path. It is deleted on application exit."""
    scratch_dir = new_scratch_path(spark, prefix)
    write(scratch_dir)
    file_system, path = get_file_system_and_path(spark, scratch_dir)
    file_system.deleteOnExit(path)
    return scratch_dir


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow or aggregated DataFrame to avoid recomputing it."""
    _checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, prefix: str, folders_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in a scratch directory that is deleted on application exit.

    Unlike a checkpoint, this allows column pruning downstream and gives the planner the actual size.
    ``folders_by`` names a partition column, which must be the last column; filters on it prune partitions.
    """
    spark = rows.sparkSession
    scratch_dir = write_to_scratch(
        spark, prefix, lambda path: rows.write.parquet(path, partitionBy=folders_by)
    )
    return spark.read.schema(rows.schema).parquet(scratch_dir)
