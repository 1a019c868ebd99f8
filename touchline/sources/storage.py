"""File system helpers for any Hadoop-compatible storage."""

import re

from pyspark.sql import SparkSession

from touchline.errors import TouchlineError
from touchline.session import get_file_system_and_path

# An output folder contains _temporary while Spark is writing, and _SUCCESS once all tasks are committed.
IN_PROGRESS_MARKER = "_temporary"
SUCCESS_MARKER = "_SUCCESS"

# Matches data files, plus the markers and staging folders of any committer.
_SPARK_OUTPUT_GLOB = "{part-*,_*}"


def _glob(spark: SparkSession, folder: str, pattern: str):
    escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    file_system, path = get_file_system_and_path(spark, f"{escaped_folder}/{pattern}")
    return file_system.globStatus(path) or ()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its scheme."""
    file_system, path = get_file_system_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = get_file_system_and_path(spark, location)
    return file_system.exists(path)


def get_completion_time(spark: SparkSession, location: str) -> int | None:
    """Return the modification time (epoch ms) of a file or a folder's success marker, or None if missing."""
    for candidate in (location, f"{location}/{SUCCESS_MARKER}"):
        file_system, path = get_file_system_and_path(spark, candidate)
        if file_system.isFile(path):
            return file_system.getFileStatus(path).getModificationTime()
    return None


def is_complete(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file or a folder with a success marker."""
    return get_completion_time(spark, location) is not None


def child_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names of the folder's entries that match a glob pattern."""
    return [status.getPath().getName() for status in _glob(spark, folder, pattern)]


def complete_children(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> dict[str, int]:
    """Map the name of each committed subfolder to its commit time in epoch milliseconds."""
    markers = _glob(spark, folder, f"{pattern}/{SUCCESS_MARKER}")
    return {
        marker.getPath().getParent().getName(): marker.getModificationTime()
        for marker in markers
    }


def require_no_source_overlap(spark: SparkSession, source: str, *targets: str) -> None:
    """Raise if a target equals or contains the source, since overwriting it would destroy the job's input."""
    qualified_source = qualify_path(spark, source) + "/"
    for target in targets:
        if qualified_source.startswith(qualify_path(spark, target).rstrip("/") + "/"):
            raise TouchlineError(
                f"Writing to {target} would replace the input {source}"
            )


def require_replaceable(spark: SparkSession, location: str) -> None:
    """Raise if the location contains anything other than Spark output, so a mistyped path cannot destroy other files."""
    total_count, spark_output_count = (
        len(_glob(spark, location, pattern)) for pattern in ("*", _SPARK_OUTPUT_GLOB)
    )
    file_system, path = get_file_system_and_path(spark, location)
    if total_count > spark_output_count or file_system.isFile(path):
        raise TouchlineError(
            f"{location} holds something other than an earlier table, so it is not replaced"
        )
