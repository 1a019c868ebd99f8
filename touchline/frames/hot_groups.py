"""Detect and split hot (skewed) groups that are too large for the single task a window partition runs in."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from touchline.frames.checkpoints import stored
from touchline.session import (
    hot_group_rows,
    estimate_input_bytes,
    get_shuffle_partitions,
)

SEGMENT_COLUMN = "_segment"

# Expected sample size for a group exactly at the hot threshold, which estimates its size to about 10%.
_SAMPLED_ROWS_PER_HOT_GROUP = 100

# Larger groups are hot regardless of partition size, since a task may hold an entire group in memory.
_MAX_UNSPLIT_GROUP_ROWS = 250_000

# Spark creates at most one scan task per this many bytes.
_MIN_SPLIT_BYTES = 4 << 20

# Partitions smaller than this on disk are not worth the task overhead.
_MIN_PARTITION_BYTES = 512 << 10


def group_hash(keys: Sequence[str]) -> str:
    """Return SQL that hashes the grouping keys, which are themselves SQL expressions.

    The hash is used to partition and sort rows, never to identify a group, so collisions are harmless.
    Using it as a window's first partition key avoids most string comparisons in the sort.
    """
    return f"xxhash64({', '.join(('0', *keys))})"


def in_groups(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return a predicate matching rows whose group hash is in ``hashes``."""
    return expr(f"{group_hash(keys)} IN ({', '.join(f'{value}L' for value in hashes)})")


def partition_count(df: DataFrame) -> int:
    """Return the session's shuffle partition count, reduced if the partitions would be too small."""
    spark = df.sparkSession
    max_useful_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_input_bytes(df) // _MIN_PARTITION_BYTES,
    )
    return min(get_shuffle_partitions(spark), max_useful_partitions)


def find_hot_group_hashes(
    df: DataFrame,
    groupings: Sequence[tuple[str, Sequence[str]]],
    max_rows: int | None = None,
) -> dict[str, list[int]]:
    """Return hot group hashes by grouping name, using a single scan of the grouping keys.

    A group is hot if it exceeds both the session's hot threshold and half an average partition (capped at
    250,000 rows). If given, ``max_rows`` replaces both limits. At most two groups per grouping and shuffle
    partition are returned, which bounds the size of any data broadcast for hot groups.

    Sizes are estimated from a sample. A bad estimate affects performance but not correctness, because a
    group is always included or excluded as a whole.
    """
    spark = df.sparkSession
    hot_threshold = max_rows or hot_group_rows(spark)
    max_groups = 2 * get_shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / hot_threshold)
    grouping_exprs = [
        f"struct('{name}' AS name, {group_hash(keys)} AS hash)"
        for name, keys in [("", ()), *groupings]
    ]
    sample_df = df.sample(fraction, seed=0).selectExpr(
        f"inline(array({', '.join(grouping_exprs)}))"
    )
    candidates_df = (
        sample_df.groupBy("name", "hash")
        .count()
        .filter(col("count") > hot_threshold * fraction)
        .orderBy(desc("count"))
    )
    top_groups = candidates_df.limit(1 + len(groupings) * max_groups).collect()

    hot_hashes = defaultdict(list)
    for name, hash_value, count in top_groups:
        # The unnamed grouping puts all rows in one group, so the first count is the total sample size.
        if name and (
            max_rows
            or count * max_groups > top_groups[0]["count"]
            or count > _MAX_UNSPLIT_GROUP_ROWS * fraction
        ):
            hot_hashes[name].append(hash_value)
    return dict(hot_hashes)


def find_hot_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> Column | None:
    """Return a predicate matching rows in hot groups, or None if there are no hot groups."""
    hot_hashes = find_hot_group_hashes(df, [("group", keys)], max_rows)
    return in_groups(keys, hot_hashes["group"]) if hot_hashes else None


def split_into_segments(
    df: DataFrame, order: Sequence[Column | str], num_segments: int
) -> DataFrame:
    """Range-partition rows by ``order`` into similarly sized segments, numbered from 0 in ``SEGMENT_COLUMN``.

    Range boundaries are sampled, so the result is materialized before anything depends on it. Use
    ``repartitionById`` to give each segment its own task; hashing would put several in one task and none in others.
    """
    partitioned_df = df.repartitionByRange(num_segments, *order)
    return stored(
        partitioned_df.withColumn(SEGMENT_COLUMN, spark_partition_id()), "segments"
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small to give each a task. Larger inputs are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if 2 * estimate_input_bytes(df) < num_cores * _MIN_SPLIT_BYTES
        else df
    )
