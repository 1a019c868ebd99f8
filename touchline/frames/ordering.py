"""Sorting, running totals, row numbering and top-N selection that stay parallel on large or skewed groups."""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

from touchline.frames.bundles import (
    TARGET_COLUMN,
    range_partitioner,
    shuffle_in_bundles,
)
from touchline.frames.checkpoints import checkpoint_rows
from touchline.frames.hot_groups import (
    SEGMENT_COLUMN,
    split_into_segments,
    find_hot_groups,
    partition_count,
)
from touchline.frames.joins import join_null_safe
from touchline.functions.text import quote_identifier

Order = Sequence[Column | str]

# Spark pads part file numbers to five digits, so file names are only guaranteed to sort correctly up to this limit.
_MAX_FILES = 100_000

# Sorting this many cells takes about 300 MB per task.
_CELLS_PER_FILE = 32_000_000

# Ranking this many narrow rows takes about 100 MB per task.
_ROWS_PER_SEGMENT = 1_000_000

_SAMPLED_KEYS_PER_FILE = 100
_MAX_SAMPLED_KEYS = 1_000_000


def nulls_last(*names: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the given columns."""
    return [asc_nulls_last(name) for name in names]


def file_count(rows: DataFrame) -> int:
    """Return the number of output files for a sorted write, one per range partition."""
    return min(partition_count(rows), _MAX_FILES)


def sort_for_write(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort the rows so that the output is globally sorted when read in file name order."""
    return rows.repartitionByRange(file_count(rows), *order).sortWithinPartitions(
        *order
    )


def sort_wide_for_write(
    rows: DataFrame, keys: Sequence[str], keys_df: DataFrame | None = None
) -> DataFrame:
    """Sort a wide DataFrame like :func:`sort_for_write`, ascending by ``keys`` with nulls last.

    Rows are shuffled in compressed bundles into range partitions small enough to sort in memory. Range boundaries
    come from a sample of the keys. Pass a cheaper source of those keys as ``keys_df`` to compute ``rows`` only once.
    """
    narrow_df = (rows if keys_df is None else keys_df).select(
        *map(quote_identifier, keys)
    )
    row_count = narrow_df.count()
    num_files = min(
        max(
            file_count(narrow_df),
            math.ceil(row_count * len(rows.columns) / _CELLS_PER_FILE),
        ),
        _MAX_FILES,
    )
    fraction = min(
        num_files * _SAMPLED_KEYS_PER_FILE, _MAX_SAMPLED_KEYS, row_count
    ) / max(1, row_count)
    sample = (
        narrow_df.sample(fraction, seed=0)
        .toArrow()
        .sort_by([(name, "ascending") for name in keys])
    )
    bounds = (
        sample.take(np.arange(1, num_files) * len(sample) // num_files)
        if len(sample)
        else sample
    )
    shuffled_df = shuffle_in_bundles(
        rows,
        range_partitioner(bounds),
        lambda df: df.repartitionById(num_files, TARGET_COLUMN),
    )
    return shuffled_df.sortWithinPartitions(*nulls_last(*map(quote_identifier, keys)))


def is_sorted(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Check, without a shuffle, whether the rows are globally sorted ascending by ``keys`` with nulls last."""
    order = [(name, "ascending") for name in keys]

    def is_ascending(table: pa.Table) -> bool:
        return np.array_equal(pc.sort_indices(table, order), np.arange(len(table)))

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bounds, in_order = [], True
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*bounds, batch]).combine_chunks()
            bounds, in_order = table.take(
                [0, len(table) - 1]
            ).to_batches(), in_order and is_ascending(table)
        return (
            chunk.append_column("_in_order", pa.repeat(in_order, len(chunk)))
            for chunk in bounds
        )

    keys_df = rows.select(
        *map(quote_identifier, keys), spark_partition_id().alias("_task")
    )
    summaries = keys_df.mapInArrow(
        summarize_partition, keys_df.withColumn("_in_order", lit(True)).schema
    ).toArrow()
    return all(summaries["_in_order"].to_pylist()) and is_ascending(
        summaries.sort_by("_task")
    )


def _window_totals(
    rows: DataFrame, keys: Sequence[str], order: Order, measures: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    frames = {
        "so_far": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return rows.withColumns(
        {
            f"{name}_{suffix}": F.sum(name).over(frame)
            for name in measures
            for suffix, frame in frames.items()
        }
    )


def _segment_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    measures: Sequence[str],
    row_count: int = 0,
) -> DataFrame:
    num_segments = max(partition_count(rows), math.ceil(row_count / _ROWS_PER_SEGMENT))
    segments_df = split_into_segments(rows, [*keys, *order], num_segments)
    segment_keys = [*keys, SEGMENT_COLUMN]
    subtotals_df = segments_df.groupBy(*segment_keys).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    offsets_df = _window_totals(
        subtotals_df, keys, [SEGMENT_COLUMN], measures
    ).selectExpr(
        *segment_keys,
        *[f"{name}_total" for name in measures],
        *[f"{name}_so_far - {name} AS _{name}_before" for name in measures],
    )
    partitioned_df = segments_df.repartitionById(num_segments, SEGMENT_COLUMN)
    partials_df = _window_totals(partitioned_df, segment_keys, order, measures).drop(
        *[f"{name}_total" for name in measures]
    )
    # Safe to broadcast: one row per segment boundary and one per hot group, at most a few per shuffle partition.
    return (
        join_null_safe(partials_df, broadcast(offsets_df), segment_keys)
        .withColumns(
            {
                f"{name}_so_far": expr(f"{name}_so_far + _{name}_before")
                for name in measures
            }
        )
        .drop(SEGMENT_COLUMN, *[f"_{name}_before" for name in measures])
    )


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: Order, measures: Sequence[str]
) -> DataFrame:
    """Add the inclusive running total ``<measure>_so_far`` and the group total ``<measure>_total``.

    Hot groups are summed in segments, each offset by the subtotals of the preceding segments. If ``keys``
    is empty, the whole DataFrame is one group. Measures must not be null.
    """
    rows = checkpoint_rows(rows)
    is_hot = find_hot_groups(rows, keys)
    if is_hot is None:
        return _window_totals(rows, keys, order, measures)
    hot_df = _segment_totals(rows.filter(is_hot), keys, order, measures)
    return (
        _window_totals(rows.filter(~is_hot), keys, order, measures).unionByName(hot_df)
        if keys
        else hot_df
    )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    data_type: str = "int",
) -> DataFrame:
    """Add a 1-based row number within each group as column ``name``. See :func:`with_running_totals`."""
    numbered_df = with_running_totals(
        rows.withColumn("_row", lit(1)), keys, order, ["_row"]
    )
    return numbered_df.withColumn(name, col("_row_so_far").cast(data_type)).drop(
        "_row", "_row_so_far", "_row_total"
    )


def with_global_row_number(
    rows: DataFrame, order: Order, place: str, total: str, row_count: int = 0
) -> DataFrame:
    """Add a 1-based global row number (column ``place``) and the row count (column ``total``) to a large DataFrame.

    Pass ``row_count`` to bound the number of rows ranked per task, regardless of the session's partition count.
    """
    numbered_df = _segment_totals(
        rows.withColumn("_row", lit(1)), [], order, ["_row"], row_count
    )
    return numbered_df.drop("_row").withColumnsRenamed(
        {"_row_so_far": place, "_row_total": total}
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, count: int, name: str
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based row number in column ``name``.

    Spark applies the limit within each task before the shuffle, so even large groups shuffle few rows.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, rank).filter(col(name) <= count)


def top_n(rows: DataFrame, order: Order, count: int, name: str) -> DataFrame:
    """Return the top ``count`` rows overall, with a 1-based row number in column ``name``."""
    return (
        rows.orderBy(*order)
        .limit(count)
        .withColumn(name, row_number().over(Window.orderBy(*order)))
    )
