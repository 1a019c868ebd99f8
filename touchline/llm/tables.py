"""Join, sampling and helper-column utilities with predictable cost."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from touchline.frames.checkpoints import stored
from touchline.frames.joins import NO_BROADCAST_HINT
from touchline.frames.sampling import uniform

# With a few numeric columns, a table of this many rows takes tens of megabytes in a join.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a materialized DataFrame and hint a broadcast join if it has at most ``max_rows``, else a shuffle join."""
    return broadcast(df) if df.count() <= max_rows else df.hint(NO_BROADCAST_HINT)


def store_compacted(narrow_df: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow DataFrame as one file per core. One per shuffle partition would be mostly overhead."""
    return stored(
        narrow_df.repartition(narrow_df.sparkSession.sparkContext.defaultParallelism),
        label,
    )


def materialize_for_join(agg_df: DataFrame, label: str) -> DataFrame:
    """Materialize an aggregate that will be joined on its grouping keys, then apply :func:`broadcast_if_small`.

    A direct join would reuse its partitioning, preventing adaptive query execution from splitting a skewed key.
    """
    return broadcast_if_small(store_compacted(agg_df, label))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a helper column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def sample_training_rows(
    df: DataFrame, keys: Sequence[str], max_rows: int, seed: int = 0
) -> pa.Table:
    """Collect up to ``max_rows`` rows of a materialized DataFrame, sampled and ordered by a hash of their keys.

    A pre-filter drops nearly all other rows, so the size of the sort does not depend on the size of the table.
    """
    sample_key = uniform(seed, *keys)
    candidates_df = df.filter(sample_key * df.count() < 1.2 * max_rows + 100)
    return candidates_df.orderBy(sample_key, *keys).limit(max_rows).toArrow()
