"""Single-pass pairwise statistics over a DataFrame's numeric columns.

A hundred columns produce thousands of pairs, too many for SQL aggregates. Instead, each task aggregates
its Arrow batches with matrix operations, and only summaries whose size depends on the schema are shuffled.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.frames.checkpoints import stored
from touchline.functions.text import quote_identifier
from touchline.session import pickle_module_by_value, get_shuffle_partitions

pickle_module_by_value(__name__)

TOLERANCE = 1e-9

# Partial aggregate: row count, per-column mean, min and max, and the flattened co-moment matrix.
_MOMENTS = ("rows", "mean", "low", "high", "comoments")
_MOMENTS_SCHEMA = ", ".join(f"{name} array<double>" for name in _MOMENTS)
Moments = dict[str, np.ndarray]

# Number of cell comparisons a task performs per chunk.
_CELLS_PER_CHUNK = 1 << 20


def _as_doubles(df: DataFrame, columns: Sequence[str], *extra_exprs: str) -> DataFrame:
    # Spark converts one array column to Arrow much faster than the equivalent separate columns.
    return df.selectExpr(
        f"array({', '.join(f'double({quote_identifier(name)})' for name in columns)}) AS cells",
        *extra_exprs,
    )


def _batches_to_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in filter(len, batches):
        yield batch["cells"].flatten().to_numpy(zero_copy_only=False).reshape(
            len(batch), -1
        )


def _compute_moments(values: np.ndarray) -> Moments:
    mean = values.mean(axis=0)
    centred = values - mean
    stats = (
        np.array([float(len(values))]),
        mean,
        values.min(axis=0),
        values.max(axis=0),
        centred.T @ centred,
    )
    return {name: stat.ravel() for name, stat in zip(_MOMENTS, stats)}


def _merge_moments(left: Moments, right: Moments) -> Moments:
    """Merge moments with the Chan-Golub-LeVeque pairwise update, which avoids subtracting large sums."""
    row_count = left["rows"] + right["rows"]
    delta = right["mean"] - left["mean"]
    correction = np.outer(delta, delta).ravel() * (
        left["rows"] * right["rows"] / row_count
    )
    return {
        "rows": row_count,
        "mean": left["mean"] + delta * (right["rows"] / row_count),
        "low": np.minimum(left["low"], right["low"]),
        "high": np.maximum(left["high"], right["high"]),
        "comoments": left["comoments"] + right["comoments"] + correction,
    }


def _merge_and_serialize_moments(
    partials: Iterator[Moments],
) -> Iterator[pa.RecordBatch]:
    if first := next(partials, None):
        yield pa.record_batch(
            {
                name: [stat]
                for name, stat in reduce(_merge_moments, partials, first).items()
            }
        )


def _deserialize_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[Moments]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield {name: batch[name][index].values.to_numpy() for name in _MOMENTS}


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> pd.DataFrame:
    """Compute Pearson correlations between null-free columns. Constant columns yield NaN."""
    partials_df = _as_doubles(df, columns).mapInArrow(
        lambda batches: _merge_and_serialize_moments(
            map(_compute_moments, _batches_to_matrices(batches))
        ),
        _MOMENTS_SCHEMA,
    )
    return _correlations(partials_df, columns)


def correlations_and_rows(
    df: DataFrame, columns: Sequence[str], passthrough_columns: Sequence[str]
) -> tuple[pd.DataFrame, DataFrame]:
    """Return the :func:`correlation_matrix` and every row's ``passthrough_columns``, materialized in the same pass."""
    passthrough_expr = (
        f"struct({', '.join(map(quote_identifier, passthrough_columns))}) AS kept"
    )
    input_df = _as_doubles(df, columns, passthrough_expr)
    schema = StructType(
        [input_df.schema["kept"], *StructType.fromDDL(_MOMENTS_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def align_to_schema(batch: pa.RecordBatch) -> pa.RecordBatch:
        existing_columns = {
            name: batch[name].cast(arrow_schema.field(name).type)
            for name in batch.schema.names
        }
        return pa.record_batch(
            {field.name: pa.nulls(len(batch), field.type) for field in arrow_schema}
            | existing_columns
        )

    def emit_rows_and_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = []
        for batch in filter(len, batches):
            moments = [
                reduce(
                    _merge_moments,
                    [*moments, *map(_compute_moments, _batches_to_matrices([batch]))],
                )
            ]
            yield align_to_schema(batch.select(["kept"]))
        yield from map(align_to_schema, _merge_and_serialize_moments(iter(moments)))

    combined_df = stored(input_df.mapInArrow(emit_rows_and_moments, schema), "moments")
    partials_df = combined_df.where("kept IS NULL").drop("kept")
    return _correlations(partials_df, columns), combined_df.where(
        "kept IS NOT NULL"
    ).select("kept.*")


def _correlations(partials_df: DataFrame, columns: Sequence[str]) -> pd.DataFrame:
    num_reducers = math.isqrt(get_shuffle_partitions(partials_df.sparkSession))
    merged_df = partials_df.repartition(num_reducers).mapInArrow(
        lambda batches: _merge_and_serialize_moments(_deserialize_moments(batches)),
        _MOMENTS_SCHEMA,
    )
    partials = list(_deserialize_moments(merged_df.toArrow().to_batches()))
    if not partials:
        return pd.DataFrame(np.nan, index=list(columns), columns=list(columns))

    moments = reduce(_merge_moments, partials)
    comoments = moments["comoments"].reshape(len(columns), -1)
    # Detect constant columns by min and max, because rounding error can make their deviations nonzero.
    norms = np.where(
        moments["low"] < moments["high"], np.sqrt(np.diag(comoments)), np.nan
    )
    correlations = np.clip(comoments / np.outer(norms, norms), -1.0, 1.0)
    return pd.DataFrame(correlations, index=list(columns), columns=list(columns))


def _find_equal_column_pairs(
    batches: Iterable[pa.RecordBatch], num_columns: int
) -> Iterator[pa.RecordBatch]:
    """Yield the column pairs, including self-pairs, that match within ``TOLERANCE`` on every row of a partition."""
    left_indices, right_indices = np.triu_indices(num_columns, 1)
    min_values = np.full(num_columns, np.inf)
    max_values = np.full(num_columns, -np.inf)
    row_count = 0
    for values in _batches_to_matrices(batches):
        row_count += len(values)
        min_values = np.minimum(min_values, values.min(axis=0))
        max_values = np.maximum(max_values, values.max(axis=0))
        # The first rows eliminate nearly all candidate pairs, so later chunks cover many more rows.
        while len(values) and len(left_indices):
            chunk_size = max(1, _CELLS_PER_CHUNK // len(left_indices))
            chunk = values[:chunk_size]
            values = values[chunk_size:]
            is_equal = np.isclose(
                chunk[:, left_indices],
                chunk[:, right_indices],
                rtol=0,
                atol=TOLERANCE,
                equal_nan=True,
            ).all(axis=0)
            left_indices, right_indices = (
                left_indices[is_equal],
                right_indices[is_equal],
            )
    if row_count:
        # Self-pairs always match, so add them without comparing.
        left_indices, right_indices = (
            np.concatenate([indices, np.arange(num_columns)])
            for indices in (left_indices, right_indices)
        )
        stats = {
            "rows": np.full(len(left_indices), row_count),
            "low": min_values[left_indices],
            "high": max_values[left_indices],
        }
        yield pa.record_batch({"first": left_indices, "second": right_indices, **stats})


def find_duplicate_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the column pairs that match within ``TOLERANCE`` on every row, flagging those that are constant."""
    columns = sorted(columns)
    num_columns = len(columns)
    partials_df = _as_doubles(df, columns).mapInArrow(
        lambda batches: _find_equal_column_pairs(batches, num_columns),
        "first bigint, second bigint, rows bigint, low double, high double",
    )
    pairs_df = partials_df.groupBy("first", "second").agg(
        F.sum("rows").alias("rows"),
        (F.max("high") - F.min("low") <= TOLERANCE).alias("is_constant"),
    )
    # A self-pair matches on every row, which gives the total row count that a duplicate pair must reach.
    with_totals_df = pairs_df.withColumn(
        "all_rows", F.max("rows").over(Window.partitionBy("first"))
    )
    names = lit(columns)
    return with_totals_df.where("first < second AND rows = all_rows").select(
        names[col("first")].alias("column_a"),
        names[col("second")].alias("column_b"),
        "is_constant",
    )
