"""Exact distinct counts for many columns in a single pass.

Each task pre-aggregates its Arrow batches into per-column value counts, and Spark merges only those.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from touchline.functions.text import quote_identifier
from touchline.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Spark type -> (lossless encoding, SQL template that converts to it).
COUNT_ENCODINGS = {
    "int": ("whole", "bigint({})"),
    "bigint": ("whole", "{}"),
    "date": ("whole", "bigint(unix_date({}))"),
    "double": ("fraction", "{}"),
    "string": ("text", "binary({})"),
}
_ARROW_TYPES_BY_KIND = {
    "whole": pa.int64(),
    "fraction": pa.float64(),
    "text": pa.binary(),
}
_VALUE_COUNTS_SCHEMA = (
    "place int, whole bigint, fraction double, text binary, count bigint"
)

_COUNTED_AT_ONCE_BYTES = 128 << 20


def _count_buffered_values(
    cells: Mapping[tuple[str, int], list[pa.Array]],
) -> Iterator[pa.RecordBatch]:
    for (kind, index), chunks in cells.items():
        values, counts = pc.value_counts(pa.chunked_array(chunks)).flatten()
        value_columns = {
            name: values if name == kind else pa.nulls(len(values), arrow_type)
            for name, arrow_type in _ARROW_TYPES_BY_KIND.items()
        }
        yield pa.record_batch(
            {
                "place": np.full(len(values), index, np.int32),
                **value_columns,
                "count": counts,
            }
        )


def _value_counts(
    batches: Iterable[pa.RecordBatch], indices_by_kind: Mapping[str, list[int]]
) -> Iterator[pa.RecordBatch]:
    buffered, buffered_bytes = {}, 0
    for batch in filter(len, batches):
        for kind, indices in indices_by_kind.items():
            cells = batch[kind].flatten()
            for offset, index in enumerate(indices):
                buffered.setdefault((kind, index), []).append(
                    cells.take(np.arange(offset, len(cells), len(indices)))
                )
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _COUNTED_AT_ONCE_BYTES:
            yield from _count_buffered_values(buffered)
            buffered, buffered_bytes = {}, 0
    yield from _count_buffered_values(buffered)


def distinct_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``non_null``, ``nulls`` and ``distinct_values`` per ``column_name``. Types must be in ``COUNT_ENCODINGS``."""
    types = dict(table.dtypes)
    indices_by_kind = {}
    exprs_by_kind = {}
    for index, name in enumerate(columns):
        kind, template = COUNT_ENCODINGS[types[name]]
        indices_by_kind.setdefault(kind, []).append(index)
        exprs_by_kind.setdefault(kind, []).append(
            template.format(quote_identifier(name))
        )
    # Spark converts one array column to Arrow much faster than the equivalent separate columns.
    arrays_df = table.selectExpr(
        *[
            f"array({', '.join(exprs)}) AS {kind}"
            for kind, exprs in exprs_by_kind.items()
        ]
    )
    value_counts_df = arrays_df.mapInArrow(
        lambda batches: _value_counts(batches, indices_by_kind), _VALUE_COUNTS_SCHEMA
    )
    is_null = " AND ".join(f"{kind} IS NULL" for kind in _ARROW_TYPES_BY_KIND)
    return (
        value_counts_df.groupBy("place", *_ARROW_TYPES_BY_KIND)
        .agg(F.sum("count").alias("count"))
        .groupBy("place")
        .agg(
            expr(f"sum(IF({is_null}, 0, count)) AS non_null"),
            expr(f"sum(IF({is_null}, count, 0)) AS nulls"),
            expr(f"count_if(NOT ({is_null})) AS distinct_values"),
        )
        .withColumn("column_name", lit(list(columns))[col("place")])
    )
