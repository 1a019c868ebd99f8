"""Shuffle wide rows as compressed Arrow batches (bundles), which use far less disk than individual rows."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.frames.hot_groups import partition_count
from touchline.functions.text import quote_identifier
from touchline.session import pickle_module_by_value

pickle_module_by_value(__name__)

TARGET_COLUMN = "target"

_BUNDLE_SCHEMA = f"{TARGET_COLUMN} int, split bigint, size bigint, content binary"

# Maps a record batch to an integer shuffle target for each row.
Partitioner = Callable[[pa.RecordBatch], np.ndarray]

# Bytes a task buffers before packing rows into bundles, and before emitting unpacked rows.
_PACK_BATCH_BYTES = 64 << 20
_UNPACK_BATCH_BYTES = 8 << 20

_CODEC = "zstd"

# A task holds its entire bucket in memory; this many cells take about 70 MB.
_CELLS_PER_BUCKET = 8_000_000


class BucketStep(NamedTuple):
    """A per-bucket transformation. Rows with the same value in the integer column ``key`` share a bucket."""

    key: str
    work: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]
    result: StructType


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= size:
            combined = pa.Table.from_batches(buffered).combine_chunks()
            buffered = []
            buffered_bytes = 0
            yield from combined.to_batches()
    if buffered:
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def range_partitioner(boundaries: pa.Table) -> Partitioner:
    """Return a partitioner that counts the boundaries preceding each row, sorted ascending with nulls last."""

    def get_partition_ids(batch: pa.RecordBatch) -> np.ndarray:
        keys = pa.Table.from_batches([batch.select(boundaries.column_names)])
        combined = pa.concat_tables([keys, boundaries.cast(keys.schema)])
        order = pc.sort_indices(
            combined, [(name, "ascending") for name in boundaries.column_names]
        ).to_numpy()
        partition_ids = np.empty(len(order), np.int32)
        partition_ids[order] = np.cumsum(order >= len(batch))
        return partition_ids[: len(batch)]

    return get_partition_ids


def _split_long_column_indices(columns: pa.Schema) -> tuple[list[int], list[int]]:
    is_long = np.array([pa.types.is_int64(data_type) for data_type in columns.types])
    return np.flatnonzero(is_long).tolist(), np.flatnonzero(~is_long).tolist()


def _pack_bundles(
    batches: Iterable[pa.RecordBatch], route: Partitioner, columns: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(filter(len, batches), _PACK_BATCH_BYTES):
        row_targets = route(batch)
        order = np.argsort(row_targets, kind="stable")
        long_columns, other_columns = map(
            batch.take(order).cast(columns).select, _split_long_column_indices(columns)
        )
        targets, starts, counts = np.unique(
            row_targets[order], return_index=True, return_counts=True
        )
        bundles = []
        for start, count in zip(starts, counts):
            # Most int64 values are small, so grouping their bytes by significance compresses far better.
            byte_planes = (
                np.frombuffer(long_columns.slice(start, count).serialize(), np.uint8)
                .reshape(-1, 8)
                .T.ravel()
            )
            uncompressed = b"".join(
                [byte_planes, other_columns.slice(start, count).serialize()]
            )
            bundles.append(
                (
                    len(byte_planes),
                    len(uncompressed),
                    pa.compress(uncompressed, _CODEC, asbytes=True),
                )
            )
        split_offsets, sizes, payloads = zip(*bundles)
        yield pa.record_batch(
            {
                TARGET_COLUMN: targets.astype(np.int32),
                "split": split_offsets,
                "size": sizes,
                "content": payloads,
            }
        )


def _unpack_bundles(
    batches: Iterable[pa.RecordBatch], columns: pa.Schema, flush_bytes: float
) -> Iterator[pa.RecordBatch]:
    index_groups = _split_long_column_indices(columns)
    schemas = [
        pa.schema([columns.field(index) for index in indices])
        for indices in index_groups
    ]

    def reassemble_batches(batch_pairs: list[tuple]) -> list[pa.RecordBatch]:
        arrays = [
            array
            for parts in zip(*batch_pairs)
            for array in pa.Table.from_batches(parts).combine_chunks().columns
        ]
        return pa.table(
            [arrays[index] for index in np.argsort(index_groups[0] + index_groups[1])],
            schema=columns,
        ).to_batches()

    buffered, buffered_bytes = [], 0
    for batch in batches:
        for split_offset, size, payload in zip(
            batch["split"].to_pylist(), batch["size"].to_pylist(), batch["content"]
        ):
            uncompressed = pa.decompress(payload.as_buffer(), size, _CODEC)
            long_buffer = pa.py_buffer(
                np.frombuffer(uncompressed, np.uint8, split_offset)
                .reshape(8, -1)
                .T.copy()
            )
            buffered.append(
                tuple(
                    map(
                        pa.ipc.read_record_batch,
                        (long_buffer, uncompressed[split_offset:]),
                        schemas,
                    )
                )
            )
            buffered_bytes += size
            if buffered_bytes >= flush_bytes:
                unpacked = reassemble_batches(buffered)
                buffered = []
                buffered_bytes = 0
                yield from unpacked
    if buffered:
        unpacked = reassemble_batches(buffered)
        buffered = []
        yield from unpacked


def shuffle_in_bundles(
    rows: DataFrame, route: Partitioner, shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pack rows into bundles, repartition them on ``TARGET_COLUMN`` using ``shuffle``, and unpack them."""
    names = rows.columns
    renamed_df = rows.toDF(*[f"c{index}" for index in range(len(names))])
    schema = renamed_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_bundles(
            batches, lambda batch: route(batch.rename_columns(names)), arrow_schema
        )

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _unpack_bundles(batches, arrow_schema, _UNPACK_BATCH_BYTES)

    return (
        shuffle(renamed_df.mapInArrow(pack, _BUNDLE_SCHEMA))
        .mapInArrow(unpack, schema)
        .toDF(*names)
    )


def bucket_count(rows: DataFrame, cells: int) -> int:
    """Return a bucket count at which each bucket fits in task memory, given the total number of cells."""
    return max(partition_count(rows), math.ceil(cells / _CELLS_PER_BUCKET))


def apply_bucket_steps(
    rows: DataFrame, num_buckets: int, steps: Sequence[BucketStep]
) -> DataFrame:
    """Apply the steps in order, with one shuffle before each. Rows stay bundled between steps."""

    def make_packer(step: BucketStep, schema: StructType) -> Callable:
        key = step.key
        arrow_schema = to_arrow_schema(schema.toNullable())
        return partial(
            _pack_bundles,
            route=lambda batch: batch[key].to_numpy() % num_buckets,
            columns=arrow_schema,
        )

    def make_processor(
        step: BucketStep, schema: StructType, postprocess: Callable
    ) -> Callable:
        transform = step.work
        arrow_schema = to_arrow_schema(schema.toNullable())

        def process_bucket(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if unpacked := list(_unpack_bundles(batches, arrow_schema, math.inf)):
                (bucket,) = unpacked
                yield from postprocess(transform(bucket))

        return process_bucket

    input_schemas = [rows.schema, *[step.result for step in steps[:-1]]]
    first_packer, *packers = map(make_packer, steps, input_schemas)
    bundles_df = rows.mapInArrow(first_packer, _BUNDLE_SCHEMA).repartitionById(
        num_buckets, TARGET_COLUMN
    )
    for step, schema, packer in zip(steps, input_schemas, packers):
        bundles_df = bundles_df.mapInArrow(
            make_processor(step, schema, packer), _BUNDLE_SCHEMA
        ).repartitionById(num_buckets, TARGET_COLUMN)
    return bundles_df.mapInArrow(
        make_processor(steps[-1], input_schemas[-1], iter),
        steps[-1].result.toNullable(),
    )


def full_outer_join_bundled(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two versions of a stored table, nesting non-key columns in ``old`` and ``new`` structs.

    Rows are partitioned by the first join key, so all rows sharing its value go to the same task.
    """
    value_struct = struct(
        *[quote_identifier(name) for name in new.columns if name not in keys]
    ).alias("_values")
    tagged_dfs = [
        df.select(*keys, value_struct, lit(is_old).alias("_is_old"))
        for df, is_old in ((old, True), (new, False))
    ]
    combined_df = (
        tagged_dfs[0].union(tagged_dfs[1]).withColumn("_bucket", F.hash(keys[0]))
    )

    def join_bucket(bucket: pa.RecordBatch) -> list[pa.RecordBatch]:
        indexed_keys = pa.table(bucket.select(keys)).append_column(
            "_at", pa.array(np.arange(len(bucket)))
        )
        old_keys = indexed_keys.filter(bucket["_is_old"])
        new_keys = indexed_keys.filter(pc.invert(bucket["_is_old"]))
        joined = old_keys.join(
            new_keys,
            list(keys),
            join_type="full outer",
            right_suffix="_new",
            use_threads=False,
        )
        versions = {
            "old": bucket["_values"].take(joined["_at"]),
            "new": bucket["_values"].take(joined["_at_new"]),
        }
        return pa.table({**{key: joined[key] for key in keys}, **versions}).to_batches()

    output_schema = combined_df.selectExpr(
        *keys, "_values AS old", "_values AS new"
    ).schema
    return apply_bucket_steps(
        combined_df,
        bucket_count(combined_df, combined_df.count() * len(new.columns)),
        [BucketStep("_bucket", join_bucket, output_schema)],
    )
