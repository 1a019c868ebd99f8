"""Count the words or byte n-grams of a corpus, and sum their lookup values per text.

The key table grows with the corpus and cannot be broadcast, while joining every occurrence would shuffle
many times the corpus size. Instead, a bounded number of the most frequent keys are sent to the tasks, and
only occurrences of the remaining keys are joined. The sums are exact regardless of the bound.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from touchline.frames.checkpoints import stored
from touchline.llm.ragged import GOLDEN_GAMMA, sum_segments
from touchline.llm.texts import (
    iter_chunks,
    prepare_for_udf,
    apply_text_udf,
    to_valid_utf8,
)

# Maps a chunk of texts to a flat array of their keys and each text's offsets into it.
KeyExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

MAX_FREQUENT_KEYS = 500_000

# Longer words are excluded from the frequent keys, which also bounds their total size in bytes.
_MAX_FREQUENT_KEY_BYTES = 40

_CHUNK_BYTES = 2 << 20
_SLOT_BITS = 20

# A task merges its buffered counts above this limit, and flushes them if the buffer is still over half full.
_MAX_BUFFERED_COUNTS = 1 << 20


def _value_counts(keys: pa.Array) -> tuple[pa.Array, pa.Array]:
    # For integers, sorting is three times as fast as hashing.
    if pa.types.is_integer(keys.type):
        return tuple(map(pa.array, np.unique(keys.to_numpy(), return_counts=True)))
    return tuple(pc.value_counts(keys).flatten())


def _merge_counts(
    partial_counts: list[tuple[pa.Array, pa.Array]],
) -> tuple[pa.Array, pa.Array]:
    keys, counts = map(pa.concat_arrays, zip(*partial_counts))
    encoded = pc.dictionary_encode(keys)
    return encoded.dictionary, pa.array(
        np.bincount(encoded.indices.to_numpy(), counts.to_numpy()).astype(np.int64)
    )


def count_keys(docs: DataFrame, extract_keys: KeyExtractor, key_type: str) -> DataFrame:
    """Return a materialized table of each distinct ``key`` in the texts and its occurrence count (``uses``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for texts in (
            texts
            for batch in batches
            for _, texts in iter_chunks(batch["text"], _CHUNK_BYTES)
        ):
            buffer.append(_value_counts(extract_keys(texts)[0]))
            if sum(len(keys) for keys, _ in buffer) > _MAX_BUFFERED_COUNTS:
                buffer = [_merge_counts(buffer)]
                if 2 * len(buffer[0][0]) > _MAX_BUFFERED_COUNTS:
                    yield pa.record_batch(list(buffer.pop()), names=["key", "uses"])
        if buffer:
            yield pa.record_batch(list(_merge_counts(buffer)), names=["key", "uses"])

    partial_counts = (
        prepare_for_udf(docs)
        .select(to_valid_utf8().alias("text"))
        .mapInArrow(count_partition, f"key {key_type}, uses bigint")
    )
    return stored(
        partial_counts.groupBy("key").agg(F.sum("uses").alias("uses")), "counts"
    )


def collect_frequent_keys(table: DataFrame, max_keys: int) -> pa.Table:
    """Collect ``key`` and ``value`` for at most ``max_keys`` rows, using a power-of-two cutoff on ``uses``.

    Rows are sorted by descending frequency. Keys that occur once are excluded, as they are cheaper to join
    than to send to every task.
    """
    eligible = table.where("uses > 1").where(
        octet_length(col("key").cast("string")) <= _MAX_FREQUENT_KEY_BYTES
    )
    bucketed = eligible.withColumn("grade", floor(log2("uses")))
    histogram = sorted(bucketed.groupBy("grade").count().collect(), reverse=True)
    top_buckets = [
        row.grade
        for row, num_keys in zip(
            histogram, np.cumsum([row["count"] for row in histogram])
        )
        if num_keys <= max_keys
    ]
    frequent = (
        bucketed.where(col("grade").isin(top_buckets))
        .select("key", "value", "uses")
        .toArrow()
    )
    return frequent.sort_by([("uses", "descending")]).drop_columns("uses")


@dataclass(frozen=True)
class Lookup:
    """A key extractor, an in-memory table of values for frequent keys, and a function to look up the rest.

    ``values_of`` takes a table of distinct keys. It returns a materialized table of ``key`` and ``value``
    that contains at least every requested key that has a value.
    """

    keys_of: KeyExtractor
    frequent: pa.Table
    values_of: Callable[[DataFrame], DataFrame]


def _build_word_indexer(known: pa.Array) -> Callable[[pa.Array], np.ndarray]:
    """Build a function that maps words to their indices in ``known``, or -1 if absent."""
    index = pd.Index(known.to_numpy(zero_copy_only=False))

    def get_indices(words: pa.Array) -> np.ndarray:
        encoded = pc.dictionary_encode(words)
        return index.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        ).take(encoded.indices.to_numpy())

    return get_indices


def _build_number_indexer(known: pa.Array) -> Callable[[pa.Array], np.ndarray]:
    """Build a function that maps integers to their indices in ``known``, or -1 if absent.

    Nearly all lookups hit a direct-mapped cache that holds the most frequent key of each hash slot.
    """
    index = pd.Index(known.to_numpy())
    known_keys = np.append(known.to_numpy(), -1)

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_GAMMA >> (64 - _SLOT_BITS)).view(np.int64)

    cache = np.full(1 << _SLOT_BITS, -1)
    occupied_slots, first_indices = np.unique(
        hash_to_slots(known_keys[:-1]), return_index=True
    )
    cache[occupied_slots] = first_indices

    def get_indices(keys: pa.Array) -> np.ndarray:
        query_keys = keys.to_numpy()
        indices = cache.take(hash_to_slots(query_keys))
        misses = np.flatnonzero(known_keys.take(indices) != query_keys)
        indices[misses] = index.get_indexer(query_keys[misses])
        return indices

    return get_indices


class _FrequentKeyAggregator:
    """Sums the values of each text's frequent keys map-side, and returns its remaining keys for a later join."""

    def __init__(self, lookup: Lookup):
        self._keys_of = lookup.keys_of
        self._keys = lookup.frequent["key"].combine_chunks()
        self._places = None
        self._values = np.append(lookup.frequent["value"].to_numpy(), 0.0)
        self.type = pa.struct(
            {
                "keys": pa.int64(),
                "total": pa.float64(),
                "rare": pa.list_(self._keys.type),
            }
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._places is None:
            self._places = (
                _build_number_indexer
                if pa.types.is_integer(self._keys.type)
                else _build_word_indexer
            )(self._keys)
        keys, offsets = self._keys_of(texts)
        indices = self._places(keys)
        missing = np.flatnonzero(indices < 0)
        rare_keys = pa.ListArray.from_arrays(
            np.searchsorted(missing, offsets), keys.take(missing)
        )
        totals = sum_segments(self._values.take(indices), offsets)
        return pa.StructArray.from_arrays(
            [np.diff(offsets), totals, rare_keys], self.type.names
        )


def sum_lookup_values(docs: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Return ``doc_id`` and one struct per named lookup for every row, in a single pass over the text.

    Each struct holds the text's key count (``keys``), how many have a value (``found``), and their sum (``total``).
    """
    aggregators = {
        name: _FrequentKeyAggregator(lookup) for name, lookup in lookups.items()
    }

    def sum_frequent_values(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [aggregator(texts) for aggregator in aggregators.values()],
            list(aggregators),
        )

    result_type = pa.struct(
        {name: aggregator.type for name, aggregator in aggregators.items()}
    )
    partial_sums = prepare_for_udf(docs).select(
        "doc_id",
        apply_text_udf(
            sum_frequent_values, result_type, chunk_bytes=_CHUNK_BYTES
        ).alias("sums"),
    )
    # Ids may be null or duplicated, so join on a surrogate key. Materialize it first to keep it stable.
    result = partial_sums = stored(
        partial_sums.select(
            "doc_id", "sums.*", monotonically_increasing_id().alias("serial")
        ),
        "sums",
    )

    for name, lookup in lookups.items():
        rare_keys = partial_sums.select("serial", explode(f"{name}.rare").alias("key"))
        rare_values = rare_keys.join(
            lookup.values_of(rare_keys.select("key").distinct()), "key"
        )
        rare_sums = rare_values.groupBy("serial").agg(
            count("*").alias("rare_found"), F.sum("value").alias("rare_total")
        )
        merged_sums = f"""named_struct('keys', {name}.keys, 'total', {name}.total + coalesce(rare_total, 0D),
            'found', {name}.keys - size({name}.rare) + coalesce(rare_found, 0))"""
        result = (
            result.join(rare_sums, "serial", "left")
            .withColumn(name, expr(merged_sums))
            .drop("rare_found", "rare_total")
        )
    return result.drop("serial")
