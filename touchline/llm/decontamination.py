"""Detect and remove documents that contain exact or fuzzy matches of benchmark test items.

Texts are compared as case-insensitive sequences of alphanumeric words.
The benchmark is sent to the executors in size-bounded blocks, so the documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from touchline.frames.checkpoints import stored
from touchline.frames.columns import create_local_df
from touchline.frames.joins import union_all
from touchline.llm.edit_matching import PieceIndex
from touchline.llm.tables import broadcast_if_small, unique_column_name
from touchline.llm.texts import iter_chunks, prepare_for_udf, to_valid_utf8

_LEAK_SCHEMA = "doc_id bigint, text_hash bigint, item_id bigint, item_words bigint, edit_distance bigint"


@dataclass(frozen=True)
class LeakRules:
    """Settings for benchmark leak detection.

    A document leaks an item if it contains it with at most ``error_rate`` edits per word, rounded down.
    Items shorter than ``min_words`` words must match exactly. Common words and phrases can still cause false
    positives; use ``item_words`` from :func:`find_leaks` to identify them. A benchmark larger than
    ``block_bytes`` is split into blocks, each of which requires one scan of the documents.
    """

    error_rate: float = 0.2
    min_words: int = 8
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if not 0 <= self.error_rate < 1:
            raise ValueError("The error rate must be at least 0 and below 1")


def _find_leaks_in_block(
    texts_df: DataFrame, items: pa.Table, rules: LeakRules
) -> DataFrame:
    index = PieceIndex(
        items["text"].combine_chunks(), rules.error_rate, rules.min_words
    )
    item_ids = items["item_id"].combine_chunks()

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = [
                (rows.start + text_idx, item_idx, distance)
                for rows, chunk in iter_chunks(batch["text"])
                for text_idx, item_idx, distance in index.matches(chunk)
            ]
            row_idx, item_idx, distance = np.array(matches, np.int64).reshape(-1, 3).T
            leaks = {
                "item_id": item_ids.take(item_idx),
                "item_words": index.lengths[item_idx],
                "edit_distance": distance,
            }
            yield pa.record_batch(
                {name: batch[name].take(row_idx) for name in ("doc_id", "text_hash")}
                | leaks
            )

    return stored(texts_df.mapInArrow(match_batches, _LEAK_SCHEMA), "leaks")


def _row_key_columns() -> list[Column]:
    """Return a composite join key that distinguishes rows even when IDs are null or duplicated."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per row of ``docs`` and benchmark item (``item_id``, ``text``) found anywhere in its text.

    The output columns are ``doc_id``, ``text_hash``, ``item_id``, ``item_words`` and the minimum ``edit_distance``.
    Null or empty texts and items never match. Benchmark items are deduplicated, and null IDs are
    preserved. Other columns in either input are ignored.
    """
    items_df = benchmark.select(
        col("item_id").cast("bigint"), to_valid_utf8().alias("text")
    ).distinct()
    items_df = stored(items_df, "benchmark")
    num_blocks = math.ceil(
        (items_df.select(F.sum(octet_length("text") + 16)).first()[0] or 0)
        / rules.block_bytes
    )
    texts_df = prepare_for_udf(docs).select(
        *_row_key_columns(), to_valid_utf8().alias("text")
    )

    leak_dfs = [create_local_df(docs.sparkSession, [], _LEAK_SCHEMA)]
    for block_idx in range(num_blocks):
        block = items_df.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_idx
        ).toArrow()
        if block.num_rows:
            leak_dfs.append(_find_leaks_in_block(texts_df, block, rules))
    return union_all(leak_dfs)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add a ``contaminated`` flag, a ``leaked_items`` count and the minimum ``edit_distance`` (null if no match)."""
    temp_col_name = unique_column_name(docs, "leak")
    leaks_by_doc = (
        find_leaks(docs, benchmark, rules).distinct().groupBy("doc_id", "text_hash")
    )
    summary_df = leaks_by_doc.agg(
        count("*").alias("items"), F.min("edit_distance").alias("distance")
    )
    leak_struct = struct(
        struct("doc_id", "text_hash").alias("row"), "items", "distance"
    )
    leak = col(temp_col_name)
    joined_df = docs.join(
        broadcast_if_small(summary_df.select(leak_struct.alias(temp_col_name))),
        struct(*_row_key_columns()) == leak["row"],
        "left",
    )
    flags = {
        "contaminated": leak.isNotNull(),
        "leaked_items": coalesce(leak["items"], lit(0)),
        "edit_distance": leak["distance"],
    }
    return joined_df.withColumns(flags).drop(temp_col_name)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the rows with no :func:`find_leaks` match, unchanged. Each row is evaluated on its own text."""
    temp_col_name = unique_column_name(docs, "leak")
    leak_keys_df = find_leaks(docs, benchmark, rules).select(
        struct("doc_id", "text_hash").alias(temp_col_name)
    )
    return docs.join(
        broadcast_if_small(leak_keys_df),
        struct(*_row_key_columns()) == col(temp_col_name),
        "left_anti",
    )
