"""Join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from touchline.session import estimate_input_bytes

# Join hint for a side with one row per match. Spark badly underestimates its size from the compressed files.
NO_BROADCAST_HINT = "merge"

# Below this size on disk, shuffling a table is faster than prefiltering it.
SCREENED_FROM_BYTES = 8 << 20

# The Bloom filter has at most 2^19 64-bit words, regardless of the number of keys.
_PREFILTER_WORD_BITS = 19


def join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal. The output key columns come from ``rows``.

    No join strategy is forced. Spark broadcasts ``other`` if it is small enough; otherwise each side
    gets its own shuffle, which lets adaptive query execution split skewed partitions.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(other.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _screened(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a Bloom filter on the keys of ``other``."""
    hash_expr = f"xxhash64({', '.join(keys)})"
    word_index = f"shiftrightunsigned({hash_expr}, {64 - _PREFILTER_WORD_BITS})"
    bitmask = f"(shiftleft(1L, int({hash_expr} & 63)) | shiftleft(1L, int(shiftright({hash_expr}, 6) & 63)))"
    # Equal keys hash to the same value only if their types also match.
    cast_keys_df = other.select(
        *[col(key).try_cast(rows.schema[key].dataType).alias(key) for key in keys]
    )
    bloom_filter_df = cast_keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    joined_df = rows.join(
        broadcast(bloom_filter_df), expr(f"{word_index} = _word"), "left"
    )
    might_match = expr(f"(coalesce(_bits, 0L) & {bitmask}) = {bitmask}")
    return joined_df.filter(might_match).drop("_word", "_bits"), joined_df.filter(
        ~might_match
    ).drop("_word", "_bits")


def prefilter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows with no match in ``other``, without shuffling ``rows``. Small inputs are left unfiltered."""
    return (
        rows
        if estimate_input_bytes(rows) < SCREENED_FROM_BYTES
        else _screened(rows, other, keys)[0]
    )


def semi_join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe semi join that shuffles few unmatched rows, even if ``other`` is too large to broadcast."""
    return join_null_safe(
        prefilter_by_keys(rows, other, keys), other, keys, "left_semi"
    )


def anti_join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that :func:`semi_join_null_safe` excludes, shuffling very few of them."""
    if estimate_input_bytes(rows) < SCREENED_FROM_BYTES:
        return join_null_safe(rows, other, keys, "left_anti")
    candidates_df, unmatched_df = _screened(rows, other, keys)
    return unmatched_df.unionByName(
        join_null_safe(candidates_df, other, keys, "left_anti")
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
