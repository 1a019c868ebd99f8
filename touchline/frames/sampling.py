"""Exact-size random sampling. Rows are selected by a hash of their ID, so results do not depend on storage order."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from touchline.frames.ordering import number_rows

# Split the hash range into 2^12 buckets to locate the sample cutoff.
_HASH_BUCKET_SHIFT = 64 - 12


def sampling_hash(seed: int, *ids: Column | str) -> Column:
    """Return a deterministic 64-bit hash of the seed and IDs."""
    return xxhash64(lit(seed), *ids)


def uniform(seed: int, *ids: Column | str) -> Column:
    """Map :func:`sampling_hash` to a uniform value in [0, 1)."""
    return shiftrightunsigned(sampling_hash(seed, *ids), 11) / float(1 << 53)


def sample_rows(
    df: DataFrame, id_column: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows uniformly without replacement, or return all rows if there are fewer."""
    return df.orderBy(sampling_hash(seed, id_column), id_column).limit(sample_size)


def undersample(
    df: DataFrame, label: str, classes: tuple, seed: int, id_column: str = "match_id"
) -> DataFrame:
    """Undersample each of the given classes to exactly the size of the smallest one present.

    Each class keeps the rows with the lowest hashes. A histogram identifies the hash buckets that are fully
    included, so those rows are filtered without a shuffle and only the cutoff bucket needs ranking.
    """
    row_hash = sampling_hash(seed, id_column)
    bucketed_df = df.filter(col(label).isin(*classes)).withColumn(
        "_slice", shiftright(row_hash, _HASH_BUCKET_SHIFT)
    )
    histograms = defaultdict(dict)
    for class_value, bucket, row_count in (
        bucketed_df.groupBy(label, "_slice").count().collect()
    ):
        histograms[class_value][bucket] = row_count
    target_size = min(
        (sum(bucket_counts.values()) for bucket_counts in histograms.values()),
        default=0,
    )

    cutoff_bucket = cutoff_rank = lit(None)
    for class_value, bucket_counts in histograms.items():
        remaining = target_size
        for bucket in sorted(bucket_counts):
            if remaining <= bucket_counts[bucket]:
                break
            remaining -= bucket_counts[bucket]
        cutoff_bucket = when(col(label) == class_value, bucket).otherwise(cutoff_bucket)
        cutoff_rank = when(col(label) == class_value, remaining).otherwise(cutoff_rank)

    ranked_df = number_rows(
        bucketed_df.filter(col("_slice") == cutoff_bucket),
        [label],
        [row_hash, id_column],
        "_place",
    )
    cutoff_sample_df = ranked_df.filter(col("_place") <= cutoff_rank).drop("_place")
    return (
        bucketed_df.filter(col("_slice") < cutoff_bucket)
        .unionByName(cutoff_sample_df)
        .drop("_slice")
    )
