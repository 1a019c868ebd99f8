"""Mix sources to target weights by Poisson resampling.

A source's sampling rate is the mean number of copies per document needed to reach its share of the output.
Each document's copy count is drawn from a Poisson distribution with that mean, by evaluating the inverse CDF
at a hash of the document. Sampling is therefore deterministic across tasks and retries, without coordination.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    struct,
)

from touchline.frames.checkpoints import stored
from touchline.frames.columns import create_local_df
from touchline.frames.hot_groups import partition_count
from touchline.frames.joins import NO_BROADCAST_HINT, join_null_safe
from touchline.frames.sampling import uniform
from touchline.llm.array_sql import let, prefix_scan
from touchline.llm.tables import unique_column_name

# Broadcast the per-source CDFs if they have at most this many entries in total (32 MB).
_MAX_BROADCAST_STEPS = 4_000_000

# If a document's rate exceeds this, its copies are generated across many tasks in chunks of this size.
_COPIES_PER_CHUNK = 32


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Return the ``size`` of each ``source``, including null: its character count plus one end-of-text marker per row."""
    size = F.sum(coalesce(length("text"), lit(0)) + 1)
    return stored(docs.groupBy("source").agg(size.alias("size")), "source-sizes")


def compute_sampling_rates(
    sizes: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the sampling ``rate`` that gives each source its weighted share of ``epochs`` times the total size.

    ``sizes`` is the output of :func:`compute_source_sizes`. Weights are normalized over the sources present,
    and a source without a weight gets rate 0. By default a source's weight is its size to the power of
    ``1 / temperature``, which upsamples small sources.
    """
    if not (
        temperature > 0
        and all(
            0 <= value < float("inf") for value in [epochs, *(weights or {}).values()]
        )
    ):
        raise ValueError(
            "Weights and epochs must be finite and not negative, and the temperature positive"
        )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        source_weights = create_local_df(
            sizes.sparkSession, rows, "source string, weight double"
        )
        weighted = join_null_safe(sizes, source_weights, ["source"], "left").fillna(
            0.0, "weight"
        )
    total_size, total_weight = weighted.select(F.sum("size"), F.sum("weight")).first()
    size_per_weight = epochs * total_size / total_weight if total_weight else 0.0
    return weighted.select(
        "source", (col("weight") * size_per_weight / col("size")).alias("rate")
    )


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF (``cumulative``), starting at the count ``fewest``.

    Counts more than nine standard deviations from the mean have probabilities below the hash's resolution. The PMF
    is built from ratios of consecutive terms and then normalized, since ``exp(-rate)`` underflows at high rates.
    """
    with_bounds = rates.filter("rate > 0").selectExpr(
        "source",
        "rate",
        "greatest(floor(rate - 9 * sqrt(rate)), 0) AS fewest",
        "ceil(rate + 9 * sqrt(rate)) + 9 AS most",
    )
    ratios = "transform(sequence(fewest, most), count -> IF(count = fewest, 1D, rate / count))"
    cumulative_masses = prefix_scan(prefix_scan(ratios, "{} * {}", "1D"), neutral="0D")
    cdf = let(
        "transform(masses, mass -> mass / element_at(masses, -1))",
        masses=cumulative_masses,
    )
    return stored(
        with_bounds.selectExpr("source", "rate", "fewest", f"{cdf} AS cumulative"),
        "distributions",
    )


def poisson_resample(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each row a Poisson-distributed number of times, with its source's ``rate`` as the mean, then shuffle.

    Adds a 1-based ``copy_no`` and a random ``position`` in [0, 1) that orders the partitions and the rows
    within them. Both depend only on the seed, id and text, so duplicate rows get the same number of copies
    and the same positions. Null ids, texts and sources are treated as ordinary values. Sources without
    a rate are dropped, and empty input gives empty output.
    """
    distributions = _build_poisson_cdfs(rates)
    num_cdf_entries, max_rate = distributions.select(
        F.sum(F.size("cumulative")), F.max("rate")
    ).first()
    dist_col, copies_col, start_col = (
        unique_column_name(docs, prefix) for prefix in ("law", "copies", "first")
    )
    dist_structs = distributions.select(struct("*").alias(dist_col))
    dist_structs = (
        broadcast(dist_structs)
        if (num_cdf_entries or 0) <= _MAX_BROADCAST_STEPS
        else dist_structs.hint(NO_BROADCAST_HINT)
    )

    sampled = docs.join(
        dist_structs, col("source").eqNullSafe(col(f"{dist_col}.source"))
    )
    sampled = sampled.withColumn(copies_col, uniform(seed, "doc_id", "text"))
    inverse_cdf = let(
        f"{dist_col}.fewest + size(filter({dist_col}.cumulative, share -> share <= ticket))",
        ticket=copies_col,
    )
    sampled = sampled.withColumn(copies_col, expr(inverse_cdf))

    num_partitions = partition_count(docs)
    chunk_starts = (
        f"IF({copies_col} > 0, sequence(1L, {copies_col}, {_COPIES_PER_CHUNK}), NULL)"
    )
    chunks = sampled.withColumn(start_col, explode(expr(chunk_starts)))
    if (max_rate or 0) > _COPIES_PER_CHUNK:
        is_high_rate = col(f"{dist_col}.rate") > _COPIES_PER_CHUNK
        chunks = (
            chunks.filter(~is_high_rate)
            .drop(dist_col)
            .union(
                chunks.filter(is_high_rate)
                .drop(dist_col)
                .repartition(num_partitions, "doc_id", start_col)
            )
        )
    copy_numbers = expr(
        f"explode(sequence({start_col}, least({start_col} + {_COPIES_PER_CHUNK - 1}, {copies_col})))"
    )
    replicated = chunks.withColumn("copy_no", copy_numbers).drop(
        dist_col, copies_col, start_col
    )

    # Positions are uniform, so equal-width ranges balance the partitions without a sampling pass.
    with_position = replicated.withColumn(
        "position", uniform(seed, "doc_id", "text", "copy_no")
    )
    partitioned = with_position.repartitionById(
        num_partitions, (col("position") * num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("position")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample the documents so that each source gets its target share of characters.

    See :func:`compute_sampling_rates` and :func:`poisson_resample`.
    """
    return poisson_resample(
        docs,
        compute_sampling_rates(
            compute_source_sizes(docs), weights, temperature, epochs
        ),
        seed,
    )
