"""Cluster near-duplicates using LSH on DartMinHash signatures, with exact verification of every match.

Two texts are linked if the weighted Jaccard similarity of their word shingles, each weighted by its
occurrence count, reaches the threshold. Case and whitespace are ignored. Connected texts form a cluster.

1. Exact duplicates are reduced to one representative.
2. Representatives that share a band are candidates. Buckets with the same minimum id (the leader) are
   merged into one candidate group, so a text is shuffled once per group however many bands it shares.
3. Candidate groups are split into tiles of bounded size. A task compares a tile's texts and emits only a
   spanning forest rather than all matching pairs.
4. If a group spans several tiles, the texts still outside its largest cluster are compared with all the
   others, again in tiles. No candidate is missed, and a very large cluster needs only linear work.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, struct

from touchline.frames.checkpoints import stored
from touchline.frames.joins import NO_BROADCAST_HINT
from touchline.llm.components import component_roots
from touchline.llm.dart_minhash import band_keys, shingle_counts, compute_signatures
from touchline.llm.ragged import get_parent_indices
from touchline.llm.tables import (
    broadcast_if_small,
    store_compacted,
    materialize_for_join,
    unique_column_name,
)
from touchline.llm.texts import (
    CodePoints,
    iter_chunks,
    prepare_for_udf,
    is_visible,
    apply_text_udf,
    to_valid_utf8,
)

_SKETCH_TYPE = pa.struct(
    {"digest": pa.binary(), "load": pa.int64(), "bands": pa.list_(pa.int64())}
)

# Overhead added to each text's word count when sizing tiles, which also bounds the number of texts per tile.
_WORDS_PER_TEXT = 1000

# Number of shared shingles processed per matrix multiplication.
_COLUMNS_PER_CHUNK = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching and LSH candidate generation.

    With the default bands, a pair with similarity 0.8 becomes a candidate with probability 0.9998.
    ``tile_words`` bounds per-task memory without dropping any candidates.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 36
    band_rows: int = 7
    tile_words: int = 200_000


def _compute_sketches(texts: pa.Array, config: SimilarityConfig) -> pa.Array:
    words, offsets = CodePoints(texts).word_hashes(is_visible)
    shingles = shingle_counts(words, offsets, config.shingle_words)
    keys = band_keys(
        compute_signatures(shingles, config.bands * config.band_rows), config.bands
    )
    digests = [
        xxhash.xxh3_128_digest(words[start:stop].tobytes())
        for start, stop in zip(offsets, offsets[1:])
    ]
    bands = pa.FixedSizeListArray.from_arrays(keys.reshape(-1), config.bands)
    # A text cannot be split across tiles, so cap its load at one full tile.
    loads = np.minimum(np.diff(offsets) + _WORDS_PER_TEXT, config.tile_words)
    return pa.StructArray.from_arrays(
        [pa.array(digests), loads, bands], _SKETCH_TYPE.names
    )


def _compute_pairwise_jaccard(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of every pair of texts in a tile."""
    parts = [
        shingle_counts(
            *CodePoints(chunk).word_hashes(is_visible), shingle_words
        ).strips()
        for _, chunk in iter_chunks(texts)
    ]
    features, totals = map(np.concatenate, zip(*parts))
    order = np.argsort(features)
    doc_freqs = np.unique(features, return_counts=True)[1]
    row = get_parent_indices(totals)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    column = get_parent_indices(doc_freqs[doc_freqs > 1])

    intersections = np.zeros((len(totals), len(totals)))
    for first_column in range(0, np.count_nonzero(doc_freqs > 1), _COLUMNS_PER_CHUNK):
        start, stop = np.searchsorted(
            column, (first_column, first_column + _COLUMNS_PER_CHUNK)
        )
        incidence = np.zeros(
            (len(totals), column[stop - 1] - first_column + 1), np.float32
        )
        incidence[row[start:stop], column[start:stop] - first_column] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, totals)
    return intersections / (totals[:, None] + totals - intersections)


def _link_within_tiles(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Link each assigned document's ``node`` to the smallest node of its connected component within its ``tile``."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        adjacency = (
            _compute_pairwise_jaccard(
                tile["text"].combine_chunks(), config.shingle_words
            )
            >= config.threshold
        )
        nodes = roots = tile["node"].to_numpy()
        while (
            (min_roots := np.where(adjacency, roots, roots.max()).min(axis=1)) != roots
        ).any():
            roots = min_roots
        return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})

    tile_texts = assignments.join(texts.hint(NO_BROADCAST_HINT), "doc_id").select(
        "tile", "node", "text"
    )
    return store_compacted(
        tile_texts.groupBy("tile").applyInArrow(
            build_spanning_forest, "node bigint, root bigint"
        ),
        "links",
    )


def _build_candidate_groups(representatives: DataFrame, tile_words: int) -> DataFrame:
    """Return one row per candidate and bucket ``leader``, with the number of ``tiles`` that leader's group needs."""
    members = representatives.select("doc_id", "load", explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(
        F.min("doc_id").alias("leader"), count("*").alias("members")
    )
    candidates = members.join(
        materialize_for_join(buckets.filter("members > 1").drop("members"), "buckets"),
        "band",
    )
    candidates = store_compacted(
        candidates.select("leader", "doc_id", "load").distinct(), "neighbourhoods"
    )
    tile_counts = candidates.groupBy("leader").agg(
        ceil(F.sum("load") / tile_words).alias("tiles")
    )
    return candidates.join(materialize_for_join(tile_counts, "tile-counts"), "leader")


def _assign_leader_tiles(candidate_groups: DataFrame) -> DataFrame:
    """Assign each member to one tile of its candidate group, and replicate the leader to all of the group's tiles."""
    tile_numbers = "IF(doc_id = leader, sequence(0L, tiles - 1), array(pmod(xxhash64(leader, doc_id), tiles)))"
    assignments = candidate_groups.selectExpr(
        "leader", "doc_id", f"explode({tile_numbers}) AS number"
    )
    return assignments.selectExpr(
        "xxhash64(leader, number) AS tile", "doc_id", "doc_id AS node"
    )


def _assign_unmatched_tiles(
    multi_tile_groups: DataFrame, roots: DataFrame, tile_words: int
) -> DataFrame:
    """Assign block pairs to tiles so each member outside its group's largest cluster is compared with all others."""
    members = multi_tile_groups.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    members = store_compacted(
        members.selectExpr(
            "leader", "doc_id", "load", "coalesce(root, doc_id) AS node"
        ),
        "crowds",
    )
    clusters = members.groupBy("leader", "node").agg(F.sum("load").alias("load"))
    layouts = clusters.groupBy("leader").agg(
        F.max(struct("load", "node"))["node"].alias("largest"),
        ceil(F.max("load") / tile_words).alias("settled"),
        ceil((F.sum("load") - F.max("load")) / tile_words).alias("strays"),
    )
    block_pairs = members.join(
        materialize_for_join(layouts.filter("strays > 0"), "layouts"), "leader"
    ).selectExpr(
        "leader",
        "doc_id",
        "node",
        "IF(node = largest, strays + pmod(xxhash64(doc_id), settled), pmod(xxhash64(doc_id), strays)) AS block",
        "explode(sequence(0L, strays + IF(node = largest, 0, settled) - 1)) AS partner",
    )
    tile = "xxhash64(leader, least(block, partner), greatest(block, partner)) AS tile"
    return block_pairs.filter("block != partner").selectExpr(tile, "doc_id", "node")


def _find_duplicates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map each duplicate (``node``) to the smallest id in its cluster (``root``). Roots themselves are omitted."""
    valid_docs = docs.select("doc_id", "text").dropna()
    sketch = apply_text_udf(
        lambda texts: _compute_sketches(texts, config), _SKETCH_TYPE
    ).alias("sketch")
    sketches = stored(
        prepare_for_udf(valid_docs)
        .select("doc_id", sketch)
        .select("doc_id", "sketch.*"),
        "sketches",
    )
    representatives = sketches.groupBy(*_SKETCH_TYPE.names).agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    representatives = stored(representatives, "originals")
    duplicate_digests = representatives.filter("copies > 1").selectExpr(
        "digest", "doc_id AS root"
    )
    exact_edges = sketches.join(duplicate_digests, "digest").selectExpr(
        "doc_id AS node", "root"
    )

    candidate_groups = _build_candidate_groups(representatives, config.tile_words)
    candidates = valid_docs.join(
        broadcast_if_small(candidate_groups.select("doc_id")), "doc_id", "left_semi"
    )
    texts = stored(
        candidates.select("doc_id", to_valid_utf8().alias("text")).distinct(),
        "candidates",
    )
    roots = component_roots(
        exact_edges.union(
            _link_within_tiles(_assign_leader_tiles(candidate_groups), texts, config)
        )
    )

    multi_tile_groups = candidate_groups.filter("tiles > 1")
    if multi_tile_groups.isEmpty():
        return roots
    extra_edges = _link_within_tiles(
        _assign_unmatched_tiles(multi_tile_groups, roots, config.tile_words),
        texts,
        config,
    )
    return roots if extra_edges.isEmpty() else component_roots(roots.union(extra_edges))


def cluster_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, the smallest id in its cluster as ``class_id``, and ``is_duplicate`` if they differ.

    Empty and blank texts are duplicates of each other, while null text matches nothing. A text shorter
    than a shingle matches only the same words. Rows that share an id are treated as one document and get one
    cluster. A row with a null id has a null ``class_id`` and is never a duplicate. Other columns are ignored.
    """
    duplicates = broadcast_if_small(
        _find_duplicates(docs, config).withColumnRenamed("node", "doc_id")
    )
    clustered = docs.select("doc_id").join(duplicates, "doc_id", "left")
    return clustered.selectExpr(
        "doc_id",
        "coalesce(root, doc_id) AS class_id",
        "root IS NOT NULL AS is_duplicate",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster from :func:`cluster_duplicates`, with all its columns.

    Rows with the same id and text are deduplicated. Rows with a null id are all kept.
    """
    right_id_col = unique_column_name(docs, "other")
    join_condition = col("doc_id") == col(right_id_col)
    retained_docs = docs.join(
        broadcast_if_small(
            _find_duplicates(docs, config).select(col("node").alias(right_id_col))
        ),
        join_condition,
        "left_anti",
    )

    id_counts = (
        docs.select(col("doc_id").alias(right_id_col))
        .dropna()
        .groupBy(right_id_col)
        .count()
    )
    repeated_ids = store_compacted(
        id_counts.filter("count > 1").select(right_id_col), "repeated-ids"
    )
    if repeated_ids.isEmpty():
        return retained_docs
    repeated_ids = broadcast_if_small(repeated_ids)
    deduplicated = retained_docs.join(
        repeated_ids, join_condition, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return retained_docs.join(repeated_ids, join_condition, "left_anti").union(
        deduplicated
    )
