"""Approximate nearest neighbour search: build an HNSW graph per shard, query it in blocks and merge the results.

Input rows have ``vec_id`` and ``embedding``. Vectors are hash-partitioned by id, so clustered embeddings do not
skew shard sizes. Each task holds one shard and one query block, and nothing is collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from touchline.frames.checkpoints import stored
from touchline.frames.ordering import top_n_per_group
from touchline.llm.hnsw import NO_NODE, Graph
from touchline.llm.ragged import (
    lengths_to_offsets,
    get_parent_indices_and_positions,
    mix64,
)
from touchline.llm.tables import broadcast_if_small
from touchline.session import get_shuffle_partitions

_INDEX_SCHEMA = "dimensions int, shard bigint, node bigint, vec_ids array<bigint>, embedding {}, neighbours array<int>"

_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class GraphSettings:
    """HNSW build settings. Each point gets ``degree`` edges, chosen from its ``build_beam`` nearest candidates.

    Larger shards make searches cheaper, as there are fewer of them, but need a wider beam for the same recall.
    """

    shard_rows: int = 8192
    degree: int = 16
    build_beam: int = 48

    def __post_init__(self):
        if self.degree < 2:
            raise ValueError("A graph needs a degree of at least 2")


def _get_storage_type(vectors: DataFrame) -> str:
    """Return the type used to store and shuffle embeddings. Floats stay floats, though tasks compute in doubles."""
    return (
        "array<float>"
        if ("embedding", "array<float>") in vectors.dtypes
        else "array<double>"
    )


def _filter_valid_vectors(vectors: DataFrame, checkpoint_name: str) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast(_get_storage_type(vectors))
    ).dropna()
    valid_df = typed_df.filter(
        "forall(embedding, part -> coalesce(abs(part) < double('inf'), false)) AND exists(embedding, part -> part != 0)"
    )
    deduplicated_df = valid_df.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    return stored(
        deduplicated_df.withColumn("dimensions", size("embedding")), checkpoint_name
    )


def _assign_partitions(
    vectors: DataFrame, rows_per_partition: int, partition_col: str
) -> DataFrame:
    """Assign the vectors of each dimensionality to hash partitions of about ``rows_per_partition`` rows."""
    partition_counts = vectors.groupBy("dimensions").agg(
        ceil(count("*") / rows_per_partition).alias("parts")
    )
    partition_id = pmod(xxhash64("vec_id"), "parts")
    return (
        vectors.join(broadcast_if_small(partition_counts), "dimensions")
        .withColumn(partition_col, partition_id)
        .drop("parts")
    )


def _replicate_per_partition(
    df: DataFrame, other_df: DataFrame, partition_col: str
) -> DataFrame:
    """Replicate each row once per partition of ``other_df`` with the same dimensionality."""
    max_ids = other_df.groupBy("dimensions").agg(
        F.max(partition_col).alias(partition_col)
    )
    return df.join(broadcast_if_small(max_ids), "dimensions").withColumn(
        partition_col, explode(sequence(lit(0), partition_col))
    )


def _group_by_shard(df: DataFrame, *keys: str):
    """Group by ``keys``, sending consecutive shards to different tasks. The last key must be the shard."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    assigned_df = df.withColumn(
        "task", pmod(F.hash(*keys[:-1]) + col(keys[-1]), num_partitions).cast("int")
    )
    return assigned_df.repartitionById(num_partitions, "task").groupBy("task", *keys)


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        _flatten_lists(table["embedding"])[0].reshape(len(table), -1).astype(np.float64)
    )


def _build_shard_graph(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    """Build a shard's graph. Duplicate vectors share a node so they cannot fill neighbour lists and trap a search."""
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    points, first_indices, inverse_indices = np.unique(
        _to_embedding_matrix(shard), axis=0, return_index=True, return_inverse=True
    )
    permutation = np.argsort(mix64(ids[first_indices].view(np.uint64)))
    node_ids = np.argsort(permutation)[inverse_indices.reshape(-1)]
    neighbours, offsets = Graph.build(
        points[permutation], settings.degree, settings.build_beam
    ).flattened()
    vectors = pa.FixedSizeListArray.from_arrays(
        points[permutation].ravel(), points.shape[1]
    )
    columns = {
        **{name: shard[name][: len(points)] for name in ("dimensions", "shard")},
        "node": np.arange(len(points)),
        "vec_ids": pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(node_ids)),
            ids[np.argsort(node_ids, kind="stable")],
        ),
        "embedding": vectors.cast(shard["embedding"].type),
        "neighbours": pa.ListArray.from_arrays(offsets, neighbours.astype(np.int32)),
    }
    return pa.table(columns)


def build_index(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Build and materialize the index: one row per ``shard`` and ``node``, with a flat ``neighbours`` array.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    Vectors of different dimensionality get separate shards. Other columns are ignored.
    """
    shards = _group_by_shard(
        _assign_partitions(
            _filter_valid_vectors(vectors, "vectors"), settings.shard_rows, "shard"
        ),
        "dimensions",
        "shard",
    )
    graphs = shards.applyInArrow(
        lambda shard: _build_shard_graph(shard, settings),
        _INDEX_SCHEMA.format(_get_storage_type(vectors)),
    )
    return stored(graphs, "graphs")


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam_width: int
) -> pa.Table:
    """Search a shard, returning enough candidates to leave each query's top ``k`` after removing self-matches."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard) and len(block):
        shard = shard.sort_by("node")
        graph = Graph.from_flat(
            _to_embedding_matrix(shard), *_flatten_lists(shard["neighbours"])
        )
        ids, id_offsets = _flatten_lists(shard["vec_ids"])
        for start in range(0, len(block), _QUERY_BATCH_SIZE):
            queries = block[start : start + _QUERY_BATCH_SIZE]
            distances, nodes = graph.search(
                _to_embedding_matrix(queries), max(beam_width, k + 1)
            )
            ranking = np.lexsort((ids[id_offsets[:-1]][nodes], distances))[:, : k + 1]
            query_idx, rank_idx = np.nonzero(
                np.take_along_axis(nodes, ranking, axis=1) != NO_NODE
            )
            node_ids = nodes[query_idx, ranking[query_idx, rank_idx]]
            scores = np.sqrt(
                np.square(
                    graph.points[node_ids] - _to_embedding_matrix(queries)[query_idx]
                ).sum(axis=1)
            )
            hit_idx, duplicate_idx = get_parent_indices_and_positions(
                np.minimum(np.diff(id_offsets)[node_ids], k + 1)
            )
            results.append(
                (
                    queries["vec_id"].to_numpy()[query_idx[hit_idx]],
                    ids[id_offsets[node_ids[hit_idx]] + duplicate_idx],
                    scores[hit_idx],
                )
            )
    return pa.table(
        [np.concatenate(chunks) for chunks in zip(*results)],
        names=["query_id", "vec_id", "score"],
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 160,
    block_rows: int = 65_536,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and Euclidean ``score``.

    Ties go to the smaller id. A query is only compared with vectors of the same dimensionality, excluding its
    own id, so it may return fewer than ``k`` rows. Invalid queries (see :func:`build_index`) return no rows.
    """
    blocks = _assign_partitions(
        _filter_valid_vectors(queries, "queries"), block_rows, "block"
    )
    keys = ("dimensions", "block", "shard")
    replicated_index = _replicate_per_partition(index, blocks, "block")
    replicated_queries = _replicate_per_partition(blocks, index, "shard")
    cogrouped = _group_by_shard(replicated_index, *keys).cogroup(
        _group_by_shard(replicated_queries, *keys)
    )
    candidates = cogrouped.applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, beam_width),
        "query_id bigint, vec_id bigint, score double",
    )
    ranked_df = top_n_per_group(
        candidates.filter("query_id != vec_id"),
        ["query_id"],
        ["score", "vec_id"],
        k,
        "rank",
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")
