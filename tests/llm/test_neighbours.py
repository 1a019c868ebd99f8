import math

import numpy as np
import pytest

from tests.llm.corpus import collect_sorted_rows, with_extra_columns
from touchline.frames.columns import create_local_df
from touchline.llm.hnsw import Graph
from touchline.llm.neighbours import GraphSettings, build_index, find_nearest_neighbours
from touchline.llm.queries import nearest_embeddings
from touchline.queries.inputs import load_table

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def recall(results, vectors):
    """Return mean recall@10 against brute-force search, asserting that ranks and distances are exact."""
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()), float)
    hits = 0
    query_ids = {row.query_id for row in results}
    for query_id in query_ids:
        distances = dict(
            zip(
                ids,
                np.sqrt(
                    np.square(points - np.array(vectors[query_id], float)).sum(axis=1)
                ),
            )
        )
        exact_neighbours = sorted(
            distances.keys() - {query_id},
            key=lambda vec_id: (distances[vec_id], vec_id),
        )[:10]
        query_results = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: (row.score, row.vec_id),
        )
        assert [row.rank for row in query_results] == list(range(1, 11))
        assert [row.score for row in query_results] == pytest.approx(
            [distances[row.vec_id] for row in query_results], rel=1e-12
        )
        hits += len({row.vec_id for row in query_results} & set(exact_neighbours))
    return hits / (10 * len(query_ids))


def test_recall_on_full_shard_of_random_vectors():
    settings = GraphSettings()
    rng = np.random.default_rng(0)
    points = rng.normal(size=(settings.shard_rows, 64))
    queries = rng.normal(size=(50, 64))
    original_graph = Graph.build(points, settings.degree, settings.build_beam)
    restored_graph = Graph.from_flat(points, *original_graph.flattened())
    assert [len(layer) for layer in restored_graph.layers] == [8192, 512, 32, 2]
    assert all(
        (a == b).all() for a, b in zip(original_graph.layers, restored_graph.layers)
    )

    exact_neighbours = [
        np.argsort(np.square(points - query).sum(axis=1))[:10] for query in queries
    ]
    approx_neighbours = restored_graph.search(queries, 160)[1][:, :10]
    assert (
        np.mean(
            [len(set(a) & set(b)) for a, b in zip(exact_neighbours, approx_neighbours)]
        )
        >= 9.5
    )


def test_search_across_shards_and_blocks_with_duplicates_and_dense_cluster(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 16)).astype(np.float32)
    points[::3] = points[0]
    points[1::6] = points[1] + 0.01 * rng.normal(size=(500, 16))
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_local_df(spark, list(vectors.items()), VECTOR_SCHEMA)
    index_df = build_index(vectors_df, GraphSettings(shard_rows=700))
    assert index_df.selectExpr(
        "sum(size(vec_ids))", "count(DISTINCT shard)"
    ).first() == (3000, 5)

    results = find_nearest_neighbours(
        index_df, vectors_df.filter("vec_id % 25 = 0"), block_rows=50
    ).collect()
    assert len(results) == 1200 and recall(results, vectors) >= 0.99
    assert sorted(row.vec_id for row in results if row.query_id == 0) == list(
        range(3, 31, 3)
    )


def test_recall_on_sample_embeddings(spark, large_data):
    vectors = dict(
        load_table(spark, large_data, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    results = nearest_embeddings(spark, large_data).collect()
    assert {row.query_id for row in results} == {
        vec_id for vec_id in vectors if vec_id % 100 == 0
    }
    assert recall(results, vectors) >= 0.97


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, -1.0]),
        (3, [9.0, 9.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [-math.inf, 1.0]),
    ]
    vectors_df = with_extra_columns(
        create_local_df(spark, [*rows, (None, [1.0, 0.0])], VECTOR_SCHEMA),
        "shard",
        "dimensions",
        "score",
    )
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id NOT IN (2, 3)")
    )
    assert collect_sorted_rows(neighbours_df) == [
        (1, 1, 2, math.sqrt(2)),
        (1, 2, 3, math.sqrt(2)),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_local_df(spark, [], VECTOR_SCHEMA)
    assert find_nearest_neighbours(build_index(empty_df), empty_df).count() == 0
