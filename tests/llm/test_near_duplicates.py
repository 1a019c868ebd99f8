import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    generate_text,
    collect_sorted_rows,
    with_extra_columns,
)
from touchline.frames.columns import create_local_df
from touchline.llm.components import component_roots
from touchline.llm.dart_minhash import WeightedSets, shingle_counts, compute_signatures
from touchline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_duplicates,
)
from touchline.llm.texts import CodePoints, is_visible


def similarity(left_words, right_words):
    shingles = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in (left_words, right_words)
    ]
    return (shingles[0] & shingles[1]).total() / (shingles[0] | shingles[1]).total()


def reference_component_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = [low if root == high else root for root in roots]
    return roots


@pytest.mark.parametrize("elements", [2, 40, 3000])
def test_signature_match_rate_approximates_weighted_jaccard(elements):
    rng = np.random.default_rng(elements)
    weights = rng.integers(1, 9, (2, elements))
    element_ids = np.tile(rng.integers(0, 1 << 50, elements).astype(np.uint64), 2)
    left, right = compute_signatures(
        WeightedSets(element_ids, weights.reshape(-1), np.arange(3) * elements), 4000
    )
    assert (left == right).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signature_is_independent_of_other_texts_in_chunk():
    def compute_text_signatures(texts):
        return compute_signatures(
            shingle_counts(*CodePoints(pa.array(texts)).word_hashes(is_visible), 5), 64
        )

    texts = [
        generate_text(300, 1),
        "",
        "two words",
        "漢字のテキストです",
        generate_text(7, 2),
    ]
    assert (
        compute_text_signatures(texts)
        == np.vstack([compute_text_signatures([text]) for text in texts])
    ).all()


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(40)] + [
        (99, leaf) for leaf in range(50, 99)
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)]
    actual = dict(
        component_roots(
            create_local_df(spark, edges * 2, "node bigint, root bigint")
        ).collect()
    )
    assert actual == {
        node: root
        for node, root in enumerate(reference_component_roots(200, edges))
        if node != root
    }


@pytest.mark.parametrize(
    "tile_words", [200_000, 3_000], ids=["whole neighbourhoods", "many tiles"]
)
def test_clusters_match_brute_force(spark, tile_words):
    texts = [generate_text(120, seed) for seed in range(12)]
    texts += [replace_random_words(texts[0], 1 + seed % 4, seed) for seed in range(50)]
    texts += [
        replace_random_words(texts[-seed], 1, 100 + seed) for seed in range(1, 20)
    ]
    texts += [
        texts[1],
        texts[2].upper(),
        texts[3].replace(" ", "\n "),
        f"{texts[4]} {texts[4]}",
        texts[5] + " more",
    ]
    random.Random(1).shuffle(texts)
    tokenized = [text.lower().split() for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if similarity(tokenized[a], tokenized[b]) >= 0.8
    ]

    cluster_rows = cluster_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(tile_words=tile_words)
    ).collect()
    assert {row.doc_id: row.class_id for row in cluster_rows} == dict(
        enumerate(reference_component_roots(len(texts), edges))
    )
    assert all(row.is_duplicate == (row.doc_id != row.class_id) for row in cluster_rows)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(150_000, 3)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "one two"),
        (6, "One  two"),
        (7, "one"),
        (8, long_text),
    ]
    rows += [
        (9, replace_random_words(long_text, 50, 0)),
        (10, generate_text(30, 4)),
        (10, generate_text(30, 4)),
        (None, "one two"),
        (11, "x", None, None),
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows), "root", "class_id", "_other", "count"
    )
    expected = [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 5),
        (6, 5),
        (7, 7),
        (8, 8),
        (9, 8),
        (10, 10),
        (10, 10),
        (11, 11),
    ]
    assert collect_sorted_rows(
        cluster_duplicates(docs_df), "doc_id", "class_id"
    ) == sorted([*expected, (None, None)], key=repr)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 2, 3, 5, 7, 8, 10, 11, None]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_duplicates(make_documents_df(spark, [])).count() == 0
