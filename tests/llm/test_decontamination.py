import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    with_extra_columns,
    words,
)
from touchline.frames.columns import create_local_df
from touchline.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from touchline.llm.edit_matching import best_infix_distance
from touchline.llm.queries import benchmark_contamination
from touchline.queries.inputs import load_table

BENCHMARK_SCHEMA = "item_id bigint, text string"


def infix_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert best_infix_distance(pattern, text) == infix_distance(pattern, text)


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 400], ids=["one block", "several blocks"]
)
def test_find_leaks_matches_brute_force(spark, block_bytes):
    rng = random.Random(0)
    items = [words(count, count) for count in (8, 9, 14, 15, 31, 70)] + [
        ["ab", "cd"] * 6
    ]
    texts = []
    for seed in range(120):
        passage = list(rng.choice(items))
        for _ in range(rng.randint(0, len(passage) // 3)):
            pos = rng.randrange(len(passage))
            passage[pos : pos + rng.randint(0, 1)] = ["other"] * rng.randint(0, 1)
        texts.append(
            words(seed % 3 * 10, 1000 + seed)
            + passage
            + words(seed % 2 * 10, 2000 + seed)
        )
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := infix_distance(item, text)) <= len(item) // 5
    ]
    benchmark = create_local_df(
        spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA
    )
    leaks = find_leaks(
        make_documents_df(spark, list(map(" ".join, texts))),
        benchmark,
        LeakRules(block_bytes=block_bytes),
    )
    assert 60 < len(expected) < 120
    assert collect_sorted_rows(leaks, "doc_id", "item_id", "edit_distance") == sorted(
        expected, key=repr
    )


def test_short_items_match_at_any_position_only_without_edits(spark):
    # The benchmark items are synthetic.
    item = "Which river runs through the old town?"
    benchmark = create_local_df(
        spark, [(1, item), (2, "Zugzwang"), (3, "?!")], BENCHMARK_SCHEMA
    )
    contaminated = [
        item,
        f"{generate_text(30, 0)}\n{item}\n{generate_text(30, 1)}",
        f"so {item.upper()} they asked",
        "a zugzwang again",
    ]
    clean = [
        item.replace("old", "new"),
        "Which river runs",
        "through the old town?",
        "zugzwangs?!",
    ]
    docs = make_documents_df(spark, contaminated + clean)

    leaks = collect_sorted_rows(
        find_leaks(docs, benchmark), "doc_id", "item_id", "item_words", "edit_distance"
    )
    assert leaks == [(0, 1, 7, 0), (1, 1, 7, 0), (2, 1, 7, 0), (3, 2, 1, 0)]
    assert {row.text for row in drop_contaminated(docs, benchmark).collect()} == set(
        clean
    )


def test_handles_edge_case_rows(spark):
    item = generate_text(20, 1, "de") + " maß" * 9
    item_words = words(20, 1, "de") + ["maß"] * 9
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "too short"),
        (5, "这是一个为测试编造的句子"),
    ]
    clean = [
        (1, None),
        (2, ""),
        (3, "too long"),
        (4, " ".join(item_words[:15])),
        (5, " ".join(item_words[15:])),
        (6, "clean"),
    ]
    contaminated = [
        (6, f"{generate_text(200_000, 2)} {item}"),
        (None, item.upper().replace(" ", ",\n"), None, None),
    ]
    contaminated += [
        (7, item),
        (7, item),
        (8, "前文这是一个为测试编写的句子后文"),
        (3, "too short"),
    ]
    docs = with_extra_columns(
        make_documents_df(spark, clean + contaminated),
        "contaminated",
        "_leak",
        "item_id",
        "text_hash",
    )
    benchmark = with_extra_columns(
        create_local_df(spark, items, BENCHMARK_SCHEMA), "doc_id"
    )

    clean_df = drop_contaminated(docs, benchmark)
    assert (
        clean_df.columns == docs.columns
        and collect_sorted_rows(clean_df, "doc_id", "text") == clean
    )
    flagged_df = flag_contaminated(docs, benchmark)
    assert flagged_df.count() == 12
    expected = [(3, 1, 0), (6, 2, 0), (7, 2, 0), (7, 2, 0), (8, 1, 1), (None, 2, 0)]
    assert (
        collect_sorted_rows(
            flagged_df.filter("contaminated"), "doc_id", "leaked_items", "edit_distance"
        )
        == expected
    )


def test_handles_empty_inputs_and_null_benchmark_text(spark):
    docs = make_documents_df(spark, ["some text", ""])
    for items in ([], [(1, None)]):
        assert (
            drop_contaminated(
                docs, create_local_df(spark, items, BENCHMARK_SCHEMA)
            ).count()
            == 2
        )
    assert (
        flag_contaminated(
            docs.limit(0),
            create_local_df(spark, [(1, generate_text(20, 1))], BENCHMARK_SCHEMA),
        ).count()
        == 0
    )


def test_flags_sample_documents_containing_benchmark_items(spark, medium_data):
    items = [
        row.text.lower()
        for row in load_table(spark, medium_data, "benchmark").collect()
    ]
    docs = load_table(spark, medium_data, "documents").collect()
    expected_ids = {
        row.doc_id for row in docs if any(item in row.text.lower() for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, medium_data).collect()
        if row.contaminated
    }
    assert expected_ids and flagged_ids == expected_ids
