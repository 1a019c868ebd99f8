from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_extra_columns,
)
from touchline.frames.checkpoints import stored
from touchline.frames.columns import create_local_df

BENCHMARK_TEXT = generate_text(30, 900)


def write_tables(spark, data_dir, docs_df):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(
        spark, [(0, BENCHMARK_TEXT)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (seed, generate_text(150, seed, language), language)
        for seed, language in enumerate([*SYLLABLES] * 8)
    ]
    clean_rows += [
        (30, generate_text(60_000, 30), None, None),
        (None, generate_text(80, 31)),
    ]
    # The email address is synthetic.
    pii_row = (40, f"{generate_text(50, 40)} kim@example.org")
    unreadable_rows = [(50, None), (51, ""), (52, "12345 ---")]
    duplicate_rows = [
        (60, clean_rows[0][1]),
        (61, replace_random_words(clean_rows[1][1], 1, 0), "de"),
        clean_rows[2],
    ]
    contaminated_rows = [(70, f"{generate_text(100, 70)} {BENCHMARK_TEXT}")]
    docs_df = make_documents_df(
        spark,
        [*clean_rows, pii_row, *unreadable_rows, *duplicate_rows, *contaminated_rows],
    )
    docs_df = with_extra_columns(docs_df, "spans", "class_id", "rate")
    data_dir = write_tables(spark, tmp_path, docs_df)
    expected_dtypes = docs_df.dtypes

    expected_counts = Counter(row.doc_id for row in docs_df.collect())
    for (name, stage), dropped_rows in zip(
        corpus_pipeline.STAGES, (unreadable_rows, duplicate_rows, contaminated_rows, [])
    ):
        docs_df = stored(stage(spark, docs_df, data_dir), name)
        expected_counts -= Counter(row[0] for row in dropped_rows)
        assert (
            docs_df.dtypes == expected_dtypes
            and Counter(row.doc_id for row in docs_df.collect()) == expected_counts
        )
    docs_by_id = collect_by_id(docs_df)
    assert (docs_by_id[40].text, docs_by_id[40].n_chars) == (
        text := f"{generate_text(50, 40)} [EMAIL]",
        len(text),
    )
    assert all(docs_by_id[row[0]].text == row[1] for row in clean_rows)

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert mixed_rows and all(
        row.text == docs_by_id[row.doc_id].text for row in mixed_rows
    )


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    mixed_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, make_documents_df(spark, []))
    )
    assert mixed_df.count() == 0 and mixed_df.columns[-2:] == ["copy_no", "position"]
