import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_extra_columns,
)
from touchline.frames.columns import create_local_df
from touchline.llm.additive_model import AdditiveModel
from touchline.llm.quality import (
    QUALITY_SIGNALS,
    fit_quality_model,
    score_quality,
    compute_quality_signals,
)
from touchline.llm.queries import quality_scores
from touchline.queries.inputs import load_table

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_quality_signals_match_known_values():
    signals, empty_signals = compute_quality_signals(
        pa.array(["Ab ab ab ab.\n#1, cd", ""])
    )
    expected = {
        **{
            "words": 6,
            "mean_word_length": 14 / 6,
            "words_per_line": 3,
            "words_per_sentence": 6,
        },
        **{
            "letter_share": 10 / 14,
            "digit_share": 1 / 14,
            "punctuation_share": 1 / 14,
            "symbol_share": 1 / 14,
        },
        "capital_share_of_letters": 0.1,
        **{
            "repeated_word_share": 2 / 6,
            "repeated_phrase_share": 0,
            "top_word_share": 2 / 6,
        },
    }
    assert (
        dict(zip(QUALITY_SIGNALS, signals)) == pytest.approx(expected)
        and not empty_signals.any()
    )


def test_main_effects_fit_interval_but_interaction_requires_pairwise_term():
    x_train, x_test = np.random.default_rng(0).normal(size=(2, 4000, 5))

    def fit_and_evaluate(label_fn, **fit_kwargs):
        model = AdditiveModel.fit(
            x_train, label_fn(x_train).astype(float), **fit_kwargs
        )
        return (
            (model.probabilities(x_test) > 0.5) == label_fn(x_test)
        ).mean(), model.terms[-1].features

    def has_opposite_signs(features):
        return features[:, 1] * features[:, 3] < 0

    assert (
        fit_and_evaluate(lambda features: abs(features[:, 2]) < 0.6, pairs=0)[0] > 0.98
    )
    assert fit_and_evaluate(has_opposite_signs, pairs=0)[0] < 0.6
    pairwise_accuracy, feature_pair = fit_and_evaluate(has_opposite_signs, pairs=1)
    assert pairwise_accuracy > 0.95 and feature_pair == (1, 3)


def test_held_out_accuracy_on_sample_documents(spark, large_data):
    scores = (
        quality_scores(spark, large_data)
        .join(load_table(spark, large_data, "labels"), "doc_id", "left")
        .collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scores
                    if row.held_out and row.quality == label
                ]
            )
            > 0.9
        )


def test_handles_edge_case_rows(spark):
    # The low-quality text is synthetic.
    texts = [
        generate_text(80, seed).replace(" ", " " if seed % 2 else "### ")
        for seed in range(80)
    ]
    edge_case_rows = [
        (100, None),
        (101, ""),
        (102, generate_text(150_000, 0)),
        (None, texts[1], None, None),
        (1, texts[1]),
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, texts + edge_case_rows),
        "quality_score",
        "label",
        "quality",
        "signals",
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(70)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
        (100, 0),
    ]
    scored_df = score_quality(
        docs_df,
        fit_quality_model(
            docs_df, create_local_df(spark, labels, LABEL_SCHEMA), max_examples=50
        ),
    )
    scores = {
        doc_id: row.quality_score for doc_id, row in collect_by_id(scored_df).items()
    }
    assert scored_df.columns == docs_df.columns and scored_df.count() == 85
    assert all((scores[doc_id] > 0.5) == doc_id % 2 for doc_id in range(80))
    assert (
        scores[100] == scores[101]
        and scores[None] == scores[1]
        and 0 <= scores[102] <= 1
    )


def test_handles_empty_labels_and_documents(spark):
    docs_df = make_documents_df(spark, ["text"])
    model = fit_quality_model(docs_df, create_local_df(spark, [], LABEL_SCHEMA))
    assert (
        score_quality(docs_df, model).first().quality_score == 0.5
        and score_quality(docs_df.limit(0), model).count() == 0
    )
