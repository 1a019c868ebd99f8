import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_extra_columns,
)
from touchline.llm.language_id import (
    fit_language_models,
    identify_languages,
    filter_identified_languages,
)
from touchline.llm.queries import document_languages
from touchline.llm.segmentation import PART_BYTES, Lattice, Vocabulary, read_vocabulary
from touchline.llm.texts import utf8_bytes
from touchline.queries.inputs import load_table

PIECES = sorted(
    {
        b"ab",
        b"ba",
        b"aba",
        b"abab",
        b"bb",
        "é".encode(),
        *(bytes([byte]) for byte in range(256)),
    }
)


def segmentations(word):
    if not word:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in segmentations(word[len(PIECES[piece_id]) :])
    ]


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (seed, generate_text(200, seed, language), language)
        for seed in range(8)
        for language in SYLLABLES
    ]
    rows += [
        (50, None, "xx"),
        (51, generate_text(50, 0), None),
        (None, "", "en"),
        rows[0],
    ]
    return fit_language_models(
        with_extra_columns(make_documents_df(spark, rows), "language", "word", "count"),
        read_vocabulary(),
    )


def test_lattice_sums_over_all_segmentations():
    words = ["abababa", "b", "éabbé", "xyz", "babb"]
    counts = np.array([3, 1, 2, 1, 5])
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = Lattice(Vocabulary(PIECES), *utf8_bytes(pa.array(words)))
    likelihoods = np.array(
        [
            sum(
                probs[piece_ids].prod(axis=0)
                for piece_ids in segmentations(word.encode())
            )
            for word in words
        ]
    )
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))

    expected = np.zeros(len(PIECES))
    for word, count, likelihood in zip(words, counts, likelihoods[:, 0]):
        for piece_ids in segmentations(word.encode()):
            np.add.at(
                expected, piece_ids, count * probs[piece_ids, 0].prod() / likelihood
            )
    assert lattice.expected_counts(np.log(probs[:, 0]), counts) == pytest.approx(
        expected
    )


def test_scores_every_byte_of_long_word():
    length = 40 * PART_BYTES + 7
    lattice = Lattice(Vocabulary([]), *utf8_bytes(pa.array(["x" * length])))
    assert lattice.log_likelihoods(np.full(256, -math.log(256))) == pytest.approx(
        [-length * math.log(256)]
    )


def test_held_out_accuracy_on_sample_documents(spark, medium_data):
    predictions = (
        document_languages(spark, medium_data)
        .join(load_table(spark, medium_data, "documents"), "doc_id")
        .collect()
    )
    assert len(predictions) == 1000 and all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean([row.lang == row.lang_pred for row in predictions if row.held_out])
        > 0.98
    )


def test_handles_edge_case_rows(spark, models):
    mostly_spanish = f"{generate_text(2000, 60)} {generate_text(150_000, 61, 'es')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 😀"),
        (4, generate_text(9, 62, "de").upper(), "es"),
        (5, mostly_spanish),
    ]
    rows += [
        (6, generate_text(3000, 63).replace(" ", "")),
        (None, generate_text(9, 64), None, None),
        (None, generate_text(9, 64), None, None),
    ]
    docs = with_extra_columns(make_documents_df(spark, rows), "lang_pred", "lang_score")
    predictions = collect_by_id(identify_languages(docs, models))
    assert (
        models.languages == ("de", "en", "es")
        and predictions[1].lang_score == predictions[3].lang_score == 0
    )
    assert [
        predictions[doc_id].lang_pred for doc_id in (1, 2, 3, 4, 5, 6, None)
    ] == "und und und de es en en".split()

    filtered_df = filter_identified_languages(docs, models, languages=["en", "de"])
    assert filtered_df.columns == docs.columns
    assert sorted((row.doc_id for row in filtered_df.collect()), key=str) == [
        4,
        6,
        None,
        None,
    ]


def test_drops_unknown_languages_but_keeps_texts_quoting_them(spark, models):
    # The sentences are synthetic.
    unknown_texts = [
        "Вчера вечером мы долго гуляли по старому городу",
        "今天的天气很好我们一起去公园散步",
    ]
    unknown_texts += ["Σήμερα ο καιρός είναι πολύ καλός για μια βόλτα"]
    mixed_texts = [
        f"{generate_text(60, seed)} {sentence}"
        for seed, sentence in enumerate(unknown_texts, 70)
    ]
    docs = make_documents_df(spark, unknown_texts + mixed_texts)
    predictions = collect_by_id(identify_languages(docs, models))
    assert all(
        predictions[doc_id].lang_pred in models.languages
        and predictions[doc_id].lang_score < 0.01
        for doc_id in range(3)
    )
    assert sorted(
        row.doc_id for row in filter_identified_languages(docs, models).collect()
    ) == [3, 4, 5]


def test_tie_predicts_first_language_and_is_filtered_out(spark):
    docs = make_documents_df(spark, [(1, "same words", "b"), (2, "same words", "a")])
    identical_models = fit_language_models(docs, Vocabulary([]), iterations=1)
    assert identify_languages(docs, identical_models).select(
        "lang_pred", "lang_score"
    ).first() == ("a", 0.5)
    assert filter_identified_languages(docs, identical_models).count() == 0


def test_handles_empty_inputs(spark, models):
    empty_df = make_documents_df(spark, [])
    docs = make_documents_df(spark, ["text"])
    untrained_models = fit_language_models(empty_df, Vocabulary([]))
    assert (
        identify_languages(empty_df, models).count()
        == filter_identified_languages(docs, untrained_models).count()
        == 0
    )
    assert identify_languages(docs, untrained_models).first().lang_pred == "und"
