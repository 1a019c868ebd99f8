import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_extra_columns,
)
from touchline.frames.columns import create_local_df
from touchline.llm.likelihood import WordModel, score_texts
from touchline.llm.ppm import BOUNDARY_SYMBOL, ALPHABET_SIZE, ByteModel
from touchline.llm.queries import text_likelihoods
from touchline.queries.inputs import load_table


def to_lowercase_bytes(text):
    return (text or "").encode().lower()


def context_symbol_pairs(text, order):
    symbols = [BOUNDARY_SYMBOL] * order + [*to_lowercase_bytes(text), BOUNDARY_SYMBOL]
    return [
        (tuple(symbols[pos - order : pos]), symbols[pos])
        for pos in range(order, len(symbols))
    ]


def make_reference_byte_scorer(train_texts, order):
    """Build a reference scorer using textbook PPM method C with an explicit exclusion set."""
    trie = defaultdict(Counter)
    for context, symbol in (
        pair for text in train_texts for pair in context_symbol_pairs(text, order)
    ):
        for start in range(order + 1):
            trie[context[start:]][symbol] += 1

    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                candidate: count
                for candidate, count in trie[context[start:]].items()
                if candidate not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * counts[symbol] / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
                excluded |= counts.keys()
        return escape_prob / (ALPHABET_SIZE - len(excluded))

    return lambda text: sum(
        math.log10(probability(*pair)) for pair in context_symbol_pairs(text, order)
    )


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", to_lowercase_bytes(text)), "end"]


def assert_scores(results, train_texts, order):
    """Assert that each ``(row, text)`` pair in ``results`` matches the reference models."""
    byte_scorer = make_reference_byte_scorer(train_texts, order)
    counts = Counter(token for text in train_texts for token in tokens(text))
    for row, text in results:
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens(text)
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, byte_scorer(text)), rel=1e-9
        )


@pytest.mark.parametrize("order, max_frequent", [(4, 0), (2, 60), (6, 500_000)])
def test_scores_match_reference_models_for_any_frequent_key_limit(
    spark, order, max_frequent
):
    train_texts = [generate_text(200, seed) for seed in range(8)] + [
        None,
        "",
        "É É é\tAb\x0bab end",
        generate_text(200, 0),
    ]
    texts = [
        *train_texts,
        generate_text(150, 50),
        generate_text(80, 51, "de"),
        " \n",
        "😀\x00",
        "z" * 100,
        generate_text(20_000, 52),
    ]
    train_df = make_documents_df(spark, train_texts)
    duplicates = [(3, texts[3]), (None, texts[3], None, None)]
    docs = with_extra_columns(
        make_documents_df(spark, texts + duplicates), "key", "serial", "score"
    )
    scores = score_texts(
        docs, ByteModel.fit(train_df, order), WordModel.fit(train_df), max_frequent
    ).collect()
    assert len(scores) == len(texts) + 2
    assert_scores(
        [(row, texts[3 if row.doc_id is None else row.doc_id]) for row in scores],
        train_texts,
        order,
    )


def test_symbol_probabilities_sum_to_one_per_context(spark):
    model = ByteModel.fit(make_documents_df(spark, [generate_text(300, 0)]), order=2)
    contexts = [ord(first) << 9 | ord(second) for first, second in ("th", "qh", "qq")]
    keys = [
        (context << 9 | symbol,)
        for context in contexts
        for symbol in range(ALPHABET_SIZE)
    ]
    ngrams_df = create_local_df(spark, keys, "key bigint")
    probs_df = model.log_probabilities(ngrams_df).selectExpr(
        "key DIV 512 AS context", "pow(10, value) AS chance"
    )
    assert [
        total for _, total in probs_df.groupBy("context").sum("chance").collect()
    ] == pytest.approx([1, 1, 1])


def test_handles_empty_inputs(spark):
    empty_df = make_documents_df(spark, [])
    models = ByteModel.fit(empty_df), WordModel.fit(empty_df)
    assert score_texts(empty_df, *models).count() == 0
    assert_scores(
        [(score_texts(make_documents_df(spark, ["a b"]), *models).first(), "a b")],
        [],
        4,
    )


def test_sample_document_scoring_excludes_held_out_fold_from_training(
    spark, small_data
):
    texts = {
        doc_id: row.text
        for doc_id, row in collect_by_id(
            load_table(spark, small_data, "documents")
        ).items()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    scores = text_likelihoods(spark, small_data).collect()
    assert {row.doc_id for row in scores if row.held_out} == held_out_ids
    assert {row.train_tokens for row in scores} == {
        sum(len(tokens(text)) for text in train_texts)
    }
    assert_scores(
        [(row, texts[row.doc_id]) for row in scores if row.held_out], train_texts, 4
    )
