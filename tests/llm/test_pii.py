"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    with_extra_columns,
)
from touchline.llm.pii import find_personal_data, fit_detector, redact_personal_data
from touchline.llm.pii_examples import generate_labelled_sentences
from touchline.llm.queries import personal_data_spans
from touchline.queries.inputs import load_table


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_valid_card_number(value):
    digits = extract_digits(value)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PII_VALIDATORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_valid_pii_spans(text):
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(PII_VALIDATORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_labelled_sentences(spark))


def test_spans_flagged_certain_match_reference_regexes(spark, detector):
    fragments = "0|1|25|255|256|007|.|.|.|-|+|@|(|)|é|😀|a|b.c|x@y.z|_|4111111111111111|1.2.3|+49| | |\n".split(
        "|"
    )
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(600)]
    texts += ["a@b.c_d@e.f", "0001.02.3.0000 1.2.3.4.5.6.7.8"]
    for row in find_personal_data(make_documents_df(spark, texts), detector).collect():
        assert [
            (span.kind, span.start, span.end) for span in row.spans if span.certain
        ] == find_valid_pii_spans(row.text)


def test_span_digests_match_reference_on_sample_documents(spark, medium_data):
    docs_by_id = collect_by_id(load_table(spark, medium_data, "documents"))
    for row in personal_data_spans(spark, medium_data).collect():
        spans = find_valid_pii_spans(docs_by_id[row.doc_id].text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PII_VALIDATORS] == [
            sum(s[0] == kind for s in spans) for kind in PII_VALIDATORS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", docs_by_id[row.doc_id].text) or not row.spans


def test_precision_and_recall_on_held_out_sentences(spark, detector):
    rows = find_personal_data(
        generate_labelled_sentences(spark, seed=1).withColumnRenamed("spans", "truth"),
        detector,
    ).collect()
    true_positives = sum(bool(row.spans and row.truth) for row in rows)
    false_positives = sum(
        not row.truth and any(not span.certain for span in row.spans) for row in rows
    )
    assert (
        true_positives / sum(bool(row.truth) for row in rows) > 0.95
        and false_positives < 0.05 * true_positives
    )


def test_redaction_depends_on_format_and_context(spark, detector):
    expected_by_text = {
        "Please call 5552345678 today.": "Please call [PHONE] today.",
        "Your order 5552345678 has left.": "Your order 5552345678 has left.",
        "😀 kim [at] example [dot] org, (555) 234-5678": "😀 [EMAIL], [PHONE]",
        "On 2021-03-14 at 12:30:45 it cost 1 234 567 EUR": "On 2021-03-14 at 12:30:45 it cost 1 234 567 EUR",
        "from 2001:db8:85a3::8a2e:7334 and 10.0.0.1": "from [IP] and [IP]",
        "SSN 321-54-9876": "SSN [SSN]",
        "4111111111111111 5500005555555559 and 4111111111111112": "[CARD] [CARD] and 4111111111111112",
        "root@10.0.0.1﻿+1 (555) 555-0100": "[EMAIL]﻿[PHONE]",
    }
    redacted_by_id = collect_by_id(
        redact_personal_data(make_documents_df(spark, list(expected_by_text)), detector)
    )
    assert [
        redacted_by_id[doc_id].text for doc_id in range(len(expected_by_text))
    ] == list(expected_by_text.values())


def test_handles_edge_case_rows(spark, detector):
    non_pii_rows = list(
        enumerate(
            [
                None,
                "",
                "a" * 300_000 + " @",
                "1" * 300_000,
                "1 " * 20_000,
                generate_text(100_000, 0),
            ],
            1,
        )
    )
    rows = [
        *non_pii_rows,
        (7, "é kim@example.org " * 5000),
        (None, "a@b.cc", None, None),
        (None, "a@b.cc", None, None),
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows),
        "spans",
        "span",
        "value",
        "found",
        "digits",
        "reach",
    )
    redacted_df = redact_personal_data(docs_df, detector)
    assert redacted_df.columns == docs_df.columns
    expected = [
        *non_pii_rows,
        (7, "é [EMAIL] " * 5000),
        (None, "[EMAIL]"),
        (None, "[EMAIL]"),
    ]
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == sorted(
        expected, key=repr
    )
    detections = collect_by_id(find_personal_data(docs_df, detector))
    assert (
        detections[1].spans == detections[2].spans == []
        and detections[7].spans[-1].end == 18 * 5000 - 1
    )
    assert find_personal_data(make_documents_df(spark, []), detector).count() == 0


def test_untrained_detector_redacts_only_well_formed_values(spark):
    untrained_detector = fit_detector(generate_labelled_sentences(spark).limit(0))
    redacted_df = redact_personal_data(
        make_documents_df(spark, ["call 555-234-5678 or kim@example.org"]),
        untrained_detector,
    )
    assert redacted_df.first().text == "call 555-234-5678 or [EMAIL]"


def test_redaction_plan_has_no_python_udfs_joins_or_aggregates(
    spark, detector, small_data, capsys
):
    redact_personal_data(load_table(spark, small_data, "documents"), detector).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Join|Aggregate\\(", capsys.readouterr().out
    )
