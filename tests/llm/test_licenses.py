"""Tests for license detection. All files and copyright holders are synthetic."""

import math
import re
import textwrap
from collections import Counter
from importlib import resources

import pytest

from tests.llm.corpus import generate_text, collect_sorted_rows, with_extra_columns
from touchline.frames.columns import create_local_df
from touchline.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from touchline.llm.licenses import UNRECOGNIZED, scan_licenses

FILE_SCHEMA = "doc_id bigint, path string, text string"

MIT = """Copyright (c) 2020 Example Ltd. All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software."""

GPL_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
import os"""

ASF_HEADER = """Licensed to the Apache Software Foundation (ASF) under one or more
contributor license agreements.  See the NOTICE file distributed with
this work for additional information regarding copyright ownership.
The ASF licenses this file to You under the Apache License, Version 2.0
(the "License"); you may not use this file except in compliance with
the License.  You may obtain a copy of the License at

   http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
"""


def read_license_text(license_id):
    return (
        resources.files("touchline.llm") / "license_texts" / f"{license_id}.txt"
    ).read_text("utf-8")


def comment_out(text, prefix):
    return textwrap.indent(text, prefix, lambda line: True)


def run_license_scan(spark, files):
    return scan_licenses(
        create_local_df(
            spark, [(doc_id, *file) for doc_id, file in enumerate(files)], FILE_SCHEMA
        )
    )


def test_uses_own_notice_or_falls_back_to_nearest_ancestor(spark):
    files = {
        "a/LICENSE": (MIT, "MIT", "license_file", "a/LICENSE"),
        "a/x/y/code.py": ("print()", "MIT", "ancestor", "a/LICENSE"),
        "a/x/own.py": (GPL_HEADER, "GPL-3.0", "notice", "a/x/own.py"),
        "a/x/license.py": (
            "Renew your driving licence in time.",
            "MIT",
            "ancestor",
            "a/LICENSE",
        ),
        "a/v/COPYING": (
            "Apache License\nVersion 2.0, January 2004",
            "Apache-2.0",
            "license_file",
            "a/v/COPYING",
        ),
        "a/v/deep/lib.c": ("", "Apache-2.0", "ancestor", "a/v/COPYING"),
        "a/vv/lib.c": ("", "MIT", "ancestor", "a/LICENSE"),
        "a/odd/LICENSE.md": (
            "Ask us first.",
            UNRECOGNIZED,
            "license_file",
            "a/odd/LICENSE.md",
        ),
        "a/odd/file": ("", UNRECOGNIZED, "ancestor", "a/odd/LICENSE.md"),
        "b/post": (
            f"{generate_text(90, 0)}. Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "notice",
            "b/post",
        ),
        "b/book": ("ALL RIGHTS RESERVED.", ALL_RIGHTS_RESERVED, "notice", "b/book"),
        "b/plain": (generate_text(50, 1), None, None, None),
    }
    results = run_license_scan(
        spark, [(path, text) for path, (text, *_) in files.items()]
    ).collect()
    actual = {
        row.path: (row.license, row.found_in, row.license_path) for row in results
    }
    assert actual == {path: expected[1:] for path, expected in files.items()}


def test_full_header_overrides_ancestor_in_any_comment_style(spark):
    code = generate_text(400, 0)
    texts = [
        f"{comment_out(ASF_HEADER, '# ')}{code}",
        f"{code}\n{comment_out(ASF_HEADER, '// ')}{code}".replace("\n", "\r\n"),
        f"/*\n{comment_out(ASF_HEADER, ' * ')} */\n{code}",
        f"<!--\n{ASF_HEADER}-->\n{code}",
        f'"""{ASF_HEADER}"""\n{code}',
        f"Ask for permission.\n\n{code}\n\n{ASF_HEADER}\n{code}",
        "#\n" * 50_000 + comment_out(ASF_HEADER, "# "),
    ]
    files = [
        ("LICENSE", MIT),
        *((f"src/{index}", text) for index, text in enumerate(texts)),
    ]
    result_df = run_license_scan(spark, files).where("doc_id > 0")
    assert collect_sorted_rows(result_df, "license", "found_in", "similarity") == [
        ("Apache-2.0", "notice", 1.0)
    ] * len(texts)


def test_identifies_full_license_texts_with_and_without_appendix(spark):
    license_ids = (
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "Apache-2.0",
        "MPL-2.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
    )
    files = []
    for license_id in license_ids:
        terms = read_license_text(license_id).partition("END OF TERMS AND CONDITIONS")[
            0
        ]
        files += [
            (f"{license_id}/LICENSE", read_license_text(license_id)),
            (f"{license_id}/COPYING", terms),
            (f"{license_id}/terms.txt", terms),
        ]
        files += [
            (
                f"{license_id}/LICENSE.md",
                f"Copyright 2020 Example Ltd.\n{textwrap.fill(terms, 50)}",
            )
        ]
    results = run_license_scan(spark, files).collect()
    assert {row.path: row.license for row in results} == {
        path: path.split("/")[0] for path, _ in files
    }
    assert all(row.license_path == row.path and row.similarity > 0.9 for row in results)


def test_distinguishes_gnu_headers_by_name_and_version(spark):
    header = re.search(
        r"This program is free software.*?licenses/>",
        read_license_text("GPL-3.0"),
        re.DOTALL,
    )[0]
    headers = {
        "GPL-3.0": header,
        "GPL-2.0": header.replace("version 3", "version 2"),
        "LGPL-2.1": header.replace("version 3", "version 2.1").replace(
            "GNU", "GNU Lesser"
        ),
        "LGPL-3.0": header.replace("GNU", "GNU Lesser"),
        "AGPL-3.0": header.replace("GNU", "GNU Affero"),
    }
    results = run_license_scan(
        spark,
        [(license_id, comment_out(text, "# ")) for license_id, text in headers.items()],
    ).collect()
    assert {row.path: row.license for row in results} == {
        license_id: license_id for license_id in headers
    }


def test_similarity_matches_reference_tfidf_cosine(spark):
    def count_terms(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    doc_freq = Counter(
        term for *_, template_text in TEMPLATES for term in count_terms(template_text)
    )

    def vectorize(text):
        idf = {
            term: 1 + math.log((len(TEMPLATES) + 1) / (doc_freq[term] + 1))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    notices = [
        "Code released under the MIT license",
        "Content is licensed under CC BY-SA 4.0",
        "Licensed under the Foo License",
    ]
    for row in run_license_scan(
        spark, [(None, notice) for notice in notices]
    ).collect():
        notice_vector = vectorize(notices[row.doc_id])
        max_similarity = max(
            sum(
                notice_vector[term] * weight
                for term, weight in vectorize(template_text).items()
            )
            for *_, template_text in TEMPLATES
        )
        assert row.license == ("MIT", "CC-BY-SA-4.0", None)[row.doc_id]
        assert row.similarity == (
            pytest.approx(max_similarity) if max_similarity >= 0.6 else None
        )


def test_handles_edge_case_rows(spark, capsys):
    rows = [
        (1, "LICENSE-A", "The ISC License"),
        (2, "LICENSE-B", "The MIT License"),
        (3, "f", None),
        (3, "f", None),
    ]
    rows += [(None, None, "text"), (4, "", ""), (5, "/abs//f", "")]
    rows += [(6, "g", f"{generate_text(200_000, 0)}\nSPDX-License-Identifier: ISC")]
    result_df = scan_licenses(
        with_extra_columns(
            create_local_df(spark, rows, FILE_SCHEMA),
            "license",
            "directory",
            "lines",
            "passages",
        )
    )
    expected = [
        (1, "ISC"),
        (2, "MIT"),
        (3, "MIT"),
        (3, "MIT"),
        (4, "MIT"),
        (5, "MIT"),
        (6, "ISC"),
        (None, None),
    ]
    assert collect_sorted_rows(result_df, "doc_id", "license") == expected
    result_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_empty_input_returns_no_rows(spark):
    assert run_license_scan(spark, []).count() == 0
