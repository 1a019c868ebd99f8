"""Tests for reading raw season files. All test files, including the malformed ones, are synthetic."""

import os

import pytest

from tests.builders import season_files, sorted_tuples
from touchline.operators import raw_files
from touchline.sources.tables import read_table

RAW_FILES = {
    "la liga/1/SP1_20_21.csv": "﻿Div,HomeTeam,FTHG,B365>2.5,HXG\r\nSP1,Alavés,2,1.9,0.7\r\n".encode(),
    "la liga/2/SP2_2021.csv": 'FTHG,HomeTeam,HXg,Zone\nNA,"Cádiz, ""B""",1.1,south\n\n1\n1,2,3,4,5\n'.encode(
        "latin-1"
    ),
    "la liga/2/SP2_2122.csv": b"",
    "la liga/2/SP2_2223.csv": b" \n",
    "la liga/2/.hidden.csv": b"Div\nX",
    "la liga/2/notes.txt": b"Div\nX",
    "la liga/shallow.csv": b"Div\nX",
}


def test_parsing_is_independent_of_column_order_encoding_and_line_endings(spark):
    def parse_cells(content: bytes):
        return sorted_tuples(
            raw_files.unpivot_cells(season_files(spark, {"a/1/A.csv": content}))
        )

    assert parse_cells("X,Y\né,2\n".encode()) == parse_cells(
        'Y,"X"\r\n2,"é"'.encode("latin-1")
    )


def test_keeps_first_duplicate_header_and_ignores_blank_headers(spark):
    files_df = season_files(spark, {"a/1/A.csv": b"X,,X, ,Y\nNA,1,2,3, 4\n"})
    assert sorted_tuples(
        raw_files.unpivot_cells(files_df), "column_name", "cell_text"
    ) == [("Y", " 4")]


def test_match_ids_are_independent_of_file_order(spark, either_way):
    contents = {
        f"a/1/A{number:02}.csv": b"Div" + b"\nA" * (number % 4) for number in range(30)
    }
    ids = sorted_tuples(raw_files.match_ids(season_files(spark, contents)))
    assert [match_id for _, _, match_id in ids] == list(range(len(ids)))
    assert (
        sorted_tuples(
            raw_files.match_ids(season_files(spark, dict(reversed(contents.items()))))
        )
        == ids
    )
