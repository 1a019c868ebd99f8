"""Tests for batch job output, failure handling and recovery."""

import logging
import os

import pyarrow.parquet as pq
import pytest
from tests.builders import column, make_match, matches, table, sorted_tuples, write_tree
from tests.comparing import assert_same_rows
from tests.conftest import with_settings
from touchline.errors import TouchlineError, VerificationError
from touchline.operators.exports import count_snapshot_nulls
from touchline.operators.features import XG_COLUMNS
from touchline.plans.export import export_matches, export_spot_check
from touchline.sources import tables
from touchline.sources.tables import read_table, with_file_position, write_table

HEADER = b"Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR,B365H,B365D,B365A\n"
RAW_FILES = {
    "north/1/N1_2021.csv": HEADER
    + b"N1,19/09/20,Birch,Ash,1,1,D,,3,3\nN1,12/09/20,Ash,Birch,2,0,H,2,3,4\n",
    "north/1/N1_2122.csv": HEADER + b"N1,11/09/2021,Ash,Birch,0,1,A,2.5,3,3\n",
}
VALID_ODDS = {"odds_h": 2.0, "odds_d": 3.2, "odds_a": 4.0}


@pytest.fixture(scope="module")
def cleaned(spark, tmp_path_factory):
    """Write a few matches out of date order, the last without odds, and return the table path."""
    path = f"{tmp_path_factory.mktemp('cleaned')}/matches"
    dated_matches = [
        make_match(day_offset, fthg=day_offset % 3, **VALID_ODDS)
        for day_offset in (21, 0, 14, 7, 28)
    ]
    write_table(
        matches(
            spark,
            make_match(None, ' "Elm",\tNorth ', **VALID_ODDS),
            *dated_matches,
            make_match(35),
        ),
        path,
    )
    return path


def test_write_verification_fails_on_missing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        tables, "write_table", lambda df, path: write_table(df.limit(2), path)
    )
    with pytest.raises(VerificationError, match="does not hold the expected rows"):
        tables.write_verified(spark.range(3), f"{tmp_path}/copy")


def test_spot_check_writes_odds_coverage_report(spark, tmp_path):
    sample_df = export_spot_check(
        matches(spark, make_match(**VALID_ODDS), make_match(odds_d=3.0)),
        f"{tmp_path}/sample",
        "match_id",
    )
    assert sample_df.count() == 2
    assert sorted_tuples(
        read_table(spark, f"{tmp_path}/sample_reports/odds_shares")
    ) == [(0.5, 1, 0.5)]


def test_large_csv_is_split_into_partitions_unless_multiline(spark, tmp_path):
    lines = "".join(f'{number},"a,""b"""\n' for number in range(1, 5001))
    (tmp_path / "plain.csv").write_text(f"n,text\n{lines}")
    (tmp_path / "broken.csv").write_text(f'n,text\n{lines}5001,"a\nb"')
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        for name, row_count, is_split in (
            ("plain.csv", 5000, True),
            ("broken.csv", 5001, False),
        ):
            df = read_table(spark, f"{tmp_path}/{name}")
            assert (
                df.selectExpr("spark_partition_id()").distinct().count() > 5
            ) == is_split
            assert column(with_file_position(df, "place"), "n", order="place") == list(
                map(str, range(1, row_count + 1))
            )


def test_export_overwrites_previous_output_and_preserves_special_characters(
    spark, tmp_path
):
    output_path = f"{tmp_path}/matches.csv"
    export_matches(
        matches(spark, *[make_match(day_offset) for day_offset in range(9)]),
        output_path,
    )
    edge_case_df = matches(
        spark,
        make_match(1, ' a,"b"\r\n\\ ', "Ένωση\n", division="01"),
        make_match(0, "#", "null", div_code=""),
    )
    exported_df = with_file_position(export_matches(edge_case_df, output_path), "place")
    assert column(exported_df, "place") == [2, 1]
    assert_same_rows(exported_df.drop("place"), edge_case_df.replace("", None))


def test_write_refuses_to_overwrite_non_table_paths(spark, tmp_path):
    write_tree(tmp_path, {"notes [old]/todo.txt": b"keep", "single.csv": b"keep"})
    for name in ("notes [old]", "single.csv", ""):
        with pytest.raises(TouchlineError, match="is not replaced"):
            write_table(spark.range(1), f"{tmp_path}/{name}")
    assert (
        (tmp_path / "notes [old]/todo.txt").read_bytes()
        == (tmp_path / "single.csv").read_bytes()
        == b"keep"
    )
