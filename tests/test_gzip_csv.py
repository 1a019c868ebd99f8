"""Tests for gzip-compressed CSV tables. All test data is synthetic."""

import gzip

from tests.builders import column
from touchline.frames.columns import create_local_df
from touchline.frames.ordering import sort_for_write
from touchline.sources.tables import with_file_position, write_verified


def test_gzip_csv_round_trip_preserves_text_and_row_order(spark, tmp_path):
    names = ['Ash, "Old" Boys', " São Birch ", "Elm\nRovers", None]
    teams_df = create_local_df(spark, list(enumerate(names)), "id int, team string")
    written_df = write_verified(
        teams_df, f"{tmp_path}/teams.csv.gz", lambda df: sort_for_write(df, ["id"])
    )
    assert (
        column(with_file_position(written_df, "place"), "team", order="place") == names
    )

    contents = [
        gzip.decompress(path.read_bytes()).decode()
        for path in sorted(tmp_path.glob("teams.csv.gz/part-*"))
    ]
    assert all(text.startswith("id,team\n") for text in contents)
    lines = "".join(text.removeprefix("id,team\n") for text in contents)
    assert lines == '0,"Ash, ""Old"" Boys"\n1, São Birch \n2,"Elm\nRovers"\n3,\n'
