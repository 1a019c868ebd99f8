"""Tests for merging result updates, incrementally refreshing derived tables and recovering streams after restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_rows, write_data_folder
from tests.builders import (
    make_match,
    matches,
    make_update,
    make_updates_df,
    table,
    sorted_tuples,
    write_tree,
)
from tests.comparing import assert_same_rows, connect_duckdb
from touchline.__main__ import main
from touchline.frames.columns import create_local_df
from touchline.operators.features import lite_features
from touchline.operators.timeline import TIMELINE_KEYS
from touchline.plans.refresh import refresh_lite_table
from touchline.queries import updates_sql
from touchline.schema import FIXTURE_COLUMNS, MATCH_TYPES
from touchline.sources import keyed_table
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.match_store import MatchStore
from touchline.sources.tables import write_table
from touchline.streaming.current_results import start_current_results_stream
from touchline.streaming.feeds import read_result_feed
from touchline.streaming.summaries import (
    start_scoreboard_stream,
    start_team_form_stream,
    start_weekly_draw_rates_stream,
)

ROWS = generate_edge_case_rows(seed=9)
UPDATE_BATCHES = [ROWS["result_updates"][start::3] for start in range(3)]


@pytest.fixture(scope="module")
def stated(spark, tmp_path_factory):
    connection = connect_duckdb(
        write_data_folder(tmp_path_factory.mktemp("feed"), ROWS)
    )
    return lambda query: connection.sql(query).to_arrow_table()


@pytest.fixture
def history(spark):
    return table(spark, MATCH_TYPES, ROWS["match_results"])


@pytest.mark.parametrize("share", [0.1, 1000], ids=["new copies", "folded changes"])
def test_keyed_table_replaces_all_rows_per_key_across_generations(
    spark, tmp_path, monkeypatch, share
):
    def make_df(*rows):
        return create_local_df(spark, rows, "key string, value int")

    monkeypatch.setattr(keyed_table, "CHANGED_SHARE_PER_COPY", share)
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 1)
    writer, reader = (
        KeyedTable(spark, str(tmp_path), ["key"], changes_per_generation=2)
        for _ in range(2)
    )
    assert writer.version() is None
    writer.create(make_df(("a", 1), ("a", 2), (None, 3), ("b", 4), ("d", 0)))
    assert reader.version() == 0
    writer.replace(make_df(("a", 5)), 1, cleared=make_df(("b", 0)))
    writer.replace(make_df((None, 6), ("a", 7)), 2)
    for version in (3, 5, 6):
        writer.replace(make_df(("c", version)), version)
    for table in (reader, KeyedTable(spark, str(tmp_path), ["key"])):
        assert sorted_tuples(table.read()) == [("a", 7), ("c", 6), ("d", 0), (None, 6)]
    assert sorted_tuples(writer.read(only=make_df(("b", 0), (None, 0)))) == [(None, 6)]
    assert sorted_tuples(writer.written_between(1, 5)) == [
        ("a", 7),
        ("c", 3),
        ("c", 5),
        (None, 6),
    ]
    assert {
        path.split("/")[-2] for path in writer.read().inputFiles() if "/change-" in path
    } == {"change-0000000006"}

    listed_dirs = []
    original_complete_children = keyed_table.complete_children
    monkeypatch.setattr(keyed_table, "child_names", None)
    monkeypatch.setattr(
        keyed_table,
        "complete_children",
        lambda *args: listed_dirs.append(args[1]) or original_complete_children(*args),
    )
    writer.replace(writer.read(only=make_df(("a", 0))), 7)
    assert min(Path(directory).name for directory in listed_dirs).startswith(
        "0000000005"
    )


def test_single_match_batch_prunes_unrelated_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 1)
    input_dir = f"{tmp_path}/inbox"
    job_dir = tmp_path / "job"
    history_df = matches(
        spark,
        *[
            make_match(match_id=number << 12, competition=f"c{number}")
            for number in range(24)
        ],
    )

    def append_and_process(*updates: dict):
        make_updates_df(spark, *updates).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        return start_team_form_stream(
            read_result_feed(spark, input_dir, 1), history_df, str(job_dir)
        ).finish()

    append_and_process()
    # Corrupt the buckets that do not contain match 0 so that any read of them fails.
    buckets = list(job_dir.glob("matches/*/layout-*/_bucket=*"))
    unrelated_buckets = [
        bucket
        for bucket in buckets
        if not spark.read.parquet(str(bucket)).filter("match_id = 0").count()
    ]
    for file in (
        file for bucket in unrelated_buckets for file in bucket.glob("*.parquet")
    ):
        file.write_bytes(b"spoilt")
    assert (len(buckets), len(unrelated_buckets)) == (8, 6)
    form_df = append_and_process(
        make_update(1, 0, 0, make_match(fthg=0, competition="c0"))
    )
    assert sorted_tuples(form_df.filter("competition = 'c0'"), "team", "points") == [
        ("Ash", 1),
        ("Birch", 1),
    ]


def test_current_results_stream_has_no_stateful_operators(spark, tmp_path):
    write_table(
        make_updates_df(spark, make_update(1, 1, 0, make_match())), f"{tmp_path}/inbox"
    )
    job = start_current_results_stream(
        read_result_feed(spark, f"{tmp_path}/inbox", 10), f"{tmp_path}/job"
    )
    assert job.finish().count() == 1 and job.query.lastProgress["stateOperators"] == []


def test_stale_update_does_not_overwrite_newer_row_or_restore_deleted_row(
    spark, tmp_path
):
    store = MatchStore(spark, str(tmp_path)).start_from(
        matches(spark, make_match(), make_match(), make_match())
    )
    store.merge(
        make_updates_df(
            spark,
            make_update(1, 0, 5, make_match(fthg=None)),
            make_update(2, 1, 5, make_match(), annulled=True),
        )
    )
    store.merge(
        make_updates_df(
            spark,
            make_update(3, 0, 4, make_match(fthg=8)),
            make_update(4, 1, 4, make_match()),
            make_update(5, 9, 0, make_match()),
        )
    )
    columns = ("match_id", "fthg", "change_kind")
    assert sorted_tuples(store.matches("change_kind"), *columns) == [
        (0, None, "updated"),
        (2, 1, "kept"),
        (9, 1, "inserted"),
    ]
    store.merge(make_updates_df(spark, make_update(6, 1, 5, make_match(fthg=3))))
    assert (1, 3, "updated") in sorted_tuples(store.matches("change_kind"), *columns)


def test_interrupted_merge_is_not_visible_and_can_be_retried(spark, tmp_path):
    store = MatchStore(spark, str(tmp_path)).start_from(matches(spark, make_match()))
    # Simulate the partial output of a merge interrupted before Spark commits the write.
    write_tree(
        tmp_path, {"0000000000-0000000000/change-0000000001/part-0.parquet": b"cut off"}
    )
    assert sorted_tuples(store.matches(), "fthg") == [(1,)]
    store.merge(make_updates_df(spark, make_update(1, 0, 0, make_match(fthg=2))))
    assert sorted_tuples(store.matches(), "fthg") == [(2,)]


def test_incremental_merge_and_refresh_are_idempotent_and_match_full_rebuild(
    spark, history, stated, tmp_path
):
    store = MatchStore(spark, f"{tmp_path}/matches").start_from(history)
    lite_path = f"{tmp_path}/lite"
    refresh_lite_table(spark, store, lite_path)
    store.merge(make_updates_df(spark, *UPDATE_BATCHES[0]))
    refresh_lite_table(spark, store, lite_path)
    for batch in (*UPDATE_BATCHES[1:], UPDATE_BATCHES[0]):
        store.merge(make_updates_df(spark, *batch))
    refresh_lite_table(spark, store, lite_path)
    assert_same_rows(store.matches("change_kind"), stated(updates_sql.MERGED_MATCHES))
    assert_same_rows(
        refresh_lite_table(spark, store, lite_path),
        stated(updates_sql.REFRESHED_LITE_TABLE),
    )


def test_refresh_rewrites_only_seasons_affected_by_correction(spark, tmp_path):
    unaffected_matches = [
        make_match(-400, season="earlier"),
        make_match(1827, season="too late"),
        make_match(9, "Elm", "Fir", season="others"),
    ]
    store = MatchStore(spark, f"{tmp_path}/matches")
    store.start_from(
        matches(
            spark,
            make_match(0),
            make_match(1826, season="rematch"),
            *unaffected_matches,
        )
    )
    refresh_lite_table(spark, store, f"{tmp_path}/lite")
    store.merge(
        make_updates_df(
            spark, make_update(1, 0, 0, make_match(0, fthg=0, season="moved"))
        )
    )
    assert_same_rows(
        refresh_lite_table(spark, store, f"{tmp_path}/lite"),
        lite_features(store.matches()),
    )
    rewritten_df = (
        spark.read.parquet(f"{tmp_path}/lite/*/change-0000000001")
        .select("season")
        .distinct()
    )
    assert sorted_tuples(rewritten_df) == [("20-21",), ("moved",), ("rematch",)]


@pytest.mark.parametrize(
    "job", ["current results", "team form", "weekly rates", "scoreboard"]
)
def test_stream_recovers_from_mid_batch_failure_with_exactly_once_results(
    spark, history, stated, tmp_path, monkeypatch, job
):
    input_dir = f"{tmp_path}/inbox"
    job_dir = f"{tmp_path}/job"
    fixtures_df = table(spark, MATCH_TYPES, ROWS["upcoming_fixtures"]).select(
        *FIXTURE_COLUMNS
    )
    start_stream, reference_sql = {
        "current results": (
            lambda feed: start_current_results_stream(feed, job_dir),
            updates_sql.CURRENT_RESULTS,
        ),
        "team form": (
            lambda feed: start_team_form_stream(feed, history, job_dir),
            updates_sql.CURRENT_TEAM_FORM,
        ),
        "weekly rates": (
            lambda feed: start_weekly_draw_rates_stream(feed, job_dir),
            updates_sql.WEEKLY_DRAW_RATES,
        ),
        "scoreboard": (
            lambda feed: start_scoreboard_stream(feed, fixtures_df, job_dir),
            updates_sql.SETTLED_PICKS,
        ),
    }[job]

    def append_and_process(updates: list[dict]):
        make_updates_df(spark, *updates).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        return start_stream(
            read_result_feed(spark, input_dir, files_per_batch=1)
        ).finish()

    def write_then_fail(*args, original_replace=KeyedTable.replace, **kwargs):
        original_replace(*args, **kwargs)
        raise ConnectionError("The storage went away")

    append_and_process(UPDATE_BATCHES[0])
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(KeyedTable, "replace", write_then_fail)
        append_and_process(UPDATE_BATCHES[1])
    assert_same_rows(append_and_process(UPDATE_BATCHES[2]), stated(reference_sql))


def test_cli_processes_available_feed_updates_and_raw_files(spark, tmp_path, caplog):
    input_dir = f"{tmp_path}/inbox"
    matches_path = f"{tmp_path}/matches"
    write_table(matches(spark, make_match(0)), matches_path)
    write_table(
        make_updates_df(spark, make_update(1, 1, 0, make_match(7, fthg=0))), input_dir
    )
    assert main(["follow-form", input_dir, matches_path, f"{tmp_path}/a"]) == 0
    form_df = KeyedTable(spark, f"{tmp_path}/a/form", TIMELINE_KEYS).read()
    assert sorted_tuples(form_df, "team", "points") == [("Ash", 4), ("Birch", 1)]
    assert main(["follow-rates", input_dir, f"{tmp_path}/b"]) == 0

    raw_dir = write_tree(
        tmp_path / "raw", {"a/1/A_2021.csv": b"Div\nA", "a/1/A_2122.csv": b""}
    )
    assert main(["follow-files", raw_dir, f"{tmp_path}/c", "--batch-files", "1"]) == 0
    assert "a/1/A_2122.csv" in caplog.text
