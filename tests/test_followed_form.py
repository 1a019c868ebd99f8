"""Tests for streaming team form updates against a large store. All rows are synthetic."""

from tests.builders import (
    make_match,
    matches,
    make_update,
    make_updates_df,
    sorted_tuples,
)
from touchline.frames import joins
from touchline.operators.timeline import TIMELINE_KEYS
from touchline.streaming.feeds import replay_as_stream
from touchline.streaming.summaries import start_team_form_stream


def test_micro_batch_prefilters_unaffected_teams(spark, tmp_path, monkeypatch):
    prefilter_keys = []
    original_prefilter = joins._screened
    monkeypatch.setattr(joins, "SCREENED_FROM_BYTES", 0)
    monkeypatch.setattr(
        joins,
        "_screened",
        lambda *args: prefilter_keys.append(tuple(args[2]))
        or original_prefilter(*args),
    )
    history_df = matches(
        spark, make_match(0), make_match(7), make_match(0, "Elm", "Fir")
    )
    updates_stream = replay_as_stream(
        make_updates_df(spark, make_update(1, 1, 0, make_match(7, fthg=0, ftag=2)))
    )
    form_df = start_team_form_stream(updates_stream, history_df, str(tmp_path)).finish()
    assert sorted_tuples(form_df, "team", "points", "gf_last5") == [
        ("Ash", 3, 1),
        ("Birch", 3, 2),
        ("Elm", 3, 1),
        ("Fir", 0, 0),
    ]
    assert TIMELINE_KEYS in prefilter_keys
