"""Tests for prefiltered joins, which look up many keys without shuffling the large table. All test data is synthetic."""

from tests.builders import sorted_tuples
from touchline.frames import joins
from touchline.frames.checkpoints import stored
from touchline.sources import keyed_table


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(joins, "SCREENED_FROM_BYTES", 0)
    df = spark.range(5000).selectExpr(
        "nullif(id DIV 2, 0) AS key", "nullif(string(id % 3), '0') AS kind", "id"
    )
    lookup_df = df.filter("id % 50 < 2").selectExpr("int(key) AS key", "kind")
    join_keys = ["key", "kind"]
    for join_fn, how in (
        (joins.semi_join_null_safe, "left_semi"),
        (joins.anti_join_null_safe, "left_anti"),
    ):
        assert sorted_tuples(join_fn(df, lookup_df, join_keys)) == sorted_tuples(
            joins.join_null_safe(df, lookup_df, join_keys, how)
        )
    assert 200 <= joins._screened(df, lookup_df, join_keys)[0].count() < 210


def test_large_keyed_table_supports_upsert_delete_and_key_lookup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "SCREENED_FROM_BYTES", 0)
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 1)
    df = stored(
        spark.range(4).selectExpr(
            "nullif(id, 0) AS key", "IF(id = 1, NULL, struct(id)) AS value"
        ),
        "rows",
    )
    table = keyed_table.KeyedTable(spark, str(tmp_path), ["key"])
    table.create(df)
    table.replace(
        df.filter("key IS NULL").selectExpr("key", "struct(9L AS id) AS value"),
        1,
        df.filter("key = 2"),
    )
    assert sorted_tuples(table.read(), "key", "value.id") == [
        (1, None),
        (3, 3),
        (None, 9),
    ]
    assert sorted_tuples(
        table.read(only=df.filter("key IS NULL OR key > 1")), "key", "value.id"
    ) == [(3, 3), (None, 9)]
