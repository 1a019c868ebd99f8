"""Maintain each match's current result from a feed with corrections, late data and duplicate deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from touchline.frames.checkpoints import checkpoint_rows
from touchline.frames.columns import create_local_df
from touchline.operators.updates import get_latest_versions
from touchline.schema import MATCH_COLUMNS, UPDATE_TYPES, to_ddl
from touchline.sources.keyed_table import KeyedTable, range_bucket_expr
from touchline.streaming.feeds import RunningJob, start_foreach_batch

_COLUMNS = (
    "match_id",
    "update_id",
    "issued_at",
    "annulled",
    "versions",
    *MATCH_COLUMNS[1:],
)


def start_current_results_stream(
    feed: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Start a stream that upserts each match's current version and ``versions`` count into ``folder``.

    Updates are accepted however late they arrive, so deduplication state can never expire. It is therefore kept
    in a table of update IDs rather than Spark's state store, and each batch reads only the buckets for its own IDs.
    """
    spark = feed.sparkSession
    results_table = KeyedTable(
        spark,
        f"{folder}/current_results",
        ["match_id"],
        [range_bucket_expr("match_id")],
    )
    seen_ids_table = KeyedTable(
        spark,
        f"{folder}/seen_messages",
        ["update_id"],
        [range_bucket_expr("update_id")],
    )
    empty_df = create_local_df(
        spark, [], to_ddl({**UPDATE_TYPES, "versions": "bigint"})
    )
    for table, columns in ((results_table, _COLUMNS), (seen_ids_table, ["update_id"])):
        if table.version() is None:
            table.create(empty_df.select(*columns))

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_updates_df = checkpoint_rows(
            batch_df.join(
                seen_ids_table.read(only=batch_df), "update_id", "left_anti"
            ).dropDuplicates(["update_id"])
        )
        next_version = seen_ids_table.version() + 1
        # If the results table is already ahead, a previous attempt was interrupted between the two writes.
        if results_table.version() < next_version:
            candidates_df = results_table.read(only=new_updates_df).unionByName(
                new_updates_df.withColumn("versions", lit(1))
            )
            latest_df = get_latest_versions(
                candidates_df, F.sum("versions").alias("versions")
            )
            results_table.replace(latest_df.select(*_COLUMNS), next_version)
        seen_ids_table.replace(new_updates_df.select("update_id"), next_version)

    return RunningJob(
        start_foreach_batch(feed, folder, upsert_batch, every), results_table.read
    )
