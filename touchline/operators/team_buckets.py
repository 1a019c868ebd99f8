"""Compute home and away form for competition seasons that are too large for a single bucket.

Each match is shuffled to both teams' buckets, then shuffled again to merge its home and away features. The bucket
count scales with the number of matches, so the load per task does not grow. Results match :mod:`form_arrays`.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, StructField, StructType

from touchline.frames.bundles import BucketStep, bucket_count, apply_bucket_steps
from touchline.frames.hot_groups import group_hash
from touchline.operators.form_arrays import (
    REQUIRED_COLUMNS,
    Feature,
    make_form_transform,
    iter_match_batches,
    input_formulas,
)
from touchline.operators.timeline import LEAGUE_HASH, HAS_TIMELINE_KEYS, TIMELINE_KEYS
from touchline.schema import LEAGUE_SEASON, SIDES
from touchline.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Each appearance references only its own team, so rows can be co-located by timeline instead of by season.
_TEAM_SIDE_FORMULAS = {
    LEAGUE_HASH: f"IF({HAS_TIMELINE_KEYS}, {group_hash(TIMELINE_KEYS)}, xxhash64(match_id))",
    "home_team": "IF(is_home, home_team, NULL)",
    "away_team": "IF(is_home, NULL, away_team)",
}


def _to_appearances(
    matches: DataFrame, feature_names: Collection[str], *extra_exprs: str
) -> DataFrame:
    exploded = matches.withColumn("is_home", expr("explode(array(true, false))"))
    appearances = exploded.withColumn("team", expr("IF(is_home, home_team, away_team)"))
    input_exprs = [
        f"{_TEAM_SIDE_FORMULAS.get(name, name)} AS {name}"
        for name in (*REQUIRED_COLUMNS, *input_formulas(feature_names))
    ]
    return appearances.selectExpr("is_home", *input_exprs, *extra_exprs)


def _make_team_form_step(
    passthrough: StructType,
    features: Mapping[str, Feature],
    types: Mapping[str, DataType],
) -> BucketStep:
    """Build a step that returns each appearance's ``passthrough`` columns and team features. Requires complete timelines."""
    passthrough_columns = passthrough.names
    add_form, _ = make_form_transform(
        ["is_home", *passthrough_columns], features, types, ()
    )

    def add_team_form(bucket: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        # If a team is listed on both sides of a match, its home appearance sorts first.
        sort_indices = np.lexsort(
            (~np.asarray(bucket["is_home"]), bucket[LEAGUE_HASH].to_numpy())
        )
        for batch in add_form(iter_match_batches(bucket, sort_indices)):
            team_form = {
                name: pc.if_else(
                    batch["is_home"], batch[f"home_{name}"], batch[f"away_{name}"]
                )
                for name in types
            }
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_columns} | team_form
            )

    return BucketStep(
        LEAGUE_HASH,
        add_team_form,
        StructType([*passthrough, *map(StructField, types, types.values())]),
    )


def appearance_form(
    matches: DataFrame,
    max_matches: int,
    features: Mapping[str, Feature],
    types: Mapping[str, DataType],
) -> DataFrame:
    """Return each appearance's competition, season and the features in ``types``. See :func:`form_by_team`."""
    appearances = _to_appearances(matches, types)
    step = _make_team_form_step(
        appearances.select(*LEAGUE_SEASON).schema, features, types
    )
    return apply_bucket_steps(
        appearances,
        bucket_count(matches, 2 * max_matches * len(appearances.columns)),
        [step],
    )


def form_by_team(
    matches: DataFrame,
    max_matches: int,
    passthrough_columns: Sequence[str],
    features: Mapping[str, Feature],
    types: Mapping[str, DataType],
) -> DataFrame:
    """Return ``passthrough_columns`` followed by the features in ``types`` for each side.

    ``matches`` must have at most ``max_matches`` rows and include ``REQUIRED_COLUMNS`` and the :func:`input_formulas` columns.
    """
    match_expr = f"IF(is_home, struct({', '.join(dict.fromkeys(passthrough_columns))}), NULL) AS _match"
    # The hash prevents pairing home and away rows from different matches that share an ID.
    appearances = _to_appearances(
        matches,
        types,
        match_expr,
        f"{group_hash((*REQUIRED_COLUMNS, 'day'))} AS _meeting",
    )

    def merge_sides(bucket: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sort_indices = pc.sort_indices(
            bucket,
            [(name, "descending") for name in ("is_home", "_meeting", "match_id")],
        )
        for side_batches in zip(
            *[
                iter_match_batches(bucket, indices)
                for indices in np.split(sort_indices.to_numpy(), 2)
            ]
        ):
            form = {
                f"{side}_{name}": batch[name]
                for side, batch in zip(SIDES, side_batches)
                for name in types
            }
            yield pa.record_batch({"_match": side_batches[0]["_match"], **form})

    form_step = _make_team_form_step(
        appearances.select("is_home", "_meeting", "match_id", "_match").schema,
        features,
        types,
    )
    feature_fields = [
        StructField(f"{side}_{name}", data_type)
        for side in SIDES
        for name, data_type in types.items()
    ]
    steps = [
        form_step,
        BucketStep(
            "_meeting",
            merge_sides,
            StructType([appearances.schema["_match"], *feature_fields]),
        ),
    ]
    num_columns = len(passthrough_columns) + max(
        len(appearances.columns), len(form_step.result)
    )
    merged = apply_bucket_steps(
        appearances, bucket_count(matches, 2 * max_matches * num_columns), steps
    )
    return merged.selectExpr("_match.*", *[field.name for field in feature_fields])
