"""Export jobs for manual review and for tools that do not read Parquet."""

import re

from pyspark.sql import DataFrame

from touchline.frames.checkpoints import checkpoint_rows
from touchline.frames.ordering import nulls_last, sort_for_write
from touchline.frames.sampling import sample_rows
from touchline.operators.bookmakers import merged_odds_coverage
from touchline.operators.extracts import extract_team_season
from touchline.plans.reporting import report_location, write_report
from touchline.schema import CHRONOLOGICAL_SORT_KEYS
from touchline.sources.snapshots import run_stamp, write_snapshot
from touchline.sources.tables import is_csv, write_table


def export_matches(matches: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the CSV export at ``output_path``. Reading its files in name order yields the matches in date order."""
    if not is_csv(output_path):
        raise ValueError(
            f"The location of a CSV export ends in .csv, unlike {output_path}"
        )
    return write_table(
        sort_for_write(matches, nulls_last(*CHRONOLOGICAL_SORT_KEYS)), output_path
    )


def export_team_season(
    matches: DataFrame,
    team: str,
    season: str,
    output_dir: str,
    timestamp: str | None = None,
) -> DataFrame:
    """Write a timestamped CSV extract of one team's season to ``output_dir``, and return the extract."""
    extract = checkpoint_rows(extract_team_season(matches, team, season))
    dataset_name = re.sub(r"\W+", "_", f"{team} {season}".lower()).strip("_")
    write_snapshot(
        extract.orderBy("match_no"),
        output_dir,
        dataset_name,
        timestamp or run_stamp(),
        suffix=".csv",
    )
    return extract


def export_spot_check(
    matches: DataFrame,
    output_path: str,
    id_column: str,
    sample_size: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Overwrite the random sample at ``output_path`` and write an ``odds_shares`` report of its odds coverage alongside."""
    sample = write_table(
        sample_rows(matches, id_column, sample_size, seed), output_path
    )
    write_report(
        merged_odds_coverage(sample),
        report_location(output_path, "odds_shares"),
        "Share of sampled matches with odds",
    )
    return sample
