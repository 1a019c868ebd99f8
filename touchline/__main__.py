"""Command-line entry point. Run ``python -m touchline --help``, or pass this file to ``spark-submit``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.errors import TouchlineError
from touchline.models.classifiers import KINDS
from touchline.operators.timeline import FORM_MATCHES
from touchline.plans import modelling
from touchline.plans.analysis import analyse_draws
from touchline.plans.clean import clean_table
from touchline.plans.end_to_end import STAGES, run_stages
from touchline.plans.engineer import engineer_tables
from touchline.plans.export import export_matches, export_team_season
from touchline.plans.impute import impute_table
from touchline.plans.publish import (
    publish_lite_variants,
    publish_processed,
    publish_snapshots,
)
from touchline.plans.refresh import apply_updates
from touchline.plans.rerun import refresh_processed
from touchline.plans.unify import unify_files
from touchline.session import build_session
from touchline.sources.matches import read_features, read_fixtures, read_matches
from touchline.sources.season_files import watch_season_files
from touchline.streaming.current_results import start_current_results_stream
from touchline.streaming.feeds import RunningJob, read_result_feed
from touchline.streaming.season_files import start_unified_table_stream
from touchline.streaming.summaries import (
    start_scoreboard_stream,
    start_team_form_stream,
    start_weekly_draw_rates_stream,
)

log = logging.getLogger("touchline")


def _analyse(spark: SparkSession, source: str, folder: str, suffix: str) -> None:
    analyse_draws(read_features(spark, source, "processed table"), folder, suffix)


def _export(spark: SparkSession, source: str, target: str) -> None:
    export_matches(read_matches(spark, source), target)


def _extract(
    spark: SparkSession, source: str, team: str, season: str, folder: str
) -> None:
    export_team_season(read_matches(spark, source), team, season, folder)


def _evaluate(spark: SparkSession, source: str, folder: str, kind: str) -> None:
    modelling.train_draw_model(read_matches(spark, source), kind, folder)


def _backtest(spark: SparkSession, source: str, folder: str, kind: str) -> None:
    modelling.backtest_draw_model(read_matches(spark, source), folder, kind=kind)


def _tune(spark: SparkSession, source: str, folder: str) -> None:
    modelling.tune_draw_model(read_matches(spark, source), folder)


def _ablate(spark: SparkSession, source: str, target: str) -> None:
    modelling.write_ablation(read_matches(spark, source), target)


def _train(spark: SparkSession, source: str, model: str, kind: str) -> None:
    modelling.train_forecaster(read_matches(spark, source), model, kind)


def _forecast(
    spark: SparkSession, source: str, fixtures: str, model: str, folder: str
) -> None:
    modelling.forecast_draws(
        read_fixtures(spark, fixtures), read_matches(spark, source), model, folder
    )


def _stream_files(
    spark: SparkSession, source: str, folder: str, every: str | None, batch_files: int
) -> None:
    start_unified_table_stream(
        watch_season_files(spark, source, batch_files), folder, every
    ).finish()


def _make_stream_command(
    start_stream: Callable[..., RunningJob],
    read_table: Callable[[SparkSession, str], DataFrame] | None = None,
):
    """Build the command for a streaming job that consumes the result feed and, optionally, a static table."""

    def job(
        spark: SparkSession,
        inbox: str,
        folder: str,
        every: str | None,
        batch_files: int,
        source: str = "",
    ):
        static_dfs = [read_table(spark, source)] if read_table else []
        start_stream(
            read_result_feed(spark, inbox, batch_files), *static_dfs, folder, every
        ).finish()

    return job


# Command name -> (job, positional arguments, options, description).
_COMMANDS: dict[str, tuple[Callable, str, str, str]] = {
    "run": (
        run_stages,
        "raw output",
        "--start --csv --source-names",
        "take season files through every stage",
    ),
    "refresh": (
        refresh_processed,
        "raw output",
        "",
        "rerun after season files have changed, and report what did",
    ),
    "unify": (
        unify_files,
        "source target",
        "",
        "unify a tree of season CSV files into one table",
    ),
    "clean": (clean_table, "source target", "", "clean the unified table"),
    "engineer": (
        engineer_tables,
        "source full_target lite_target",
        "--windows",
        "build both feature tables",
    ),
    "impute": (
        impute_table,
        "source folder",
        "",
        "fill the feature table's gaps and add stamped snapshots",
    ),
    "publish": (
        publish_processed,
        "cleaned features output",
        "--csv --source-names",
        "publish both processed tables",
    ),
    "publish-snapshots": (
        publish_snapshots,
        "folder output",
        "--csv",
        "publish the newest snapshots",
    ),
    "publish-lite": (
        publish_lite_variants,
        "cleaned output",
        "",
        "publish the imputed and the filtered lite table",
    ),
    "analyse": (
        _analyse,
        "source folder",
        "--csv",
        "write the draw-rate and correlation reports",
    ),
    "export": (_export, "source target", "", "export matches as CSV in date order"),
    "extract": (
        _extract,
        "source team season folder",
        "",
        "export one team's season with all features",
    ),
    "evaluate": (
        _evaluate,
        "source folder",
        "--kind",
        "train a draw model on earlier matches, test it on later ones",
    ),
    "backtest": (
        _backtest,
        "source folder",
        "--kind",
        "retrain each July and report the next year's weekly picks",
    ),
    "tune": (
        _tune,
        "source folder",
        "",
        "compare the kinds of model and save the most precise",
    ),
    "ablate": (
        _ablate,
        "source target",
        "",
        "refit the draw model without each family of features",
    ),
    "train": (
        _train,
        "source model",
        "--kind",
        "train a draw model on all matches and save it",
    ),
    "forecast": (
        _forecast,
        "source fixtures model folder",
        "",
        "score fixtures and pick each week's likeliest draws",
    ),
    "update": (
        apply_updates,
        "source messages folder",
        "",
        "merge result messages and refresh the lite table",
    ),
}

# Stream name -> (job, positional arguments, description). All streaming jobs take the same options.
_STREAMS = {
    "files": (_stream_files, "source folder", "add season files to the unified table"),
    "results": (
        _make_stream_command(start_current_results_stream),
        "inbox folder",
        "keep each match's current result",
    ),
    "form": (
        _make_stream_command(start_team_form_stream, read_matches),
        "inbox source folder",
        "keep each team's form",
    ),
    "rates": (
        _make_stream_command(start_weekly_draw_rates_stream),
        "inbox folder",
        "keep weekly draw rates",
    ),
    "picks": (
        _make_stream_command(start_scoreboard_stream, read_fixtures),
        "inbox source folder",
        "settle the picks among fixtures",
    ),
}
_COMMANDS |= {
    f"follow-{name}": (
        job,
        arguments,
        "--every --batch-files",
        f"{description} as input arrives",
    )
    for name, (job, arguments, description) in _STREAMS.items()
}

_OPTIONS = {
    "--start": {
        "choices": STAGES,
        "help": "the stage to start from; by default the first that is out of date",
    },
    "--windows": {
        "type": int,
        "nargs": "+",
        "default": [FORM_MATCHES],
        "help": "sizes of the moving averages",
    },
    "--csv": {
        "dest": "suffix",
        "action": "store_const",
        "const": ".csv",
        "default": "",
        "help": "write CSV",
    },
    "--source-names": {
        "action": "store_true",
        "help": "name the columns as the season files do",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes'; by default catch up and end"
    },
    "--batch-files": {
        "type": int,
        "default": 1000,
        "help": "how many Parquet files one batch takes",
    },
    "--kind": {"choices": KINDS, "default": KINDS[0], "help": "the kind of model"},
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchline",
        description="Locations ending in .csv are CSV, others Parquet.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments, options, description) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(job=job)
        for argument in (*arguments.split(), *options.split()):
            subparser.add_argument(argument, **_OPTIONS.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = vars(_parser().parse_args(argv))
    try:
        args.pop("job")(build_session(), **args)
    except TouchlineError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    sys.exit(main())
