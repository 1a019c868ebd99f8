"""Batch job for the exploratory analysis of draws."""

from functools import partial

from pyspark.sql import DataFrame

from touchline.frames.columns import numeric_columns, require_columns
from touchline.frames.profiling import require_no_nulls
from touchline.operators import draw_rates
from touchline.operators.correlations import (
    TOP_DRAW_FEATURES,
    TOP_WIN_FEATURES,
    FeatureCorrelations,
)
from touchline.operators.imputation import fill_for_analysis
from touchline.session import run_concurrently
from touchline.sources.tables import write_table


def analyse_draws(
    processed: DataFrame, output_dir: str, suffix: str = ""
) -> dict[str, DataFrame]:
    """Write the draw-rate and correlation reports for a processed table, and return them keyed by name.

    The input is evaluated only once, so it does not need to be materialized.
    """
    require_columns(processed, ["ftr", *draw_rates.REPORT_KEYS], "The processed table")
    imputed = fill_for_analysis(processed)
    string_columns = [
        name for name, data_type in imputed.dtypes if data_type == "string"
    ]
    require_no_nulls(
        imputed, "The filled table", [*numeric_columns(imputed), *string_columns]
    )

    correlations = FeatureCorrelations(imputed, keep=["ftr", *draw_rates.REPORT_KEYS])
    match_results = correlations.kept
    report_builders = {
        "overview": lambda: draw_rates.results_overview(match_results),
        "result_distribution": lambda: draw_rates.result_distribution(match_results),
        "draw_rate_by_div": lambda: draw_rates.highest_draw_rates(
            match_results, "div_code"
        ),
        "draw_rate_by_competition": lambda: draw_rates.highest_draw_rates(
            match_results, "competition"
        ),
        "draw_rate_by_season": lambda: draw_rates.draw_rates_by_season(match_results),
        "draw_rate_trend": lambda: draw_rates.draw_rates_by_season(
            match_results, ["competition"]
        ),
        "draw_correlations": lambda: correlations.strongest(["D"], TOP_DRAW_FEATURES),
        "win_correlations": lambda: correlations.strongest(
            ["H", "A"], TOP_WIN_FEATURES
        ),
        "top_feature_correlations": correlations.among_draw_features,
    }

    def write_report(name: str) -> DataFrame:
        return write_table(report_builders[name](), f"{output_dir}/{name}{suffix}")

    return dict(
        zip(
            report_builders,
            run_concurrently(
                imputed.sparkSession,
                *[partial(write_report, name) for name in report_builders],
            ),
        )
    )
