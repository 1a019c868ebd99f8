"""Coalesce odds from multiple bookmakers into a single price per outcome.

Each outcome uses the first bookmaker with a non-null price, so one match can mix bookmakers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, inline, row_number

from touchline.frames.columns import ensure_columns, cast_columns
from touchline.frames.ordering import top_n_per_group
from touchline.functions.ratios import percent
from touchline.schema import BOOKMAKERS, ODDS, RESULTS

ODDS_SOURCES = tuple(f"odds_source_{outcome.lower()}" for outcome in RESULTS)


def price_columns(outcome: str, bookmakers: Sequence[str] = BOOKMAKERS) -> list[str]:
    """Return the bookmaker column names for an outcome, in priority order."""
    return [f"{bookmaker}{outcome.lower()}" for bookmaker in bookmakers]


def _price_types(bookmakers: Sequence[str]) -> dict[str, str]:
    return {
        name: "double"
        for outcome in RESULTS
        for name in price_columns(outcome, bookmakers)
    }


def _with_prices(matches: DataFrame, bookmakers: Sequence[str]) -> DataFrame:
    return ensure_columns(
        cast_columns(matches, _price_types(bookmakers)), _price_types(bookmakers)
    )


def _odds_source_sql(columns: Sequence[str]) -> str:
    return (
        "CASE "
        + " ".join(f"WHEN {name} IS NOT NULL THEN '{name}'" for name in columns)
        + " END"
    )


def merge_odds(
    matches: DataFrame, bookmakers: Sequence[str] = BOOKMAKERS, sources: bool = False
) -> DataFrame:
    """Replace the bookmaker columns with three coalesced odds. ``sources`` also records each one's source column."""
    merged_columns: dict[str, Column] = {}
    for outcome, odds_col, source_col in zip(RESULTS, ODDS, ODDS_SOURCES):
        columns = price_columns(outcome, bookmakers)
        merged_columns[odds_col] = coalesce(*columns)
        if sources:
            merged_columns[source_col] = expr(_odds_source_sql(columns))
    return (
        _with_prices(matches, bookmakers)
        .withColumns(merged_columns)
        .drop(*_price_types(bookmakers))
    )


def merged_odds_coverage(merged_df: DataFrame) -> DataFrame:
    """Return a single row with the non-null fraction of each of the three odds columns."""
    return merged_df.selectExpr(
        *[f"try_divide(count({odds_col}), count(*)) AS {odds_col}" for odds_col in ODDS]
    )


def odds_coverage(
    matches: DataFrame, bookmakers: Sequence[str] = BOOKMAKERS
) -> DataFrame:
    """Report missing and supplied row counts per outcome and bookmaker, along with the coverage after merging."""
    struct_exprs = []
    for outcome in RESULTS:
        columns = price_columns(outcome, bookmakers)
        struct_exprs += [
            f"""struct('{outcome}' AS outcome, '{bookmaker}' AS bookmaker, {preference} AS preference,
                count_if({name} IS NULL) AS rows_missing,
                count_if({_odds_source_sql(columns)} = '{name}') AS rows_supplied)"""
            for preference, (bookmaker, name) in enumerate(zip(bookmakers, columns))
        ]
    totals_df = _with_prices(matches, bookmakers).selectExpr(
        "count(*) AS rows", f"array({', '.join(struct_exprs)}) AS entries"
    )
    outcome = Window.partitionBy("outcome")
    covered_rows = F.sum("rows_supplied").over(outcome)
    return totals_df.select("rows", inline("entries")).select(
        "outcome",
        "bookmaker",
        "rows_missing",
        "rows_supplied",
        row_number()
        .over(outcome.orderBy(desc("rows_supplied"), "preference"))
        .alias("source_rank"),
        (col("rows") - covered_rows).alias("merged_missing"),
        percent(covered_rows, "rows").alias("coverage_pct"),
    )


def fallback_preview(
    matches: DataFrame, limit: int = 10, bookmakers: Sequence[str] = BOOKMAKERS
) -> DataFrame:
    """Return the first ``limit`` matches per outcome whose odds come from a fallback bookmaker."""
    preferred_cols = {
        outcome: price_columns(outcome, bookmakers)[0] for outcome in RESULTS
    }
    pre_merge_df = matches.withColumns(
        {f"_before_{outcome}": col(name) for outcome, name in preferred_cols.items()}
    )
    structs_sql = ", ".join(
        f"struct('{outcome}' AS outcome, _before_{outcome} AS cell_before,"
        f" {odds_col} AS odds_after, {source_col} AS odds_source)"
        for outcome, odds_col, source_col in zip(RESULTS, ODDS, ODDS_SOURCES)
    )
    context_cols = (
        "row_id",
        "season",
        "competition",
        "match_date",
        "home_team",
        "away_team",
    )
    outcomes_df = merge_odds(pre_merge_df, bookmakers, sources=True).selectExpr(
        *context_cols, f"inline(array({structs_sql}))"
    )
    fallback_df = outcomes_df.filter(~col("odds_source").isin(*preferred_cols.values()))
    preview_df = top_n_per_group(
        fallback_df, ["outcome"], ["row_id"], limit, "preview_no"
    )
    return preview_df.select(
        "outcome",
        "preview_no",
        *context_cols,
        "cell_before",
        "odds_after",
        "odds_source",
    )
