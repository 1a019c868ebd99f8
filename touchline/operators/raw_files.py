"""Parse raw season files into records, using each file's own encoding and header.

Each file is loaded as one row, so lines are counted and numbered without a shuffle, and a single scan
handles any number of files. Every non-blank line is a record and the first is the header. Records with
more fields than the header are dropped; shorter ones are padded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    count_if,
    expr,
    get,
    inline,
    length,
    lit,
    md5,
    nullif,
    posexplode,
    posexplode_outer,
    size,
    split,
    split_part,
    struct,
    transform,
    when,
)

from touchline.frames.columns import create_local_df
from touchline.frames.joins import union_all
from touchline.frames.ordering import number_rows, with_running_totals
from touchline.functions.csv_lines import field_count, split_fields
from touchline.functions.dates import season_from_file_name, season_start_year
from touchline.functions.text import is_blank, parse_number
from touchline.schema import IDENTIFYING_HEADERS, XG_HEADERS

# Matches competition/division/name.csv, excluding hidden files and directories.
INPUT_PATH_PATTERN = r"^(?:(?!\.)[^/]*/){2}(?!\.)[^/]*\.csv\z"

# Strings that represent a missing value in the source files.
NULL_VALUES = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null")

# Headers expected by the feature stage.
EXPECTED_HEADERS = (
    "Div",
    "Date",
    "HomeTeam",
    "AwayTeam",
    "FTHG",
    "FTAG",
    "FTR",
    "HR",
    "HY",
    "AR",
    "AY",
)

PATH_COLUMNS = ("season", "division", "competition")
PATH_HEADERS = tuple(IDENTIFYING_HEADERS[name] for name in PATH_COLUMNS)
LEADING_HEADERS = tuple(
    header for header in IDENTIFYING_HEADERS.values() if header not in PATH_HEADERS
)


def is_input() -> Column:
    """Check whether ``file_path`` matches the season file pattern. File contents are not inspected."""
    return col("file_path").rlike(INPUT_PATH_PATTERN)


def _path_columns() -> dict[str, Column]:
    competition, division, file_name = (
        split_part("file_path", lit("/"), lit(position)) for position in (1, 2, 3)
    )
    return {
        "competition": competition,
        "division": division,
        "season": season_from_file_name(file_name),
    }


def describe_paths(files: DataFrame) -> DataFrame:
    """Return each file's size and ``is_input`` flag, plus the metadata parsed from the paths of input files."""
    path_columns = _path_columns()
    path_columns["start_year"] = season_start_year(path_columns["season"])
    return files.select(
        "file_path",
        is_input().alias("is_input"),
        *[when(is_input(), value).alias(name) for name, value in path_columns.items()],
        length("file_bytes").cast("bigint").alias("size_bytes"),
    )


def build_file_manifest(files: DataFrame) -> DataFrame:
    """Return each input file's path and its MD5 checksum as ``content``."""
    return files.filter(is_input()).select(
        "file_path", md5("file_bytes").alias("content")
    )


def decode(files: DataFrame) -> DataFrame:
    """Decode input files as UTF-8, stripping any byte order mark. Invalid UTF-8 falls back to Latin-1."""
    inputs = files.filter(is_input()).withColumn(
        "_is_utf8", expr("is_valid_utf8(string(file_bytes))")
    )
    return inputs.selectExpr(
        "file_path",
        "IF(_is_utf8, 'utf-8', 'latin-1') AS encoding",
        "_is_utf8 AND startswith(file_bytes, X'EFBBBF') AS had_bom",
        "IF(_is_utf8, string(substr(file_bytes, IF(had_bom, 4, 1))), decode(file_bytes, 'ISO-8859-1')) AS file_text",
    )


def split_lines(files: DataFrame) -> DataFrame:
    """Split each input file into its ``header`` and data ``lines``, and add its path metadata.

    Blank header names and repeats of an earlier name become null, so each name maps to exactly one
    position. A file with no non-blank lines has an empty header.
    """
    non_blank_lines = F.filter(
        split("file_text", r"\r?\n"), lambda line: ~is_blank(line)
    )
    file_lines = decode(files).select("file_path", non_blank_lines.alias("_lines"))
    file_lines = file_lines.withColumn(
        "_names", coalesce(split_fields(get("_lines", 0)), array())
    )

    def null_if_blank_or_duplicate(name: Column, index: Column) -> Column:
        return when(
            ~is_blank(name) & (array_position("_names", name) == index + 1), name
        )

    file_struct = struct(
        transform("_names", null_if_blank_or_duplicate).alias("header"),
        F.slice("_lines", 2, size("_lines")).alias("lines"),
        *[value.alias(name) for name, value in _path_columns().items()],
    )
    # Use a generator so these columns are evaluated once per file instead of inside every per-line expression.
    return file_lines.select("file_path", inline(array(file_struct)))


def _valid_lines() -> Column:
    return F.filter("lines", lambda line: field_count(line) <= size("header"))


def _parse_fields(file_lines: DataFrame, empty_files: bool = False) -> DataFrame:
    """Explode :func:`split_lines` output into one row per valid record, with a 1-based ``row_no`` and ``fields``."""
    explode = posexplode_outer if empty_files else posexplode
    lines = file_lines.select("*", explode(_valid_lines()).alias("_index", "_line"))
    parsed = lines.withColumns(
        {"row_no": col("_index") + 1, "fields": split_fields(col("_line"))}
    )
    return parsed.drop("lines", "_index", "_line")


def _has_value(field: Column) -> Column:
    return ~field.isin(*NULL_VALUES)


def parse_records(file_lines: DataFrame) -> DataFrame:
    """Parse :func:`split_lines` output into one row per valid record, with a 1-based ``row_no`` and ``cells``.

    Cells are aligned with the header. Missing values and cells under a blank or duplicate header are null.
    """

    def clean_cell(field: Column, index: Column) -> Column:
        return when(get("header", index).isNotNull() & _has_value(field), field)

    return (
        _parse_fields(file_lines)
        .withColumn("cells", transform("fields", clean_cell))
        .drop("fields")
    )


def _unpivot_fields(records: DataFrame) -> DataFrame:
    """Unpivot :func:`_parse_fields` output to one row per record and non-null header, with the value in ``cell_text``."""
    exploded = records.select(
        "*", posexplode("header").alias("_place", "column_name")
    ).filter("column_name IS NOT NULL")
    return exploded.select(
        "file_path", "row_no", "column_name", get("fields", "_place").alias("cell_text")
    )


def unpivot_cells(files: DataFrame) -> DataFrame:
    """Return one row per non-null cell, with its column name."""
    return _unpivot_fields(_parse_fields(split_lines(files))).filter(
        _has_value(col("cell_text"))
    )


def ingest_audit(files: DataFrame) -> DataFrame:
    """Report each input file's kept, padded and dropped record counts, and any missing expected headers."""
    file_stats = split_lines(files).withColumns(
        {
            "_widths": transform("lines", field_count),
            "missing_columns": array_join(
                array_except(lit(list(EXPECTED_HEADERS)), "header"), ","
            ),
        }
    )

    def count_lines_expr(comparison: str) -> str:
        return (
            f"bigint(size(filter(_widths, width -> width {comparison} size(header))))"
        )

    return file_stats.selectExpr(
        "file_path",
        "size(header) = 0 AS is_empty",
        "size(header) AS header_fields",
        f"{count_lines_expr('<=')} AS rows_kept",
        f"{count_lines_expr('<')} AS rows_padded",
        f"{count_lines_expr('>')} AS rows_dropped",
        "missing_columns",
    )


def column_catalog(files: DataFrame) -> DataFrame:
    """List each source column with its position in the unified table, its file count and its non-null row count."""
    cells = _unpivot_fields(_parse_fields(split_lines(files), empty_files=True)).select(
        "column_name",
        expr("coalesce(row_no, 1) = 1 AS opens_file"),
        _has_value(col("cell_text")).alias("is_filled"),
    )
    leading_columns = create_local_df(
        files.sparkSession, [(name,) for name in LEADING_HEADERS], "column_name string"
    )
    column_stats = (
        union_all([cells, leading_columns])
        .filter(~col("column_name").isin(*PATH_HEADERS))
        .groupBy("column_name")
        .agg(
            count_if("opens_file").alias("files"),
            count_if("is_filled").alias("filled_rows"),
        )
    )
    leading_position = nullif(
        array_position(lit(list(LEADING_HEADERS)), col("column_name")), lit(0)
    )
    numbered = number_rows(
        column_stats, [], [leading_position.asc_nulls_last(), "column_name"], "_place"
    )
    return numbered.selectExpr(
        "column_name",
        f"_place + {len(PATH_HEADERS)} AS column_no",
        "files",
        "filled_rows",
    )


def with_xg_sources(file_lines: DataFrame) -> DataFrame:
    """Add each side's xG source column to :func:`split_lines` output: the first known alias present in the header."""
    sources = {
        side: get(array_intersect(lit(list(aliases)), "header"), 0)
        for side, aliases in XG_HEADERS.items()
    }
    return file_lines.withColumns(
        {f"{side}_source": source for side, source in sources.items()}
    )


def xg_cell(side: str, cells_column: str) -> Column:
    """Return the record's cell for the side's xG source column. A null value never falls back to another alias."""
    return expr(f"get({cells_column}, int(array_position(header, {side}_source)) - 1)")


def extract_expected_goals(files: DataFrame) -> DataFrame:
    """Return each record's expected goals and the source columns they were read from."""
    xg_columns = [
        parse_number(xg_cell(side, "fields")).alias(f"{side}_xg") for side in XG_HEADERS
    ]
    records = _parse_fields(with_xg_sources(split_lines(files)))
    return records.select(
        "file_path", "row_no", *[f"{side}_source" for side in XG_HEADERS], *xg_columns
    )


def with_id_offsets(record_counts: DataFrame) -> DataFrame:
    """Add ``first_id``, the sum of ``records`` over all preceding files in ``file_path`` order."""
    running_totals = with_running_totals(record_counts, [], ["file_path"], ["records"])
    return running_totals.selectExpr(
        "file_path", "records", "records_so_far - records AS first_id"
    )


def match_ids(files: DataFrame) -> DataFrame:
    """Assign sequential 0-based IDs to valid records, ordered by path and line. Only one row per file is sorted."""
    record_counts = split_lines(files).select(
        "file_path", size(_valid_lines()).alias("records")
    )
    records = (
        with_id_offsets(record_counts)
        .filter("records > 0")
        .selectExpr("*", "explode(sequence(1, records)) AS row_no")
    )
    return records.selectExpr(
        "file_path", "row_no", "first_id + row_no - 1 AS match_id"
    )
