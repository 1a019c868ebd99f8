"""Readers and writers for stage tables.

The path suffix determines the format: ``.csv`` is UTF-8 CSV with a header, ``.csv.gz`` is the same with gzip
compression, and anything else is Parquet.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
)

from touchline.errors import MissingInputError
from touchline.frames.checkpoints import stored
from touchline.frames.comparison import require_same_content
from touchline.frames.ordering import is_sorted, with_running_totals
from touchline.functions.text import quote_identifier
from touchline.schema import to_ddl
from touchline.sources.storage import (
    IN_PROGRESS_MARKER,
    child_names,
    exists,
    require_replaceable,
)

log = logging.getLogger(__name__)

# Quotes are escaped by doubling; whitespace and line breaks inside fields are preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_LINE_END = "\n"

# Higher compression levels are several times slower and barely reduce file size.
_GZIP = {"compression": "gzip", "zlib.compress.level": "FOUR"}
_ZSTD = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# A codec set explicitly on the session takes precedence.
_PARQUET_CODEC = "spark.sql.parquet.compression.codec"

# An ordered read needs one scan per file, and planning is too slow above this limit.
_MAX_ORDERED_READ_FILES = 400


def _is_gzip_csv(location: str) -> bool:
    return location.rstrip("/").endswith(".csv.gz")


def is_csv(location: str) -> bool:
    """Return whether the location has a plain or gzipped CSV suffix."""
    return location.rstrip("/").endswith(".csv") or _is_gzip_csv(location)


def _build_csv_reader(spark: SparkSession, location: str) -> DataFrameReader:
    """Build a CSV reader that keeps files splittable unless unbalanced quotes indicate a multiline field."""
    unbalanced_lines_df = spark.read.text(location).filter(
        """(length(value) - length(replace(value, '"'))) % 2 = 1"""
    )
    return spark.read.options(
        **_CSV_DIALECT, enforceSchema=False, multiLine=not unbalanced_lines_df.isEmpty()
    )


def read_table(
    spark: SparkSession, location: str, what: str = "input table"
) -> DataFrame:
    """Read a table, raising an error naming ``what`` if it is missing or incomplete. CSV columns stay strings."""
    if not exists(spark, location):
        raise MissingInputError(f"There is no {what} at {location}")
    if exists(spark, f"{location}/{IN_PROGRESS_MARKER}"):
        raise MissingInputError(f"The {what} at {location} is only half written")
    return (
        _build_csv_reader(spark, location).csv(location)
        if is_csv(location)
        else spark.read.parquet(location)
    )


def read_in_order(
    spark: SparkSession, location: str, keys: Sequence[str]
) -> DataFrame | None:
    """Read a Parquet table already sorted by ``keys``, preserving its order without a shuffle.

    Return None if there are too many files or the rows are not sorted in filename order. The caller must then sort.
    """
    file_names = sorted(child_names(spark, location, "[^_.]*"))
    if not 0 < len(file_names) <= _MAX_ORDERED_READ_FILES or not all(
        name.endswith(".parquet") for name in file_names
    ):
        return None
    reader = spark.read.schema(read_table(spark, location).schema)
    # A single scan of the folder would assign files to partitions by size, losing the order.
    dfs = [reader.parquet(f"{location}/{name}") for name in file_names]
    while len(dfs) > 1:
        dfs = [reduce(DataFrame.union, pair) for pair in batched(dfs, 2)]
    return dfs[0] if is_sorted(dfs[0], keys) else None


def read_typed_csv(
    spark: SparkSession, location: str, types: Mapping[str, str]
) -> DataFrame:
    """Read CSV written by :func:`write_table`, applying the declared types by header name."""
    # Set lineSep explicitly so carriage returns inside fields are not treated as line endings.
    reader = _build_csv_reader(spark, location).options(
        lineSep=_CSV_LINE_END, mode="FAILFAST"
    )
    header = reader.csv(location).columns
    return reader.schema(
        to_ddl({quote_identifier(name): types.get(name, "string") for name in header})
    ).csv(location)


def write_table(table: DataFrame, location: str, mode: str = "overwrite") -> DataFrame:
    """Write the table, overwriting by default, and read it back."""
    spark = table.sparkSession
    require_replaceable(spark, location)
    if is_csv(location):
        writer = table.write.options(
            **_CSV_DIALECT, lineSep=_CSV_LINE_END, emptyValue=""
        )
        writer.options(**(_GZIP if _is_gzip_csv(location) else {})).csv(
            location, mode=mode
        )
        written_df = read_typed_csv(spark, location, dict(table.dtypes))
    else:
        table.write.options(
            **({} if spark.conf.get(_PARQUET_CODEC, None) else _ZSTD)
        ).parquet(location, mode=mode)
        written_df = spark.read.schema(table.schema).parquet(location)
    log.info("Wrote %s", location)
    return written_df


def write_verified(
    table: DataFrame,
    location: str,
    sort_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Write with :func:`write_table` and raise unless the output has the same columns, rows and content.

    ``table`` is evaluated twice, but ``sort_fn`` is applied only for the write.
    """
    written_df = write_table(sort_fn(table) if sort_fn else table, location)
    if is_csv(location):
        expected_df = table.replace("", None)
        actual_df = written_df
    else:
        expected_df = table
        actual_df = read_table(table.sparkSession, location)
    require_same_content(expected_df, {f"The table at {location}": actual_df})
    return written_df


def with_file_position(csv_df: DataFrame, name: str) -> DataFrame:
    """Prepend a 1-based row number column to a CSV table, counting across its files in filename order.

    Tasks read each file split in order, so only the per-split row counts need to be sorted.
    """
    split_columns = {
        "_file": input_file_name(),
        "_first_byte": input_file_block_start(),
    }
    # The generated IDs depend on how files are assigned to tasks, so materialize them before using them twice.
    indexed_df = stored(
        csv_df.withColumns({**split_columns, "_serial": monotonically_increasing_id()}),
        "csv-rows",
    )
    splits_df = indexed_df.groupBy(*split_columns).agg(
        count("*").alias("size"), F.min("_serial").alias("first_serial")
    )
    offsets_df = with_running_totals(
        splits_df, [], list(split_columns), ["size"]
    ).selectExpr(*split_columns, "size_so_far - size - first_serial + 1 AS _offset")
    joined_df = indexed_df.join(
        stored(offsets_df, "file-offsets"), list(split_columns), "left"
    )
    return joined_df.selectExpr(
        f"_serial + _offset AS {name}", *map(quote_identifier, csv_df.columns)
    )
