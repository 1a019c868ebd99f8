"""Column profiling for any DataFrame: null counts, data types and distinct counts."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, inline, least, row_number

from touchline.errors import VerificationError
from touchline.frames.columns import with_sql_columns
from touchline.frames.distinct_values import COUNT_ENCODINGS, distinct_counts
from touchline.functions.ratios import percent
from touchline.functions.text import quote_identifier, sql_string

# A column is sparse if its null fraction is strictly greater than this threshold.
MAX_NULL_SHARE = 0.5

# 2^14 registers give a standard error of about 0.8% in distinct counts.
SKETCH_BITS = 14

_MAX_REPORTED_COLUMNS = 20

_NULL_FLAGS_PER_WORD = 30


def _aggregate_per_column(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None,
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Aggregate all columns in one pass, then unpivot to one row per group and column.

    Each aggregate is a SQL template with ``{0}`` as the column placeholder.
    """
    structs = []
    for column in columns or [name for name in df.columns if name not in keys]:
        metrics = ", ".join(
            f"{template.format(quote_identifier(column))} AS {name}"
            for name, template in aggregates.items()
        )
        structs.append(f"struct({sql_string(column)} AS column_name, {metrics})")
    wide_df = df.groupBy(*keys).agg(
        count("*").alias("row_count"), expr(f"array({', '.join(structs)}) AS _columns")
    )
    return wide_df.select(*keys, "row_count", inline("_columns")).withColumn(
        "nulls", expr("row_count - non_null")
    )


def null_counts(
    df: DataFrame, keys: Sequence[str] = (), columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``row_count``, ``non_null`` and ``nulls`` per group and ``column_name``. Blank strings are non-null."""
    return _aggregate_per_column(df, keys, columns, {"non_null": "count({0})"})


def null_bitmask_exprs(columns: Sequence[str], prefix: str) -> dict[str, str]:
    """Build SQL expressions that pack each row's null flags into integer bitmasks, which are cheap to group by."""
    mask_exprs = {}
    for mask_index, names in enumerate(batched(columns, _NULL_FLAGS_PER_WORD)):
        bit_exprs = (
            f"IF({quote_identifier(name)} IS NULL, {1 << bit}, 0)"
            for bit, name in enumerate(names)
        )
        mask_exprs[f"{prefix}_{mask_index}"] = " | ".join(bit_exprs)
    return mask_exprs


def unpack_null_bitmasks(masks: Iterable[str], num_columns: int) -> str:
    """Build a SQL expression that unpacks :func:`null_bitmask_exprs` masks into an array of ``num_columns`` booleans."""
    flag_exprs = [
        f"({mask} & {1 << bit}) > 0"
        for mask in masks
        for bit in range(_NULL_FLAGS_PER_WORD)
    ]
    return f"array({', '.join(flag_exprs[:num_columns])})"


def is_sparse(max_null_share: float = MAX_NULL_SHARE) -> Column:
    """Return a predicate on :func:`null_counts` output that matches columns above the null fraction threshold."""
    return col("nulls") > col("row_count") * max_null_share


def null_rates(
    df: DataFrame, keys: Sequence[str] = (), max_null_share: float = MAX_NULL_SHARE
) -> DataFrame:
    """Extend :func:`null_counts` with each column's null percentage, sparse flag and rank, and the group's total nulls."""
    window = Window.partitionBy(*keys)
    return null_counts(df, keys).withColumns(
        {
            "null_pct": percent(col("nulls"), "row_count", digits=None),
            "is_sparse": is_sparse(max_null_share),
            "null_rank": row_number().over(
                window.orderBy(desc("nulls"), "column_name")
            ),
            "total_nulls": F.sum("nulls").over(window),
        }
    )


def sparse_columns(
    df: DataFrame, max_null_share: float = MAX_NULL_SHARE
) -> dict[str, float]:
    """Return the null fraction of each sparse column, keyed by column name."""
    sparse_counts = null_counts(df).filter(is_sparse(max_null_share)).collect()
    return {row.column_name: row.nulls / row.row_count for row in sparse_counts}


def empty_columns(df: DataFrame, candidates: Sequence[str]) -> list[str]:
    """Return the candidate columns that exist in the DataFrame and have no non-null values."""
    existing_columns = [name for name in candidates if name in df.columns]
    counts = (
        null_counts(df, columns=existing_columns).collect() if existing_columns else []
    )
    return [row.column_name for row in counts if row.non_null == 0]


def require_no_nulls(
    df: DataFrame, description: str, columns: Sequence[str] | None = None
) -> None:
    """Raise ``VerificationError`` if the columns contain nulls, listing those with the most."""
    columns = df.columns if columns is None else columns
    # A filter can be pushed down and answered from Parquet statistics without scanning the values.
    if (
        not columns
        or df.filter(
            " OR ".join(f"{quote_identifier(name)} IS NULL" for name in columns)
        ).isEmpty()
    ):
        return
    counts_df = null_counts(df, columns=columns).filter("nulls > 0")
    violations = (
        counts_df.orderBy(desc("nulls"), "column_name")
        .limit(_MAX_REPORTED_COLUMNS)
        .collect()
    )
    raise VerificationError(
        f"{description} has nulls in "
        + ", ".join(f"{row.column_name} ({row.nulls})" for row in violations)
    )


def _distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted_df = df.selectExpr(
        f"posexplode(array({', '.join(map(quote_identifier, columns))})) AS (place, value)"
    )
    return (
        unpivoted_df.groupBy("place", "value")
        .count()
        .groupBy("place")
        .agg(
            expr("sum(IF(value IS NULL, 0, count)) AS non_null"),
            expr("sum(IF(value IS NULL, count, 0)) AS nulls"),
            count("value").alias("distinct_values"),
        )
        .withColumn(
            "column_name", expr(f"array({', '.join(map(sql_string, columns))})[place]")
        )
    )


def profile(df: DataFrame) -> DataFrame:
    """Return the data type, null statistics and exact distinct count of each column.

    Columns with a type in ``COUNT_ENCODINGS`` are counted in one pass. The rest are unpivoted by type and grouped
    by value. Both paths pre-aggregate before the shuffle, so a dominant value does not cause skew.
    """
    encodable_columns = []
    columns_by_type = defaultdict(list)
    for name, data_type in df.dtypes:
        (
            encodable_columns
            if data_type in COUNT_ENCODINGS
            else columns_by_type[data_type]
        ).append(name)
    count_dfs = [distinct_counts(df, encodable_columns)] if encodable_columns else []
    stats_df = reduce(
        DataFrame.unionByName,
        [
            *count_dfs,
            *[_distinct_counts(df, names) for names in columns_by_type.values()],
        ],
    )
    values_sql = ", ".join(
        f"({sql_string(name)}, {sql_string(data_type)})"
        for name, data_type in df.dtypes
    )
    schema_df = df.sparkSession.sql(
        f"VALUES {values_sql} AS declared(column_name, data_type)"
    )
    return (
        schema_df.join(stats_df, "column_name", "left")
        .fillna(0)
        .withColumn("null_pct", percent(col("nulls"), expr("nulls + non_null")))
        .select(
            "column_name",
            "data_type",
            "non_null",
            "nulls",
            "null_pct",
            "distinct_values",
        )
    )


def round_doubles(df: DataFrame) -> DataFrame:
    """Round double columns to nine decimal places so that floating-point error does not inflate distinct counts."""
    # The epsilon makes all ties round in the same direction. Large doubles lack the precision for nine decimals.
    template = "IF(abs({0}) < 1e7, rint(({0} + 1e-12) * 1e9) / 1e9, {0})"
    return with_sql_columns(
        df,
        {
            name: template.format(quote_identifier(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        },
    )


def approximate_profile(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return exact null counts and approximate distinct counts per group and column. Only HLL sketches are shuffled."""
    # Hash first so that the sketch accepts any data type and counts empty strings, which it would otherwise ignore.
    names = [name for name in df.columns if name not in keys]
    hashed_df = with_sql_columns(
        df,
        {
            name: f"nvl2({quote_identifier(name)}, xxhash64({quote_identifier(name)}), NULL)"
            for name in names
        },
    )
    estimate_template = f"hll_sketch_estimate(hll_sketch_agg({{0}}, {SKETCH_BITS}))"
    counts_df = _aggregate_per_column(
        hashed_df,
        keys,
        names,
        {"non_null": "count({0})", "estimate": estimate_template},
    )
    distinct_estimate = least("estimate", "non_null").alias("distinct_estimate")
    return counts_df.select(
        *keys, "column_name", "non_null", "nulls", distinct_estimate
    )
