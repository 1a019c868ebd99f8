"""Plan-time helpers for validating, adding, casting and deriving DataFrame columns."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from touchline.errors import MissingColumnError
from touchline.functions.dates import parse_date
from touchline.functions.text import parse_count, parse_number, quote_identifier

# Per-column parsing allows column pruning, but above this limit the generated code is too large for the JVM to compile.
_MAX_COLUMNS_PARSED_SINGLY = 16


def require_columns(df: DataFrame, names: Iterable[str], table_label: str) -> None:
    """Raise ``MissingColumnError`` listing any required columns that are missing."""
    existing_columns = set(df.columns)
    if missing := [name for name in names if name not in existing_columns]:
        raise MissingColumnError(
            f"{table_label} lacks the columns: {', '.join(missing)}"
        )


def ensure_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add each missing column as a typed null column."""
    existing_columns = set(df.columns)
    null_exprs = {
        name: f"CAST(NULL AS {data_type})"
        for name, data_type in types.items()
        if name not in existing_columns
    }
    return with_sql_columns(df, null_exprs)


def with_sql_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    if not exprs:
        return df
    aliased_exprs = {
        name: f"{expr} AS {quote_identifier(name)}" for name, expr in exprs.items()
    }
    if aliased_exprs.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *aliased_exprs.values())
    return df.selectExpr(
        *(
            {name: quote_identifier(name) for name in df.columns} | aliased_exprs
        ).values()
    )


def posexplode_sql(array_expr: str, alias: str) -> str:
    """Return SQL that explodes a non-empty array built from many columns into ``place`` and the aliased element.

    With an inner explode, Spark would infer a filter on the array size and push it down through the
    column definitions, each of which doubles the planning time.
    """
    return f"posexplode_outer({array_expr}) AS (place, {alias})"


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _get_parser(data_type: str) -> Callable[[Column], Column]:
    match data_type:
        case "date":
            return parse_date
        case "double":
            return parse_number
        case "int" | "bigint":
            return lambda column: parse_count(column, data_type)
        case _:
            return lambda column: column.try_cast(data_type)


def _parse_columns_as_arrays(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    for data_type in dict.fromkeys(types.values()):
        names = [
            name for name, declared_type in types.items() if declared_type == data_type
        ]
        parsed_array = transform(
            array(*map(quote_identifier, names)), _get_parser(data_type)
        )
        element_exprs = {name: f"_values[{index}]" for index, name in enumerate(names)}
        df = with_sql_columns(
            df.withColumn("_values", parsed_array), element_exprs
        ).drop("_values")
    return df


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast existing columns to their declared types. Unparseable strings become null."""
    mismatched = {
        name: actual_type
        for name, actual_type in df.dtypes
        if types.get(name, actual_type) != actual_type
    }
    string_casts = {
        name: types[name]
        for name, actual_type in mismatched.items()
        if actual_type == "string"
    }
    df = with_sql_columns(
        df,
        {
            name: f"try_cast({quote_identifier(name)} AS {types[name]})"
            for name in mismatched.keys() - string_casts
        },
    )
    if len(string_casts) > _MAX_COLUMNS_PARSED_SINGLY:
        return _parse_columns_as_arrays(df, string_casts)
    parsed_columns = {
        name: _get_parser(data_type)(col(quote_identifier(name)))
        for name, data_type in string_casts.items()
    }
    return df.withColumns(parsed_columns) if parsed_columns else df


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame. Using Arrow embeds it in the plan, with a known size and no Python task."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
