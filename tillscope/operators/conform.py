"""Cast incoming rows to a table's declared schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    col,
    concat_ws,
    format_string,
    length,
    when,
)

from tillscope.functions.parsing import parse_as_type
from tillscope.sources.schemas import SchemaMismatch, Table


def _build_casts(df: DataFrame, table: Table) -> dict[str, Column]:
    """Build casts for columns that need a type or length check. Invalid values become null."""
    missing = [name for name in table.columns if name not in df.columns]
    if missing:
        raise SchemaMismatch(f"rows for {table.name} lack {', '.join(missing)}")
    casts = {}
    for field in table.schema:
        name, text = field.name, col(field.name).cast("string")
        if name in table.max_lengths:
            casts[name] = when(length(text) <= table.max_lengths[name], text)
        elif df.schema[name].dataType != field.dataType:
            casts[name] = parse_as_type(text, field.dataType)
    return casts


def _invalid_column_names(casts: Mapping[str, Column]) -> Column:
    invalid_columns = [
        when(col(name).isNotNull() & converted.isNull(), name)
        for name, converted in casts.items()
    ]
    return concat_ws(",", *invalid_columns)


def bad_columns(df: DataFrame, table: Table) -> Column:
    """Return a row's invalid column names, comma-separated, or empty if none. Nulls are valid."""
    return _invalid_column_names(_build_casts(df, table))


def conform(df: DataFrame, table: Table, strict: bool = False) -> DataFrame:
    """Cast the table's columns and add `bad_columns`. Other columns pass through unchanged.

    Invalid values become null and are never truncated. With `strict`, they fail the job instead.
    """
    casts = _build_casts(df, table)
    # Use temporary columns so each value is parsed once even though it is referenced twice.
    parsed = df.withColumns({f"_typed_{name}": value for name, value in casts.items()})
    typed = {name: col(f"_typed_{name}") for name in casts}
    invalid_columns = _invalid_column_names(typed)
    if strict:
        message = format_string(
            f"{table.name} row %s has misfit %s", table.key, invalid_columns
        )
        parsed = parsed.filter(assert_true(invalid_columns == "", message).isNull())
    return parsed.withColumns({**typed, "bad_columns": invalid_columns}).drop(
        *typed.values()
    )


def cast_to_schema(df: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    """Select the table's columns, cast to their declared types for storage, plus `extra_cols`."""
    return df.withColumns(_build_casts(df, table)).select(*table.columns, *extra_cols)
