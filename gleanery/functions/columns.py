"""Helpers for naming columns and evaluating expensive expressions only once."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, inline, struct, transform


def column_named(name: str) -> Column:
    """Reference a top-level column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it no longer collides with a column in any of the DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_columns_evaluated_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Predicate pushdown inlines a projected expression into the filter, which would parse or decrypt a value
    again for every predicate that references it. The optimizer does not inline a generator's output.
    """
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` as an expression that evaluates ``value`` once, however often it is referenced."""
    return get(transform(array(value), func), 0)
