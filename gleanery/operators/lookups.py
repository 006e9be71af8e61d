"""Look up array elements, which can't serve directly as join keys, in a table of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    collect_list,
    explode,
    flatten,
    map_entries,
    map_from_entries,
    struct,
)

from gleanery.functions.columns import unique_column_name
from gleanery.operators.skew import salted_join_lookup


def with_lookup_entries(
    df: DataFrame, keys: Column, lookup_table: DataFrame, map_col: str
) -> DataFrame:
    """Look up each row's array of ``keys`` in a key-value table and merge the matches into the map ``map_col``."""
    keys_col = unique_column_name("needs", df)
    matches_col = unique_column_name("found", df)
    keyed = df.withColumn(keys_col, array_distinct(array_compact(keys)))
    exploded_keys = (
        keyed.select(keys_col).distinct().withColumn("key", explode(keys_col))
    )
    matches = salted_join_lookup(
        exploded_keys, lookup_table.toDF("key", "value"), "key", spread_by=keys_col
    )
    entries = matches.groupBy(keys_col).agg(
        collect_list(struct("key", "value")).alias(matches_col)
    )
    joined = salted_join_lookup(
        keyed, entries, keys_col, spread_by=struct(df["*"]).cast("string"), how="left"
    )
    existing_entries = [map_entries(map_col)] if map_col in df.columns else []
    merged_entries = array_distinct(
        flatten(array_compact(array(matches_col, *existing_entries)))
    )
    return joined.withColumn(map_col, map_from_entries(merged_entries)).drop(
        keys_col, matches_col
    )
