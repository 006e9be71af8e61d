"""Deduplicate rows by key using partial aggregation, which is robust to key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], agg_func: str, order: str
) -> DataFrame:
    # The order has no ties, so all columns come from the same row. Fixed-width columns can then use hash aggregation.
    agg_exprs = [
        expr(f"{agg_func}(`{name}`, {order}) AS `{name}`")
        for name in rows.columns
        if name not in key
    ]
    return rows.groupBy(*key).agg(*agg_exprs).select(rows.columns)


def earliest_per_key(
    rows: DataFrame, key: Sequence[str], order: str = "seq"
) -> DataFrame:
    """Return the row with the lowest ``order`` for each key. ``order`` must be unique within a key."""
    return _deduplicate_by_key(rows, key, "min_by", order)


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: str = "seq"
) -> DataFrame:
    """Return the row with the highest ``order`` for each key. ``order`` must be unique within a key."""
    return _deduplicate_by_key(rows, key, "max_by", order)
