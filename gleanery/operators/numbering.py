"""Row numbers and prefix sums within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from gleanery.functions.columns import column_named
from gleanery.storage import materialize


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add a 0-based row number per group as ``output_col``, by ascending ``order_cols`` and then ``tiebreakers``.

    ``row_number`` would sort a whole group in one task. Instead, rows are evenly range-partitioned, so a large
    group spans several partitions, and numbered within each partition. Only one offset per group and partition
    is then needed to turn those local numbers into row numbers.

    Spark collects a sample of ``group_cols`` and ``order_cols`` to find the range boundaries, so long values belong in
    ``tiebreakers``. Rows that differ only in those share a partition.
    """
    sort_key = [column_named(column) for column in (*group_cols, *order_cols)]
    partitioned = materialize(
        df.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key, *map(column_named, tiebreakers))
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    segments = partitioned.groupBy(*group_cols, "_range").agg(
        F.min("_serial").alias("_first"), count("*").alias("_size")
    )
    cumulative_size = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    # Wrapping the join key in a struct makes the join null-safe.
    segment_key = struct(*group_cols, "_range").alias("_run")
    offsets = segments.select(
        segment_key, (cumulative_size - expr("_size + _first")).alias("_shift")
    )
    numbered = (
        partitioned.select("*", segment_key)
        .join(offsets, "_run")
        .withColumn(output_col, expr("_serial + _shift"))
    )
    return numbered.drop("_run", "_range", "_serial", "_shift")


def add_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **weights: Column
) -> DataFrame:
    """Add an exclusive prefix sum per group for each of ``weights``, range-partitioned as in ``add_row_numbers``."""
    sort_key = [column_named(column) for column in (*group_cols, *order_cols)]
    partitioned = materialize(
        df.repartitionByRange(*sort_key).withColumns(
            {**weights, "_range": spark_partition_id()}
        )
    )
    segments = partitioned.groupBy(*group_cols, "_range").agg(
        *(F.sum(name).alias(name) for name in weights)
    )
    segment_window = Window.partitionBy(*group_cols).orderBy("_range")
    row_window = (
        Window.partitionBy("_run")
        .orderBy(*sort_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    segment_key = struct(*group_cols, "_range").alias("_run")
    offset = struct(
        *(
            (F.sum(name).over(segment_window) - col(name)).alias(name)
            for name in weights
        )
    )
    with_offsets = partitioned.select("*", segment_key).join(
        segments.select(segment_key, offset.alias("_shift")), "_run"
    )
    prefix_sums = {
        name: col("_shift")[name] + F.sum(name).over(row_window) - col(name)
        for name in weights
    }
    return with_offsets.withColumns(prefix_sums).drop("_run", "_range", "_shift")
