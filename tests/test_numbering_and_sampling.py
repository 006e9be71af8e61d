from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gleanery.operators.numbering import add_row_numbers
from gleanery.operators.sampling import (
    take_first_rows,
    sample_random_rows,
    sample_by_worker_quota,
)
from tests.support import assert_same_rows


def test_row_numbers_match_window_function_when_group_spans_partitions(
    spark, many_partitions
):
    df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id % 500) AS source", "hash(id) % 50 AS position"
    )
    row_number = (
        F.row_number().over(Window.partitionBy("source").orderBy("position", "id")) - 1
    )
    assert_same_rows(
        add_row_numbers(df, ["source"], ["position", "id"], "place"),
        df.select("*", row_number).collect(),
    )


def test_skewed_group_is_numbered_across_multiple_tasks(spark, many_partitions):
    df = spark.range(40_000).selectExpr(
        "id", "IF(id % 10 = 0, id, -1) AS source", "0 AS position"
    )
    partition_files = add_row_numbers(
        df, ["source"], ["position", "id"], "place"
    ).inputFiles()
    assert max(pq.read_metadata(path).num_rows for path in partition_files) < 10_000


@pytest.mark.parametrize("size", [0, 7, 1000, 1001, 9000])
def test_take_first_rows(spark, many_partitions, size):
    shuffled_df = spark.range(5000).repartition(5)
    assert_same_rows(
        take_first_rows(shuffled_df, size, ["id"]),
        [(key,) for key in range(min(size, 5000))],
    )


@pytest.mark.parametrize("size", [1000, 1001])
def test_take_first_rows_limits_materialized_candidates(spark, size):
    candidate_files = take_first_rows(spark.range(500_000), size, ["id"]).inputFiles()
    assert (
        size
        <= sum(pq.read_metadata(path).num_rows for path in candidate_files)
        < 15 * size
    )


@pytest.mark.parametrize("size", [2, 14, 6002])
def test_worker_quotas_are_rounded_down_and_not_redistributed(spark, size):
    sample_df = sample_by_worker_quota(
        spark.range(-9, 9000).filter("id % 3 != 0 OR id < 0"), size, 3, "id"
    )
    keys_by_worker = [
        [key for key in range(-9, 9000) if key % 3 == worker and (worker or key < 0)]
        for worker in range(3)
    ]
    assert_same_rows(
        sample_df,
        [
            (key, key % 3)
            for worker_keys in keys_by_worker
            for key in worker_keys[: size // 3]
        ],
    )


def test_large_random_sample_has_exact_size_and_uniform_distribution(spark):
    sampled_ids = [
        row.id
        for row in sample_random_rows(
            spark.range(100_000), 10_000, ["id"], seed=1
        ).collect()
    ]
    assert len(set(sampled_ids)) == len(sampled_ids) == 10_000
    assert all(
        880 < count < 1120
        for count in Counter(key // 10_000 for key in sampled_ids).values()
    )
