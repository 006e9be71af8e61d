import pytest
from pyspark.sql.functions import col, expr, repeat, spark_partition_id

from gleanery.operators import sieve, skew
from gleanery.operators.sieve import BloomFilter, left_join_with_bloom_filter
from gleanery.operators.skew import salted_join_groups, salted_join_lookup
from tests.support import (
    assert_same_rows,
    collect_as_dicts,
    create_dataframe,
    get_physical_plan,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows on one key and two smaller groups also large enough to be salted."""
    key_expr = "CASE WHEN id < 15000 THEN 0 WHEN id < 18000 THEN 1 WHEN id < 20000 THEN NULL ELSE id END AS key"
    return spark.range(30_000).selectExpr("id", key_expr)


@pytest.mark.parametrize("hot_keys", [1, 100])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_joins_match_unsalted_join_and_balance_partitions(
    many_partitions, monkeypatch, skewed, how, hot_keys
):
    monkeypatch.setattr(skew, "HOT_KEYS", hot_keys)
    counts_df = skewed.groupBy("key").count().filter("key < 25000")
    expected = collect_as_dicts(skewed.join(counts_df, "key", how))
    group_join_df = salted_join_groups(skewed, counts_df, "key", "count", "id", how)
    for joined_df in (
        group_join_df,
        salted_join_lookup(skewed, counts_df, "key", "id", how),
    ):
        assert_same_rows(joined_df, expected)
        assert (
            max(
                row["count"]
                for row in collect_as_dicts(
                    joined_df.groupBy(spark_partition_id()).count()
                )
            )
            < 9_000
        )


def test_duplicate_rows_are_distributed_across_partitions(spark, many_partitions):
    df = spark.range(0, 30_000, numPartitions=60).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = df.groupBy("key").count().selectExpr("key", "-key AS note", "count")
    expected = collect_as_dicts(df.selectExpr("key", "-key AS note"))
    for joined_df in (
        salted_join_groups(df, lookup_df, "key", "count", "key"),
        left_join_with_bloom_filter(df, col("key"), lookup_df, "note"),
    ):
        assert_same_rows(joined_df.select("key", "note"), expected)
        assert (
            max(
                row["count"]
                for row in collect_as_dicts(
                    joined_df.groupBy(spark_partition_id()).count()
                )
            )
            < 9_000
        )


def test_hot_keys_match_across_int_and_bigint(many_partitions, skewed):
    df = skewed.withColumn("key", col("key").cast("int"))
    counts_df = skewed.groupBy("key").count()
    assert_same_rows(
        salted_join_groups(df, counts_df, "key", "count", "id"),
        collect_as_dicts(df.join(counts_df, "key")),
    )


def test_key_hash_collisions_do_not_change_join_result(monkeypatch, skewed):
    monkeypatch.setattr(
        skew.SaltedRows,
        "_key_hash",
        lambda self, side: expr("coalesce(key % 500 div 2, 0)"),
    )
    counts_df = skewed.groupBy("key").count()
    assert_same_rows(
        salted_join_groups(skewed, counts_df, "key", "count", "id"),
        collect_as_dicts(skewed.join(counts_df, "key")),
    )


def test_long_hot_keys_are_not_broadcast_or_inlined_in_plan(many_partitions, skewed):
    df = skewed.withColumn("key", repeat(col("key").cast("string"), 200))
    joined_df = salted_join_groups(df, df.groupBy("key").count(), "key", "count", "id")
    assert "Broadcast" not in get_physical_plan(
        joined_df
    ) and "0" * 200 not in get_physical_plan(joined_df)
    assert joined_df.count() == 28_000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = BloomFilter(spark.range(0, 20_000, 4), "id").split(
        spark.range(20_000), "id"
    )
    assert unmatched_df.filter("id % 4 = 0").isEmpty()
    assert 5_000 <= candidates_df.count() == 20_000 - unmatched_df.count() < 5_050


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_bloom_filter_join_matches_left_join_regardless_of_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = create_dataframe(
        spark,
        [(key, "mine") for key in [None, 3, *range(200)]],
        "key bigint, passes string",
    )
    lookup_df = spark.range(0, 200, 3).selectExpr("id", "-id")
    expected = [
        (key, "mine", None if key is None or key % 3 else -key)
        for key in [None, 3, *range(200)]
    ]
    assert_same_rows(
        left_join_with_bloom_filter(df, col("key"), lookup_df, "note"), expected
    )
