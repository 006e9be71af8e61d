import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from gleanery.session import run_concurrently
from gleanery.sinks.kafka import to_kafka_records
from gleanery.sinks.logs import BatchLog
from gleanery.sinks.merged_table import MergedTable
from gleanery.sinks.publish import publish
from gleanery.sources.kafka import to_record_messages
from gleanery.storage import materialize, scratch_scope, get_shared_folder
from tests.support import assert_same_rows, create_dataframe, get_physical_plan


def get_input_directory(rows):
    return Path(urlparse(rows.inputFiles()[0]).path).parent


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_dir = get_input_directory(materialize(spark.range(1)))
    with scratch_scope(spark):
        (scoped_dir,) = run_concurrently(
            spark, [lambda: get_input_directory(materialize(spark.range(1)))]
        )
        assert scoped_dir.exists() and scoped_dir.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert outer_dir.exists() and not scoped_dir.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:///work/"},
                sparkContext=spark_context,
            )
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_publish_does_not_overwrite_completed_output(spark, folder):
    first = publish(spark.range(3), folder, counts={"total": F.sum("id")})
    second = publish(spark.range(9), folder)
    assert first.counts == second.counts == {"rows": 3, "total": 3}
    assert second.rows.count() == 3


def test_publish_does_not_modify_unmanaged_directory(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        publish(spark.range(3), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["precious.txt"]


def test_publish_rejects_unsupported_format(spark, folder):
    with pytest.raises(ValueError, match="parquet"):
        publish(spark.range(1), folder, "xlsx")


def test_batch_log_append_is_idempotent(spark, folder):
    log = BatchLog(spark, folder, "id bigint")
    assert log.read().count() == 0
    for batch_id in (0, 1, 1):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(log.read(), [(0,), (1,)])


AMOUNTS_SCHEMA = "key int, amount bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_merged_table_ignores_replays_and_retains_layers_from_previous_runs(
    spark, folder
):
    for version in range(5):
        table = MergedTable(spark, folder, AMOUNTS_SCHEMA, add_up)
        assert table.version == version - 1
        for _ in range(2):
            table.merge(
                create_dataframe(
                    spark, [(-1, 1), (-1, 1), (version, 1)], AMOUNTS_SCHEMA
                ),
                version,
            )
        assert_same_rows(
            table.read(),
            [(-1, 2 * version + 2), *((key, 1) for key in range(version + 1))],
        )
    assert len(table.superseded()) == 3 and all(
        Path(path).exists() for path in table.superseded()
    )
    assert_same_rows(
        spark.read.parquet(table.compact()), [(-1, 10), *((key, 1) for key in range(5))]
    )
    assert (table.version, table.read().count()) == (4, 6)


def test_repeated_merges_have_bounded_write_and_space_amplification(spark, folder):
    table = MergedTable(spark, folder, AMOUNTS_SCHEMA, add_up, sorted_by="key")
    written_counts = {}
    for version in range(34):
        table.merge(create_dataframe(spark, [(version, 1)], AMOUNTS_SCHEMA))
        retained_counts = {
            path: json.loads(path.read_text())["counts"]["rows"]
            for path in Path(folder).glob("*/_manifest.json")
        }
        written_counts |= retained_counts
        assert (
            sum(retained_counts.values()) <= 2 * (version + 1)
            and len(retained_counts) <= 8
        )
    assert sum(written_counts.values()) <= 3 * 34
    matched_df = table.matching(
        create_dataframe(spark, [(3, 0), (3, 0), (33, 0), (99, 0)], AMOUNTS_SCHEMA)
    )
    assert_same_rows(matched_df, [(3, 1), (33, 1)])
    assert "GreaterThanOrEqual(key," in get_physical_plan(matched_df)


def test_messages_round_trip_through_kafka_records(spark):
    timestamp = datetime(2025, 1, 1)
    producer_df = to_kafka_records(
        create_dataframe(spark, [("job", '{"é":1}')], "job_id string, message string")
    )
    consumer_df = producer_df.withColumns(
        {
            "topic": lit("T"),
            "partition": lit(3),
            "offset": expr("2L"),
            "timestamp": lit(timestamp),
        }
    )
    assert_same_rows(
        to_record_messages(consumer_df),
        [(2 * 2**16 + 3, "job", "T", timestamp, '{"é":1}')],
    )
