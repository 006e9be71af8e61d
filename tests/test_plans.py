"""Tests for physical plan properties that determine whether a job scales to large datasets."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from gleanery.jobs.drive_extraction import extract_drives
from gleanery.operators.keyring import Keyring
from gleanery.operators.nesting import nest_staff
from gleanery.queries import documents, loading, metadata, tasks, transformations
from gleanery.sources.files import stream_files
from gleanery.sources.stored_files import IndexedFileStore
from gleanery.sources.tables import SCHEMAS, read_table
from gleanery.streaming.routing import route_stream
from tests.support import (
    assert_same_rows,
    create_dataframe,
    get_physical_plan,
    write_parquet,
)


@pytest.fixture
def plan(spark, awkward):
    return lambda query: get_physical_plan(query(spark, awkward.folder))


def test_unused_nested_fields_are_pruned_from_scan(spark, plan):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    read_schema = re.search(
        "ReadSchema: (.*)", plan(transformations.transform_nested_lists)
    )[1]
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert (
        "addresses:array<struct<city:string,country:string>>" in read_schema
        and "pay_checks" not in read_schema
    )


@pytest.mark.parametrize(
    "query",
    [
        documents.extract_file_text,
        documents.scan_file_identifiers,
        documents.extract_html_text,
    ],
)
def test_python_udf_is_evaluated_once_per_document(plan, query):
    assert plan(query).count("ArrowEvalPython") == 1


def test_task_context_is_decrypted_and_parsed_once(plan):
    physical_plan = plan(tasks.open_task_contexts)
    assert (physical_plan.count("aesDecrypt"), physical_plan.count("from_json")) == (
        1,
        2,
    )


def test_queue_filter_is_pushed_down_to_scan(plan):
    assert "EqualTo(queue_name,status)" in plan(tasks.job_rollup)


def test_paychecks_are_limited_per_employee_before_shuffle(spark, awkward):
    table_names = ("employees", "employee_addresses", "addresses", "pay_checks")
    nested_df = nest_staff(
        *(read_table(spark, awkward.folder, name) for name in table_names)
    )
    assert re.search(r"WindowGroupLimit.*Partial", get_physical_plan(nested_df))


@pytest.fixture
def written_nodes(spark, monkeypatch):
    """Capture the plan node descriptions of every DataFrame written during the test.

    Return a function that lists the nodes of a given type that reference the ``content`` column.
    """
    nodes = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        formatted_plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        nodes.extend(re.split(r"(?m)^\(\d+\) ", formatted_plan)[1:])
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return lambda node_type: [
        node
        for node in nodes
        if node.startswith(node_type) and re.search(r"\bcontent#", node)
    ]


@pytest.mark.parametrize(
    ("drive_type", "scope"), [("tree", "all"), ("paged", "all"), ("flat", "sample")]
)
def test_drive_job_does_not_shuffle_content(
    spark, awkward, folder, many_partitions, written_nodes, drive_type, scope
):
    extract_drives(
        read_table(spark, awkward.folder, "drive_entries"),
        drive_type,
        folder,
        scope=scope,
        sample_size=2,
    )
    assert (len(written_nodes("Scan")), written_nodes("Exchange")) == (1, [])


def test_worker_does_not_shuffle_content(
    spark, awkward, many_partitions, written_nodes
):
    tasks.stream_task_worker(spark, awkward.folder)
    assert (len(written_nodes("Scan")), written_nodes("Exchange")) == (1, [])


def test_routing_scans_content_once_across_micro_batches(
    spark, awkward, tmp_path, folder, written_nodes
):
    for part in range(3):
        write_parquet(
            tmp_path / "queue" / f"{part}.parquet",
            awkward["task_messages"][part::3],
            "task_messages",
        )
    queue_df = stream_files(
        spark, str(tmp_path / "queue"), SCHEMAS["task_messages"], files_per_batch=1
    )
    entries_df, keys_df = (
        read_table(spark, awkward.folder, name)
        for name in ("drive_entries", "key_catalog")
    )
    route_stream(queue_df, entries_df, Keyring(keys_df), folder)
    assert len(written_nodes("Scan")) == 1


def test_file_store_skips_data_files_without_requested_ids(spark, tmp_path):
    for name in "ab":
        write_parquet(
            tmp_path / f"{name}.parquet",
            [{"entry_id": name, "content": b"text"}],
            "drive_entries",
        )
    file_store = IndexedFileStore(spark.read.parquet(str(tmp_path)))
    (tmp_path / "b.parquet").unlink()
    assert_same_rows(
        file_store.around(
            create_dataframe(spark, [("a",), ("gone",)], "file_id string")
        ),
        [("a", b"text")],
    )


def test_bulk_load_schema_scans_queue_once(spark, awkward, written_plans):
    loading.bulk_load_schema(spark, awkward.folder)
    assert (
        sum(plan.count("collection_name:string,body:string") for plan in written_plans)
        == 1
    )
