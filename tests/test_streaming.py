"""Test that streaming output is unaffected by batch boundaries, batch order, crashes and restarts."""

import os
import time
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException

from gleanery.jobs.chunk_messages import parse_chunk_messages
from gleanery.jobs.dispatch import dispatch_drives
from gleanery.operators.keyring import Keyring
from gleanery.operators.task_status import (
    STATUS_QUEUE_FILTER,
    reports_to_statuses,
    combine_statuses,
    aggregate_job_states_strict,
)
from gleanery.plans.extraction import extract
from gleanery.plans.spec import Attribute, ExtractionSpec
from gleanery.queries import loading, tasks
from gleanery.sources.catalog import RELATIONAL, Source, collection_from_dataframe
from gleanery.sources.files import stream_files
from gleanery.sources.tables import SCHEMAS, read_table
from gleanery.streaming import batches, monitor, records, routing, worker
from tests import models
from tests.awkward_tables import KEYS, TOKEN, build_task_context
from tests.support import (
    assert_same_rows,
    create_dataframe,
    read_stored_bytes,
    write_parquet,
)


@pytest.fixture
def table(spark, awkward):
    return lambda name: read_table(spark, awkward.folder, name)


@pytest.fixture
def roughly(spark, awkward, tmp_path, monkeypatch):
    """Return a runner that streams a table to a job in three interleaved micro-batches across three runs.

    The first run crashes after writing its second batch but before Spark commits it to the checkpoint, so the batch
    is replayed on restart. The last batch arrives after the second run has finished.
    """
    crash_batch_ids = [1]

    def process_batches_with_crash(stream, folder, batch_handler):
        def handle_and_crash(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            if batch_id in crash_batch_ids:
                crash_batch_ids.remove(batch_id)
                raise InterruptedError

        batches.drain(stream, folder, handle_and_crash)

    for module in (monitor, records, routing, worker):
        monkeypatch.setattr(module, "drain", process_batches_with_crash)

    def run_with_restarts(table_name, job):
        def write_batch(batch_index, row_offset):
            path = tmp_path / "queue" / f"{batch_index}.parquet"
            write_parquet(path, awkward[table_name][row_offset::3], table_name)
            os.utime(path, (1000 + batch_index, 1000 + batch_index))

        def run_job():
            return job(
                stream_files(
                    spark,
                    str(tmp_path / "queue"),
                    SCHEMAS[table_name],
                    files_per_batch=1,
                )
            )

        write_batch(0, 1)
        write_batch(1, 2)
        with suppress(StreamingQueryException):
            run_job()
        assert not crash_batch_ids
        run_job()
        write_batch(2, 0)
        return run_job()

    return run_with_restarts


def test_upsert_deduplicates_messages(roughly, awkward, folder):
    messages_table = roughly(
        "record_messages",
        lambda stream: records.upsert_distinct_messages(stream, folder),
    )
    assert_same_rows(messages_table.read(), awkward.sql(loading.DISTINCT_MESSAGES_SQL))


def test_streaming_extraction_marks_every_batch_completed(roughly, awkward, folder):
    result = roughly(
        "pay_checks", lambda stream: records.extract_stream(stream, folder)
    )
    completed_batches = (
        result.batches().filter("time_completed >= time_started").collect()
    )
    assert len(completed_batches) == 3
    assert (
        sum(batch.objects_extracted for batch in completed_batches)
        == result.messages.read().count()
        == len(awkward["pay_checks"])
    )
    assert result.status.read().filter("time_completed IS NULL").count() == 4


def test_extraction_spec_applies_to_stream(spark, tmp_path, folder):
    write_parquet(
        tmp_path / "queue" / "0.parquet", [(1, " aBc "), (2, None)], "employees"
    )
    employees = collection_from_dataframe(
        stream_files(spark, str(tmp_path / "queue"), SCHEMAS["employees"])
    )
    spec = ExtractionSpec(
        "hr",
        "Employees",
        [Attribute("first_name", transformations=["Trim", "UpperCase"])],
    )
    result = records.extract_stream(
        extract(spec, {"hr": Source(RELATIONAL, {"Employees": employees})}), folder
    )
    assert_same_rows(result.messages.read(), [('{"first_name":"ABC"}',), ("{}",)])


def test_monitor_final_state_matches_batch_aggregation(roughly, awkward, table, folder):
    result = roughly(
        "task_messages",
        lambda stream: monitor.monitor_jobs(stream, table("extraction_jobs"), folder),
    )
    assert_same_rows(result.tasks.read(), awkward.sql(tasks.LATEST_STATUSES_SQL))
    assert_same_rows(result.job_states(), awkward.sql(tasks.JOB_STATES_SQL))


def test_monitor_handles_reassigned_task_and_late_arriving_job(spark, tmp_path, folder):
    def run_monitor(*job_ids):
        jobs_df = create_dataframe(
            spark,
            [{"job_id": job_id, "tasks_count": 1} for job_id in job_ids],
            "extraction_jobs",
        )
        stream = stream_files(spark, str(tmp_path / "queue"), SCHEMAS["task_messages"])
        return dict(
            monitor.monitor_jobs(stream, jobs_df, folder)
            .job_states()
            .select("job_id", "state")
            .collect()
        )

    def write_status_report(seq, job_id):
        row = {"seq": seq, "queue_name": "status", "task_id": "task", "job_id": job_id}
        write_parquet(tmp_path / "queue" / f"{seq}.parquet", [row], "task_messages")

    write_status_report(1, "a")
    assert run_monitor("a") == {"a": "running"}
    write_status_report(2, "b")
    assert run_monitor("a") == {"a": "waiting"}
    assert run_monitor("a", "b") == {"a": "waiting", "b": "running"}


def test_status_merge_is_incremental_and_idempotent(spark, awkward, table, folder):
    reports_df = table("task_messages").filter(STATUS_QUEUE_FILTER)
    status_table = monitor.task_status_table(spark, folder)
    for predicate in ("seq % 4 = 0", "seq % 4 != 0", "seq % 3 = 0"):
        status_table.merge(reports_to_statuses(reports_df.filter(predicate)))
    assert_same_rows(status_table.read(), awkward.sql(tasks.LATEST_STATUSES_SQL))


def test_each_delivery_is_routed_exactly_once(roughly, awkward, table, jce, folder):
    inputs = table("drive_entries"), Keyring(table("key_catalog"))
    routes = roughly(
        "task_messages", lambda stream: routing.route_stream(stream, *inputs, folder)
    )
    expected = list(models.routes(jce, awkward))
    assert_same_rows(
        routes.log.read().select(
            "seq", "task_id", "job_id", "route", "failed_attempts", "missing_files"
        ),
        expected,
    )
    contexts = {
        message["seq"]: message["sealed_context"]
        for message in awkward["task_messages"]
    }
    assert_same_rows(
        routes.read("retry").select(
            "seq", "failed_attempts", "sealed_context", "last_failure"
        ),
        [
            (
                seq,
                attempts,
                contexts[seq],
                f"Could not fetch {missing_count} of the files",
            )
            for seq, _, _, route, attempts, missing_count in expected
            if route == "retry"
        ],
    )
    failed_df = routes.read("failed").select(
        "failed_attempts", "time_started", "time_completed", "objects_extracted"
    )
    assert_same_rows(failed_df, [(5, None, None, 0), (9, None, None, 0)])
    assert routes.read("rejected").count() == sum(
        row[3] == "rejected" for row in expected
    )


def test_retry_queue_can_be_consumed_until_retries_are_exhausted(
    spark, table, jce, tmp_path
):
    delivery = {
        "seq": 1,
        "queue_name": "pending",
        "sealed_context": jce.seal(build_task_context("gone"), 1, KEYS[1]),
    }
    queue_path = f"{tmp_path}/queue.parquet"
    route_history = []
    write_parquet(queue_path, [{**delivery, "failed_attempts": 3}], "task_messages")
    for attempt in range(3):
        stream = stream_files(spark, queue_path, SCHEMAS["task_messages"])
        routes = routing.route_stream(
            stream,
            table("drive_entries"),
            Keyring(table("key_catalog")),
            f"{tmp_path}/{attempt}",
        )
        route_history += routes.log.read().select("route", "failed_attempts").collect()
        queue_path = routes.path("retry")
    assert route_history == [("retry", 4), ("retry", 5), ("failed", 5)]


def test_worker_delivers_each_task_chunk_exactly_once(
    roughly, awkward, table, jce, folder
):
    inputs = table("drive_entries"), Keyring(table("key_catalog"))
    output = roughly(
        "task_messages",
        lambda stream: worker.process_pending_tasks(stream, *inputs, folder),
    )
    key_columns = ("job_id", "task_id", "file_id")
    chunks_df = parse_chunk_messages(output.chunks.read(), *key_columns)
    assert_same_rows(
        chunks_df.select(*key_columns, "chunk_number", "file_content"),
        models.expected_worker_chunks(jce, awkward),
    )
    assert_same_rows(
        chunks_df.select("file_name", "file_size").distinct(), [("a.txt", 2**40)]
    )

    routes = [
        (task_id, route) for _, task_id, _, route, *_ in models.routes(jce, awkward)
    ]
    expected = [(task_id, 0, False) for task_id, route in routes if route != "rejected"]
    expected += [
        (task_id, 1, route == "done")
        for task_id, route in routes
        if route in ("done", "failed")
    ]
    reports_df = output.reports.read()
    assert_same_rows(
        reports_df.selectExpr("task_id", "seq % 2", "time_completed IS NOT NULL"),
        expected,
    )
    assert reports_df.select("seq").distinct().count() == len(expected)
    assert_same_rows(
        reports_df.filter("task_id = 'task2' AND objects_extracted > 0").select(
            "objects_extracted"
        ),
        [(3,), (4,)],
    )
    assert TOKEN.encode() not in read_stored_bytes(folder)


def test_forwarding_deduplicates_across_restarts(spark, tmp_path, folder):
    for batch_index, bodies in enumerate([["a", None, "a"], [None, "b", "a"]]):
        rows = [{"job_id": "job", "body": body} for body in bodies]
        write_parquet(
            tmp_path / "queue" / f"{batch_index}.parquet", rows, "record_messages"
        )
        forwarded_df = records.deduplicate_and_forward(
            stream_files(spark, str(tmp_path / "queue"), SCHEMAS["record_messages"]),
            folder,
        )
    assert_same_rows(forwarded_df.select("body"), [("a",), ("b",), (None,)])


def test_forwarding_evicts_deduplication_state_past_watermark(spark, tmp_path, folder):
    for batch_index, body in enumerate(["a", "moves the watermark", "a"]):
        write_parquet(
            tmp_path / "queue" / f"{batch_index}.parquet",
            [{"job_id": "job", "body": body}],
            "record_messages",
        )
        stream = stream_files(
            spark, str(tmp_path / "queue"), SCHEMAS["record_messages"]
        )
        forwarded_df = records.deduplicate_and_forward(
            stream, folder, remember="100 milliseconds"
        )
        time.sleep(0.2)
    assert forwarded_df.filter("body = 'a'").count() == 2


def create_flat_drives(spark, **contents):
    """Create a DataFrame of flat drives with one text file each, from a mapping of drive name to file content."""
    base_entry = {
        "drive_type": "flat",
        "list_pos": 1,
        "is_folder": False,
        "entry_name": "a.txt",
    }
    rows = [
        base_entry | {"entry_id": name, "source_id": name, "content": content}
        for name, content in contents.items()
    ]
    return create_dataframe(spark, rows, "drive_entries")


def read_delivered_texts(output):
    return parse_chunk_messages(output.chunks.read(), "file_id").select(
        "file_id", "file_content"
    )


def test_multiple_dispatches_share_queue_without_data_loss(
    spark, table, tmp_path, folder
):
    keyring = Keyring(table("key_catalog"))

    def run_worker(**contents):
        stream = stream_files(
            spark, f"{tmp_path}/*/dispatch/pending", SCHEMAS["task_messages"]
        )
        return worker.process_pending_tasks(
            stream, create_flat_drives(spark, **contents), keyring, folder
        )

    dispatch_drives(
        create_flat_drives(spark, a=b"old"), keyring, f"{tmp_path}/mon/dispatch"
    )
    dispatch_drives(
        create_flat_drives(spark, b=None), keyring, f"{tmp_path}/other/dispatch"
    )
    assert_same_rows(
        read_delivered_texts(run_worker(a=b"old", b=None)), [("a", "old ")]
    )
    for _ in range(2):
        dispatch_drives(
            create_flat_drives(spark, a=b"new"), keyring, f"{tmp_path}/tue/dispatch"
        )
    output = run_worker(a=b"new")
    assert_same_rows(read_delivered_texts(output), [("a", "old "), ("a", "new ")])
    assert_same_rows(
        output.routes.log.read().select("route"), [("done",), ("done",), ("retry",)]
    )


def test_late_arriving_file_is_delivered_once_and_missing_file_fails(
    spark, table, folder
):
    keyring = Keyring(table("key_catalog"))
    snapshots = []

    def load_entries():
        snapshots.append(
            create_flat_drives(
                spark, late=b"at last" if len(snapshots) >= 2 else None, never=None
            )
        )
        return snapshots[-1]

    dispatch = dispatch_drives(
        create_flat_drives(spark, late=None, never=None), keyring, f"{folder}/dispatch"
    )
    stream = stream_files(spark, dispatch.pending.path, SCHEMAS["task_messages"])
    output = worker.process_tasks_with_retries(
        stream, load_entries, keyring, f"{folder}/worker"
    )
    assert_same_rows(read_delivered_texts(output), [("late", "at last ")])
    jobs_df = dispatch.jobs.rows
    reports_df = output.reports.read()
    latest_statuses_df = combine_statuses(reports_to_statuses(reports_df)).select(
        "job_id", "failed_attempts", "time_completed"
    )
    job_states_df = (
        aggregate_job_states_strict(jobs_df, reports_df)
        .join(jobs_df.drop("state"), "job_id")
        .join(latest_statuses_df, "job_id")
    )
    actual_df = job_states_df.selectExpr(
        "source_id", "state", "failed_attempts", "time_completed IS NOT NULL"
    )
    assert_same_rows(
        actual_df, [("late", "succeeded", 2, True), ("never", "failed", 5, False)]
    )


def test_deliveries_are_numbered_in_order_without_range_partitioning_on_context(
    spark, table, many_partitions, written_plans
):
    # The contexts are dummy values and can't be decrypted.
    sorted_rows = [
        (seq, task_id, f"context {i}")
        for seq in range(40)
        for task_id in (None, "a", "b")
        for i in range(3)
    ]
    messages = [
        dict(zip(("seq", "task_id", "sealed_context"), row))
        for row in reversed(sorted_rows)
    ]
    deliveries_df = routing.decrypt_deliveries(
        create_dataframe(spark, messages, "task_messages"),
        0,
        Keyring(table("key_catalog")),
    )
    range_exchanges = [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if "rangepartitioning" in line
    ]
    assert range_exchanges and not [
        line
        for line in range_exchanges
        if "sealed_context" in line or "last_failure" in line
    ]
    expected = [(*row, index) for index, row in enumerate(sorted_rows)]
    assert_same_rows(
        deliveries_df.select("seq", "task_id", "sealed_context", "delivery"), expected
    )
