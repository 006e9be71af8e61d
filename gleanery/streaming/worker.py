"""Streaming worker that consumes encrypted drive tasks, writes their file chunks and reports task status."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    current_timestamp,
    expr,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from gleanery.jobs.chunk_messages import build_chunk_message
from gleanery.operators.drives import FILE_COLUMNS
from gleanery.operators.file_text import (
    STANDARD_READERS,
    Readers,
    explode_chunks,
    with_file_chunks,
)
from gleanery.operators.keyring import Keyring
from gleanery.operators.task_contexts import explode_listed_files
from gleanery.operators.task_status import PENDING_QUEUE_FILTER
from gleanery.session import run_concurrently
from gleanery.sinks.logs import BatchLog
from gleanery.sinks.merged_table import MergedTable
from gleanery.sources.files import stream_files
from gleanery.sources.stored_files import IndexedFileStore
from gleanery.sources.tables import SCHEMAS
from gleanery.storage import count_glob_matches, materialize, scratch_scope
from gleanery.streaming.batches import drain
from gleanery.streaming.routing import MAX_RETRIES, Routes, decrypt_deliveries, route

_TASK_FILE_KEY = ["job_id", "task_id", "file_id"]
_PROGRESS_DDL = "job_id string, task_id string, file_id string, given int"
_CHUNK_DDL = (
    "job_id string, task_id string, file_id string, chunk_number int, message string"
)


@dataclass(frozen=True)
class WorkerOutput:
    """Worker sinks: ``chunks`` (messages tagged with job and task), delivery ``routes`` and status ``reports``.

    The reports form a status queue that the monitor can consume. One is written at the start of every attempt, and
    one when a task completes or fails permanently.
    """

    chunks: BatchLog
    routes: Routes
    reports: BatchLog


def _build_status_reports(
    deliveries: DataFrame, step: int, **status_columns: Column
) -> DataFrame:
    """Build a status message for each delivery. ``step`` (0 for start, 1 for end) determines the ``seq`` order."""
    seq = 2 * col("delivery") + step
    header = {"seq": seq, "queue_name": lit("status"), "posted_at": current_timestamp()}
    return deliveries.drop("sealed_context", "drive_type").withColumns(
        {**header, **status_columns}
    )


def _build_end_reports(
    routed: DataFrame, shares: DataFrame, started_at: Column
) -> DataFrame:
    chunk_counts = shares.groupBy("delivery").agg(F.sum("taken").alias("chunks"))
    is_done = col("route") == "done"
    return _build_status_reports(
        routed.filter("route IN ('done', 'failed')").join(
            chunk_counts, "delivery", "left"
        ),
        step=1,
        time_started=when(is_done, started_at),
        time_completed=when(is_done, current_timestamp()),
        objects_extracted=zeroifnull("chunks"),
    )


def _read_listed_files(
    deliveries: DataFrame, files: IndexedFileStore, readers: Readers
) -> DataFrame:
    """Read each available listed file once, returning its chunks as ``pieces`` along with ``chunk_count``."""
    file_ids = materialize(
        explode_listed_files(deliveries).select("file_id").distinct()
    )
    return materialize(with_file_chunks(files.around(file_ids), readers).drop("status"))


def _allocate_chunks(deliveries: DataFrame, file_chunks: DataFrame) -> DataFrame:
    """Compute ``taken``, the number of leading chunks to emit per file, excluding deliveries with missing files."""
    delivery_window = Window.partitionBy("delivery")
    files = (
        explode_listed_files(
            deliveries, "delivery", "job_id", "task_id", "job_scope", "sample_size"
        )
        .join(file_chunks.select("file_id", "chunk_count"), "file_id", "left")
        .select(
            "*",
            bool_and(isnotnull("chunk_count")).over(delivery_window).alias("complete"),
            (
                F.sum("chunk_count").over(delivery_window.orderBy("slot"))
                - col("chunk_count")
            ).alias("before"),
        )
    )
    sample_count_sql = (
        "greatest(least(coalesce(sample_size, 0) - before, chunk_count), 0)"
    )
    allocated_count = expr(
        f"int(IF(job_scope = 'SAMPLE', {sample_count_sql}, chunk_count))"
    )
    return files.filter("complete").withColumn("taken", allocated_count)


def _get_max_progress(progress: DataFrame) -> DataFrame:
    return progress.groupBy(_TASK_FILE_KEY).agg(F.max("given").alias("given"))


def _find_files_with_pending_chunks(
    shares: DataFrame, progress: DataFrame
) -> DataFrame:
    """Return task files with more chunks allocated (``taken``) than earlier deliveries emitted (``given``).

    Allocations always start at a file's first chunk, so comparing the two counts is enough to deduplicate redeliveries.
    """
    requested = shares.groupBy(_TASK_FILE_KEY).agg(
        F.max("taken").alias("taken"),
        min_by(struct(*FILE_COLUMNS), struct("delivery", "slot")).alias("file"),
    )
    return materialize(
        requested.join(progress, _TASK_FILE_KEY, "left")
        .fillna(0, ["given"])
        .filter("taken > given")
    )


def _build_new_chunk_messages(
    pending_files: DataFrame, file_chunks: DataFrame
) -> DataFrame:
    new_chunks = expr("slice(pieces, given + 1, taken - given)")
    chunks = explode_chunks(
        pending_files.join(file_chunks, "file_id"),
        new_chunks,
        *_TASK_FILE_KEY,
        "given",
        "file.*",
    )
    return chunks.withColumn("chunk_number", expr("given + chunk_number")).withColumn(
        "message", build_chunk_message()
    )


def process_pending_tasks(
    task_stream: DataFrame,
    entries: DataFrame,
    keyring: Keyring,
    folder: str,
    *,
    max_retries: int = MAX_RETRIES,
    readers: Readers = STANDARD_READERS,
) -> WorkerOutput:
    """Process the pending deliveries in a stream of task messages, fetching their files from ``entries``.

    Each file is read once per batch, however many tasks list it. A delivery with a file that can't be fetched emits
    no chunks and is routed to retry or failure. Chunks are never duplicated within a task, even after a redelivery
    or a worker restart.
    """
    spark = entries.sparkSession
    output = WorkerOutput(
        BatchLog(spark, f"{folder}/chunks", _CHUNK_DDL),
        Routes.in_folder(spark, folder),
        BatchLog(spark, f"{folder}/reports", SCHEMAS["task_messages"]),
    )
    progress = MergedTable(
        spark,
        f"{folder}/progress",
        _PROGRESS_DDL,
        _get_max_progress,
        sorted_by="task_id",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        started_at = lit(datetime.now(UTC))
        deliveries = decrypt_deliveries(batch, batch_id, keyring)
        attempts = deliveries.filter("files IS NOT NULL")
        start_reports = _build_status_reports(
            attempts, step=0, time_started=started_at, objects_extracted=lit(0)
        )
        write_start_reports = partial(
            output.reports.append, start_reports, f"{batch_id}-started"
        )
        read_files = partial(_read_listed_files, deliveries, file_store, readers)
        _, file_chunks, prior_progress = run_concurrently(
            spark,
            [write_start_reports, read_files, partial(progress.matching, deliveries)],
        )
        allocations = _allocate_chunks(deliveries, file_chunks)
        routed = route(deliveries, file_chunks, max_retries)

        def write_chunks() -> None:
            pending_files = _find_files_with_pending_chunks(allocations, prior_progress)
            # Write chunks before progress. If the batch fails in between, its replay finds the same chunks pending.
            output.chunks.append(
                _build_new_chunk_messages(pending_files, file_chunks), batch_id
            )
            progress.merge(
                pending_files.selectExpr(*_TASK_FILE_KEY, "taken AS given"), batch_id
            )

        run_concurrently(
            spark, [write_chunks, partial(output.routes.append, routed, batch_id)]
        )
        output.reports.append(
            _build_end_reports(routed, allocations, started_at), f"{batch_id}-ended"
        )

    with scratch_scope(spark):
        file_store = IndexedFileStore(entries)
        drain(task_stream.filter(PENDING_QUEUE_FILTER), folder, process_batch)
    return output


def process_tasks_with_retries(
    task_stream: DataFrame,
    load_entries: Callable[[], DataFrame],
    keyring: Keyring,
    folder: str,
    *,
    max_retries: int = MAX_RETRIES,
    pause_seconds: float = 0,
    readers: Readers = STANDARD_READERS,
) -> WorkerOutput:
    """Run ``process_pending_tasks``, consuming its retries until every task completes or fails permanently.

    The entries are reloaded before each round of attempts, so late-arriving files are picked up.
    """
    spark = task_stream.sparkSession
    retry_path = Routes.in_folder(spark, folder).path("retry")
    queue = task_stream.unionByName(stream_files(spark, retry_path, task_stream.schema))
    while True:
        previous_count = count_glob_matches(spark, retry_path)
        output = process_pending_tasks(
            queue,
            load_entries(),
            keyring,
            folder,
            max_retries=max_retries,
            readers=readers,
        )
        if count_glob_matches(spark, retry_path) == previous_count:
            return output
        time.sleep(pause_seconds)
