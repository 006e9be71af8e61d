"""Queries over the task queues of drive jobs: task processing, progress monitoring and duration modeling."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gleanery.jobs.chunk_messages import parse_chunk_messages
from gleanery.jobs.dispatch import dispatch_drives, requeue_unfinished_tasks
from gleanery.operators import task_durations, task_status
from gleanery.operators.keyring import Keyring
from gleanery.operators.task_contexts import (
    FILE_JSON_FIELDS,
    explode_listed_files,
    with_decrypted_contexts,
)
from gleanery.operators.task_status import PENDING_QUEUE_FILTER, STATUS_QUEUE_FILTER
from gleanery.sinks.publish import publish
from gleanery.sources.files import stream_files
from gleanery.sources.tables import SCHEMAS, read_table, stream_table
from gleanery.storage import generate_temp_path
from gleanery.streaming.monitor import monitor_jobs, task_status_table
from gleanery.streaming.routing import route_stream
from gleanery.streaming.worker import process_pending_tasks, process_tasks_with_retries


def _read_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extraction_jobs")


def _read_status_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "task_messages").filter(STATUS_QUEUE_FILTER)


def _load_worker_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Keyring]:
    keyring = Keyring(read_table(spark, data_dir, "key_catalog"))
    return (
        stream_table(spark, data_dir, "task_messages"),
        read_table(spark, data_dir, "drive_entries"),
        keyring,
    )


def open_task_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt the context of every pending task and list its files, with the task's scope and sample size."""
    pending_df = read_table(spark, data_dir, "task_messages").filter(
        PENDING_QUEUE_FILTER
    )
    decrypted_df = with_decrypted_contexts(
        pending_df, Keyring(read_table(spark, data_dir, "key_catalog"))
    )
    task_columns = ("task_id", "job_scope", "sample_size")
    return explode_listed_files(decrypted_df, "seq", *task_columns).select(
        "seq", "slot", *task_columns, *FILE_JSON_FIELDS
    )


def stream_task_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the stream of pending tasks and return the chunks delivered for each task."""
    output = process_pending_tasks(
        *_load_worker_inputs(spark, data_dir), generate_temp_path(spark, "worker")
    )
    file_key_columns = ("job_id", "task_id", "file_id")
    return parse_chunk_messages(output.chunks.read(), *file_key_columns).select(
        *file_key_columns, "chunk_number", "file_content"
    )


def stream_route_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue pending tasks whose files can't be fetched, failing them permanently after five retries."""
    routes = route_stream(
        *_load_worker_inputs(spark, data_dir), generate_temp_path(spark, "routing")
    )
    routed_df = routes.log.read()
    return routed_df.selectExpr(
        "seq",
        "task_id",
        "job_id",
        "route",
        "failed_attempts AS attempts",
        "missing_files",
    )


def run_drive_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch one job per drive, process the queued tasks and aggregate their status reports into job states.

    A task that can't fetch a file is retried up to five times, reloading the drive entries each time, and then
    fails permanently.
    """
    work_dir = generate_temp_path(spark, "service")
    _, entries_df, keyring = _load_worker_inputs(spark, data_dir)
    dispatch = dispatch_drives(entries_df, keyring, f"{work_dir}/dispatch")
    pending_stream = stream_files(
        spark, dispatch.pending.path, SCHEMAS["task_messages"]
    )
    load_entries = partial(read_table, spark, data_dir, "drive_entries")
    reports_df = process_tasks_with_retries(
        pending_stream, load_entries, keyring, f"{work_dir}/worker"
    ).reports.read()
    job_states_df = task_status.aggregate_job_states_strict(
        dispatch.jobs.rows, reports_df
    )
    return dispatch.jobs.rows.drop("state").join(job_states_df, "job_id").drop("job_id")


def latest_task_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all reports into the status table, keeping each task's latest report and original ``first_seq``."""
    status_table = task_status_table(spark, generate_temp_path(spark, "monitor"))
    status_table.merge(
        task_status.reports_to_statuses(_read_status_reports(spark, data_dir))
    )
    return status_table.read()


LATEST_STATUSES_SQL = f"""
    SELECT task_id, job_id, min(seq) OVER task AS first_seq, seq AS last_seq, time_started, time_completed,
           failed_attempts, last_failure, objects_extracted
    FROM task_messages WHERE {STATUS_QUEUE_FILTER} WINDOW task AS (PARTITION BY task_id) QUALIFY seq = max(seq) OVER task"""


def job_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest report of each task into the state, progress and timestamps of each drive job."""
    statuses_df = task_status.combine_statuses(
        task_status.reports_to_statuses(_read_status_reports(spark, data_dir))
    )
    return task_status.aggregate_job_states(_read_jobs(spark, data_dir), statuses_df)


def stream_job_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the ``job_rollup`` table from the report stream and return it once the stream is drained."""
    message_stream = stream_table(spark, data_dir, "task_messages")
    return monitor_jobs(
        message_stream,
        _read_jobs(spark, data_dir),
        generate_temp_path(spark, "monitor"),
    ).job_states()


JOB_STATES_SQL = f"""
    SELECT job_id,
           CASE WHEN tasks_reported = 0 AND tasks_count = 0 THEN 'succeeded' WHEN tasks_reported = 0 THEN 'waiting'
                WHEN failures > 0 THEN 'failed'
                WHEN tasks_reported = tasks_count AND ended IS NOT NULL THEN 'succeeded' ELSE 'running' END AS state,
           tasks_count, tasks_reported, extracted AS objects_extracted, began AS time_started, ended AS time_completed
    FROM (SELECT job_id, tasks_count, count(task_id) AS tasks_reported, count(last_failure) AS failures,
                 coalesce(sum(objects_extracted), 0)::BIGINT AS extracted,
                 first(time_started ORDER BY first_seq) AS began, last(time_completed ORDER BY first_seq) AS ended
          FROM extraction_jobs LEFT JOIN ({LATEST_STATUSES_SQL}) USING (job_id)
          WHERE tasks_count IS NOT NULL GROUP BY job_id, tasks_count)"""


def job_rollup_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drive job states, tolerating late reports and recovered failures; success requires all tasks done."""
    return task_status.aggregate_job_states_strict(
        _read_jobs(spark, data_dir), _read_status_reports(spark, data_dir)
    )


STRICT_JOB_STATES_SQL = f"""
    WITH tasks AS (
        SELECT job_id, last(objects_extracted ORDER BY seq) FILTER (time_completed IS NOT NULL) AS extracted,
               CASE WHEN count(time_completed) > 0 THEN 'done'
                    WHEN count(last_failure) FILTER (time_started IS NULL) > 0 THEN 'given up' ELSE 'open' END AS fate
        FROM task_messages WHERE {STATUS_QUEUE_FILTER} GROUP BY job_id, task_id)
    SELECT job_id,
           CASE WHEN tasks_given_up > 0 THEN 'failed'
                WHEN tasks_open = 0 AND tasks_done >= tasks_count THEN 'succeeded'
                WHEN reported = 0 THEN 'waiting' ELSE 'running' END AS state,
           tasks_done, tasks_given_up, tasks_open, objects_extracted
    FROM (SELECT job_id, tasks_count, count(fate) AS reported, count(*) FILTER (fate = 'done') AS tasks_done,
                 count(*) FILTER (fate = 'given up') AS tasks_given_up, count(*) FILTER (fate = 'open') AS tasks_open,
                 coalesce(sum(extracted), 0)::BIGINT AS objects_extracted
          FROM extraction_jobs LEFT JOIN tasks USING (job_id) WHERE tasks_count IS NOT NULL GROUP BY ALL)"""


def resume_unfinished_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue each unfinished task once after an interruption."""
    requeued = requeue_unfinished_tasks(
        read_table(spark, data_dir, "task_messages"),
        generate_temp_path(spark, "resume"),
    )
    return requeued.rows.select(
        "job_id", "task_id", "seq", "failed_attempts", "sealed_context", "progress"
    )


UNFINISHED_TASKS_SQL = f"""
    WITH reported AS (
        SELECT job_id, task_id,
               bool_or(time_completed IS NOT NULL OR time_started IS NULL AND last_failure IS NOT NULL) AS ended
        FROM task_messages WHERE {STATUS_QUEUE_FILTER} GROUP BY ALL)
    SELECT job_id, task_id, seq, coalesce(m.failed_attempts, 0) AS failed_attempts, sealed_context,
           CASE WHEN ended IS NULL THEN 'not_started' ELSE 'interrupted' END AS progress
    FROM task_messages m LEFT JOIN reported USING (job_id, task_id) WHERE {PENDING_QUEUE_FILTER} AND ended IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY job_id, task_id ORDER BY coalesce(m.failed_attempts, 0) DESC, seq) = 1"""


def audit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each record job's declared object count with the messages received."""
    return task_status.audit_deliveries(
        _read_jobs(spark, data_dir), read_table(spark, data_dir, "record_messages")
    )


DELIVERY_AUDIT_SQL = """
    SELECT *, CASE WHEN announced IS NULL THEN 'unknown_job' WHEN messages = announced THEN 'complete'
                   WHEN messages < announced THEN 'short' ELSE 'over' END AS verdict
    FROM (SELECT job_id, object_count AS announced, count(seq) AS deliveries,
                 count(DISTINCT [body]) FILTER (seq IS NOT NULL) AS messages
          FROM (SELECT job_id, object_count FROM extraction_jobs WHERE object_count IS NOT NULL AND tasks_count IS NULL)
          FULL JOIN record_messages USING (job_id) GROUP BY ALL)"""


def approx_task_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate task duration quantiles for each drive."""
    durations_df = task_durations.compute_task_durations(
        _read_jobs(spark, data_dir), _read_status_reports(spark, data_dir)
    )
    return task_durations.compute_duration_quantiles(durations_df)


TASK_DURATIONS_SQL = f"""
    SELECT source_id, (epoch_us(time_completed) - epoch_us(time_started)) / 1e6 AS seconds, objects_extracted
    FROM (SELECT * FROM task_messages WHERE {STATUS_QUEUE_FILTER} AND time_started IS NOT NULL AND time_completed IS NOT NULL
          QUALIFY seq = max(seq) OVER (PARTITION BY task_id))
    JOIN extraction_jobs USING (job_id) WHERE source_id IS NOT NULL AND time_completed >= time_started"""


def learn_task_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each drive's per-task and per-chunk cost, then predict the duration of a 100-chunk task."""
    durations_df = task_durations.compute_task_durations(
        _read_jobs(spark, data_dir), _read_status_reports(spark, data_dir)
    )
    costs = publish(
        task_durations.fit_task_costs(durations_df),
        generate_temp_path(spark, "task-costs"),
    )
    return task_durations.with_forecast(costs.rows, objects=100)


TASK_COSTS_SQL = f"""
    SELECT source_id, count(*) AS tasks, regr_intercept(seconds, objects_extracted) AS setup_seconds,
           regr_slope(seconds, objects_extracted) AS seconds_per_object,
           setup_seconds + 100 * seconds_per_object AS forecast_seconds
    FROM ({TASK_DURATIONS_SQL}) WHERE objects_extracted IS NOT NULL
    GROUP BY source_id HAVING count(DISTINCT objects_extracted) > 1"""
