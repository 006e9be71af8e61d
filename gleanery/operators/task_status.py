"""Derive task and job states from the task queue log.

Every aggregation here uses partial aggregation before the shuffle, so a job or task with a very large
number of reports costs no more than many small ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by, min_by, struct

PENDING_QUEUE_FILTER = "queue_name = 'pending'"
STATUS_QUEUE_FILTER = "queue_name = 'status'"

_REPORT_COLUMNS = (
    "job_id",
    "time_started",
    "time_completed",
    "failed_attempts",
    "last_failure",
    "objects_extracted",
)
STATUS_DDL = """
    task_id string, job_id string, first_seq bigint, last_seq bigint, time_started timestamp,
    time_completed timestamp, failed_attempts int, last_failure string, objects_extracted bigint"""
JOB_STATE_DDL = """
    job_id string, state string, tasks_count bigint, tasks_reported bigint, objects_extracted bigint,
    time_started timestamp, time_completed timestamp"""

# A worker that abandons a task reports the failure without timestamps.
_IS_TERMINAL_FAILURE = "time_started IS NULL AND last_failure IS NOT NULL"


def reports_to_statuses(reports_df: DataFrame) -> DataFrame:
    """Convert each report to a status row, as if it were the task's only report."""
    return reports_df.selectExpr(
        "task_id", "seq AS first_seq", "seq AS last_seq", *_REPORT_COLUMNS
    )


def combine_statuses(statuses: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest status, nulls included, for each task and ``per`` group, keeping the earliest ``first_seq``."""
    combined_df = statuses.groupBy(*per, "task_id").agg(
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        max_by(struct(*_REPORT_COLUMNS), "last_seq").alias("latest"),
    )
    job_id_col, *other_cols = (f"latest.{name}" for name in _REPORT_COLUMNS)
    return combined_df.select(
        *per, "task_id", job_id_col, "first_seq", "last_seq", *other_cols
    )


def filter_drive_jobs(jobs_df: DataFrame) -> DataFrame:
    """Return the jobs that have declared a task count."""
    return jobs_df.filter("tasks_count IS NOT NULL").select("job_id", "tasks_count")


def aggregate_job_states(jobs_df: DataFrame, statuses: DataFrame) -> DataFrame:
    """Compute the state, progress and timestamps of every drive job from the latest status of each task.

    This matches what the service's clients see. A failure message fails the job even if a retry succeeded,
    and only the last task to start reporting is checked for completion. ``aggregate_job_states_strict``
    has neither limitation.
    """
    progress_df = statuses.groupBy("job_id").agg(
        count("*").alias("reported"),
        count("last_failure").alias("failures"),
        F.sum("objects_extracted").alias("extracted"),
        min_by("time_started", "first_seq").alias("time_started"),
        max_by("time_completed", "first_seq").alias("time_completed"),
    )
    state_expr = """
        CASE WHEN reported IS NULL THEN IF(tasks_count = 0, 'succeeded', 'waiting')
             WHEN failures > 0 THEN 'failed'
             WHEN reported = tasks_count AND time_completed IS NOT NULL THEN 'succeeded'
             ELSE 'running' END AS state"""
    return (
        filter_drive_jobs(jobs_df)
        .join(progress_df, "job_id", "left")
        .selectExpr(
            "job_id",
            state_expr,
            "tasks_count",
            "coalesce(reported, 0) AS tasks_reported",
            "coalesce(extracted, 0) AS objects_extracted",
            "time_started",
            "time_completed",
        )
    )


def aggregate_job_states_strict(jobs_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Compute each drive job's state independently of report arrival order. Success requires every task to complete."""
    tasks_df = reports_df.groupBy("job_id", "task_id").agg(
        expr("bool_or(time_completed IS NOT NULL) AS done"),
        expr(f"bool_or({_IS_TERMINAL_FAILURE}) AS given_up"),
        expr(
            "max_by(objects_extracted, IF(time_completed IS NOT NULL, seq, NULL)) AS extracted"
        ),
    )
    progress_df = tasks_df.groupBy("job_id").agg(
        expr("count_if(done) AS tasks_done"),
        expr("count_if(given_up AND NOT done) AS tasks_given_up"),
        expr("count_if(NOT given_up AND NOT done) AS tasks_open"),
        F.sum("extracted").alias("objects_extracted"),
    )
    state_expr = """
        CASE WHEN tasks_given_up > 0 THEN 'failed'
             WHEN tasks_open = 0 AND tasks_done >= tasks_count THEN 'succeeded'
             WHEN tasks_open + tasks_done = 0 THEN 'waiting'
             ELSE 'running' END AS state"""
    count_cols = progress_df.columns[1:]
    return (
        filter_drive_jobs(jobs_df)
        .join(progress_df, "job_id", "left")
        .fillna(0, count_cols)
        .selectExpr("job_id", state_expr, *count_cols)
    )


def find_unfinished_tasks(log_df: DataFrame) -> DataFrame:
    """Return the delivery to requeue for each enqueued task that never finished: the first of its latest attempt.

    ``progress`` is 'interrupted' if the task has any status report, otherwise 'not_started'.
    """
    delivery_expr = "struct(seq, coalesce(failed_attempts, 0) AS failed_attempts, last_failure, drive_type, sealed_context)"
    # Bitwise NOT reverses the sort order of seq without the overflow risk of negation.
    priority_expr = (
        f"IF({PENDING_QUEUE_FILTER}, struct(coalesce(failed_attempts, 0), ~seq), NULL)"
    )
    tasks_df = log_df.groupBy("job_id", "task_id").agg(
        expr(f"max_by({delivery_expr}, {priority_expr}) AS delivery"),
        expr(f"bool_or({STATUS_QUEUE_FILTER}) AS reported"),
        expr(
            f"bool_or({STATUS_QUEUE_FILTER} AND (time_completed IS NOT NULL OR {_IS_TERMINAL_FAILURE})) AS ended"
        ),
    )
    return tasks_df.filter("delivery IS NOT NULL AND NOT ended").selectExpr(
        "job_id",
        "task_id",
        "delivery.*",
        "IF(reported, 'interrupted', 'not_started') AS progress",
    )


def audit_deliveries(jobs_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Reconcile each record job's ``announced`` object count with the number of distinct ``messages`` received."""
    expected_df = jobs_df.filter("object_count IS NOT NULL AND tasks_count IS NULL")
    received_df = (
        messages_df.groupBy("job_id", "body")
        .count()
        .groupBy("job_id")
        .agg(F.sum("count").alias("deliveries"), count("*").alias("messages"))
    )
    verdict_expr = """
        CASE WHEN object_count IS NULL THEN 'unknown_job' WHEN messages < object_count THEN 'short'
             WHEN messages > object_count THEN 'over' ELSE 'complete' END AS verdict"""
    joined_df = expected_df.join(received_df, "job_id", "full").fillna(
        0, ["deliveries", "messages"]
    )
    return joined_df.selectExpr(
        "job_id", "object_count AS announced", "deliveries", "messages", verdict_expr
    )
