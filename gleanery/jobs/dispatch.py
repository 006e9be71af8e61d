"""Controller side of drive jobs: enqueue worker tasks at startup and requeue them after an interruption."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    current_timestamp,
    expr,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from gleanery.jobs.drive_extraction import validate_drive_scope, drive_job_id
from gleanery.jobs.ledger import Job
from gleanery.operators.drives import FILE_COLUMNS, TASK_KEY, plan_all_tasks
from gleanery.operators.keyring import Keyring
from gleanery.operators.task_contexts import serialize_context
from gleanery.operators.task_status import find_unfinished_tasks
from gleanery.plans.spec import ALL
from gleanery.sinks.publish import PublishedOutput, publish
from gleanery.storage import scratch_scope


@dataclass(frozen=True)
class DispatchResult:
    """Dispatch outputs: ``pending`` has one queue message per task for workers to consume; ``jobs`` has one row per drive."""

    pending: PublishedOutput
    jobs: PublishedOutput


def _mark_pending(tasks_df: DataFrame) -> DataFrame:
    return tasks_df.withColumns(
        {"queue_name": lit("pending"), "posted_at": current_timestamp()}
    )


def dispatch_drives(
    entries_df: DataFrame,
    keyring: Keyring,
    folder: str,
    scope: str = ALL,
    sample_size: int | None = None,
) -> DispatchResult:
    """Start one job per drive: enqueue its tasks with encrypted contexts, and record its totals and state.

    A drive with no documents has no tasks and succeeds immediately. To resume after an interruption, rerun with
    the same ``folder``; no task is enqueued twice.
    """
    spark = entries_df.sparkSession
    validate_drive_scope(scope, sample_size)
    job_id = drive_job_id(Job(spark, folder))
    with scratch_scope(spark):
        # collect_list is bounded: each group is a single task with at most ten files.
        files = sort_array(
            collect_list(
                struct("slot", col("entry_id").alias("file_id"), *FILE_COLUMNS)
            )
        )
        tasks_df = (
            plan_all_tasks(entries_df)
            .groupBy("drive_type", *TASK_KEY)
            .agg(files.alias("files"))
        )
        encrypted_df = keyring.with_sealed(
            tasks_df.select("*", job_id),
            sealed_context=serialize_context(
                col("job_id"), scope, sample_size, col("files")
            ),
        )
        messages_df = encrypted_df.selectExpr(
            "monotonically_increasing_id() AS seq",
            "concat_ws(':', job_id, page_no, task_no) AS task_id",
            "job_id",
            "0 AS failed_attempts",
            "drive_type",
            "sealed_context",
            "source_id",
            "size(files) AS file_count",
        )
        pending_output = publish(
            _mark_pending(messages_df),
            f"{folder}/pending",
            request=(scope, sample_size),
        )

    drive_key = ["source_id", "drive_type"]
    jobs_df = (
        entries_df.select(drive_key)
        .unionByName(
            pending_output.rows.select(*drive_key, "file_count"),
            allowMissingColumns=True,
        )
        .groupBy(drive_key)
        .agg(
            count("file_count").alias("tasks_count"),
            zeroifnull(F.sum("file_count")).alias("object_count"),
        )
        .select(
            job_id, "*", expr("IF(tasks_count = 0, 'succeeded', 'waiting') AS state")
        )
    )
    return DispatchResult(pending_output, publish(jobs_df, f"{folder}/jobs"))


def requeue_unfinished_tasks(log_df: DataFrame, folder: str) -> PublishedOutput:
    """Requeue every unfinished task to ``<folder>/pending`` without decrypting its context."""
    return publish(_mark_pending(find_unfinished_tasks(log_df)), f"{folder}/pending")
