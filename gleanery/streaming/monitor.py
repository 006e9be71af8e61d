"""Incrementally update task statuses and drive job states from a stream of status reports.

Statuses are stored twice, sorted by task and by job, so that each batch can skip data it doesn't affect.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gleanery.operators.keyed_rows import latest_per_key
from gleanery.operators.task_status import (
    JOB_STATE_DDL,
    STATUS_QUEUE_FILTER,
    STATUS_DDL,
    reports_to_statuses,
    combine_statuses,
    filter_drive_jobs,
    aggregate_job_states,
)
from gleanery.sinks.merged_table import MergedTable
from gleanery.storage import materialize, scratch_scope
from gleanery.streaming.batches import drain


def task_status_table(spark: SparkSession, folder: str) -> MergedTable:
    """Open the task status table. Output of ``reports_to_statuses`` can be merged in any batching and order."""
    return MergedTable(
        spark, f"{folder}/tasks", STATUS_DDL, combine_statuses, sorted_by="task_id"
    )


def _open_statuses_by_job_table(spark: SparkSession, folder: str) -> MergedTable:
    """Open the statuses indexed by job (``filed_under``). A differing ``job_id`` means the task has left that job."""

    def combine(df: DataFrame) -> DataFrame:
        return combine_statuses(df, per=["filed_under"])

    return MergedTable(
        spark,
        f"{folder}/by-job",
        f"filed_under string, {STATUS_DDL}",
        combine,
        sorted_by="filed_under",
    )


def _open_job_state_table(spark: SparkSession, folder: str) -> MergedTable:
    def combine(df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["job_id"], "version")

    return MergedTable(
        spark, f"{folder}/jobs", f"{JOB_STATE_DDL}, version bigint", combine
    )


@dataclass(frozen=True)
class JobMonitor:
    """Maintains the task status and job state tables for the submitted jobs in ``announced``."""

    announced: DataFrame
    tasks: MergedTable
    by_job: MergedTable
    jobs: MergedTable

    def job_states(self) -> DataFrame:
        return self.jobs.read().drop("version")

    def _roll_up(self, affected_df: DataFrame) -> None:
        """Recompute and upsert the state of each job listed in the ``filed_under`` column."""
        jobs = self.announced.join(
            affected_df.selectExpr("filed_under AS job_id").distinct(), "job_id", "semi"
        )
        states_df = aggregate_job_states(
            jobs, self.by_job.matching(affected_df).filter("job_id = filed_under")
        )
        self.jobs.merge(
            states_df.withColumn("version", expr(f"{self.jobs.version + 1}L"))
        )

    def add_new_jobs(self) -> None:
        """Initialize the state of jobs submitted since the previous run started."""
        df = materialize(
            self.announced.join(self.jobs.read(), "job_id", "anti").selectExpr(
                "job_id AS filed_under"
            )
        )
        if not df.isEmpty():
            self._roll_up(df)

    def update(self, statuses_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of task statuses and update the affected job states."""
        updates_df = materialize(combine_statuses(statuses_df))
        existing_df = materialize(self.tasks.matching(updates_df))
        merged_df = combine_statuses(existing_df.unionByName(updates_df))
        with_old_job_df = merged_df.join(
            existing_df.selectExpr("task_id", "job_id AS old_job"), "task_id", "left"
        )
        job_ids_expr = "explode(array_distinct(array_compact(array(job_id, old_job)))) AS filed_under"
        by_job_df = materialize(
            with_old_job_df.selectExpr(job_ids_expr, *merged_df.columns)
        )
        # Merge the task table last, so that replaying an interrupted batch finds the same jobs to update.
        self.by_job.merge(by_job_df, batch_id)
        self._roll_up(by_job_df)
        self.tasks.merge(updates_df, batch_id)


def monitor_jobs(messages_df: DataFrame, jobs: DataFrame, folder: str) -> JobMonitor:
    """Process the available status reports in a stream of task messages. Late reports are never dropped."""
    spark = jobs.sparkSession
    tables = (
        fn(spark, folder)
        for fn in (
            task_status_table,
            _open_statuses_by_job_table,
            _open_job_state_table,
        )
    )
    monitor = JobMonitor(filter_drive_jobs(jobs), *tables)
    with scratch_scope(spark):
        monitor.add_new_jobs()
    drain(
        reports_to_statuses(messages_df.filter(STATUS_QUEUE_FILTER)),
        folder,
        monitor.update,
    )
    return monitor
