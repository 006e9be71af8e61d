"""Manage an extraction job's folder and the status log stored in it."""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from gleanery.operators.keyed_rows import latest_per_key
from gleanery.sinks.logs import StatusLog
from gleanery.sinks.publish import PublishedOutput
from gleanery.storage import exists, read_text, staged, write_text

JOB_RECORD_DDL = """
    job_id string, state string, output string, time_started timestamp, time_completed timestamp,
    object_count bigint, objects_extracted bigint, failure_message string"""


def new_job_id(source: str, collection: str) -> str:
    return re.sub(r"[^A-Za-z0-9-]+", "-", f"{source}-{collection}-{uuid.uuid4()}")


def _get_latest_records(log: StatusLog) -> DataFrame:
    return latest_per_key(log.read(), ["job_id"], "logged_ns").drop("logged_ns")


def list_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest status record for each job under ``root``."""
    return _get_latest_records(StatusLog(spark, f"{root}/*/status", JOB_RECORD_DDL))


@dataclass(frozen=True)
class Job:
    """A job backed by a folder of the same name, holding its ``messages`` and one ``status`` row per state transition."""

    spark: SparkSession
    folder: str

    @classmethod
    def within(cls, spark: SparkSession, root: str, job_id: str) -> "Job":
        if not re.fullmatch(r"[A-Za-z0-9-][\w.-]*", job_id):
            raise ValueError(f"The job id '{job_id}' can't name a folder")
        return cls(spark, f"{root}/{job_id}")

    @property
    def job_id(self) -> str:
        return self.folder.rstrip("/").rpartition("/")[2]

    @cached_property
    def run_id(self) -> str:
        """A unique id, independent of the folder name. Generated once and persisted in the folder for reruns."""
        path = f"{self.folder}/_run_id"
        if not exists(self.spark, path):
            with staged(self.spark, path) as staging_path:
                write_text(self.spark, staging_path, uuid.uuid4().hex)
        return read_text(self.spark, path)

    @property
    def messages_path(self) -> str:
        return f"{self.folder}/messages"

    @property
    def log(self) -> StatusLog:
        return StatusLog(self.spark, f"{self.folder}/status", JOB_RECORD_DDL)

    def status(self) -> Row | None:
        """Return the latest status record, or None if the job has never started."""
        return _get_latest_records(self.log).first()

    def run(self, write_messages: Callable[[str], PublishedOutput]) -> PublishedOutput:
        """Call ``write_messages`` with the messages path, logging 'running' and then 'succeeded' or 'failed'.

        Each row counts as one extracted object, unless the output has counts named ``objects`` and ``extracted``.
        Rerunning a job that has already succeeded leaves its status log unchanged.
        """
        if (
            exists(self.spark, self.messages_path)
            and (status := self.status())
            and status.state == "succeeded"
        ):
            return write_messages(self.messages_path)
        base_record = {
            "job_id": self.job_id,
            "output": self.messages_path,
            "time_started": datetime.now(UTC),
        }

        def log_completion(state: str, **fields: object) -> None:
            self.log.append(
                {
                    **base_record,
                    "state": state,
                    "time_completed": datetime.now(UTC),
                    **fields,
                }
            )

        self.log.append({**base_record, "state": "running"})
        try:
            output = write_messages(self.messages_path)
        except Exception as error:
            # Log only the first line, since the rest of a Spark error may contain row data.
            log_completion(
                "failed",
                failure_message=f"{type(error).__name__}: {error}".splitlines()[0],
            )
            raise
        object_count, extracted_count = (
            output.counts.get(name, output.row_count)
            for name in ("objects", "extracted")
        )
        log_completion(
            "succeeded", object_count=object_count, objects_extracted=extracted_count
        )
        return output
