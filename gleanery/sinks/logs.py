"""Append-only tables for streaming micro-batch output and individual status rows."""

import json
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gleanery.operators.frames import empty_dataframe
from gleanery.sinks.publish import PublishedOutput, publish
from gleanery.sources.files import read_files
from gleanery.storage import count_glob_matches, staged, write_text


@dataclass(frozen=True)
class BatchLog:
    """A table partitioned by batch. Appends are idempotent, so replaying a batch after a restart is a no-op."""

    spark: SparkSession
    folder: str
    ddl: str
    file_format: str = "parquet"
    split_by: str | None = None

    @property
    def pattern(self) -> str:
        """The glob matching all batch directories, usable as a streaming source by another job."""
        return f"{self.folder}/batch=*"

    def append(self, df: DataFrame, batch_id: int | str) -> PublishedOutput:
        """Write a batch conformed to the log's schema, filling missing columns with null."""
        path = f"{self.folder}/batch={batch_id}"
        return publish(
            df.to(StructType.fromDDL(self.ddl)),
            path,
            self.file_format,
            split_by=self.split_by,
        )

    def read(self) -> DataFrame:
        if not count_glob_matches(self.spark, self.folder):
            return empty_dataframe(self.spark, self.ddl)
        return read_files(self.spark, self.folder, self.ddl, self.file_format).drop(
            "batch"
        )


@dataclass(frozen=True)
class StatusLog:
    """A JSON Lines table that appends one row at a time without the overhead of a Spark job.

    Each row gets ``logged_ns``, its write timestamp in nanoseconds, which identifies the latest row.
    """

    spark: SparkSession
    folder: str
    ddl: str

    def append(self, row: Mapping[str, Any]) -> None:
        now_ns = time.time_ns()
        line = json.dumps({**row, "logged_ns": now_ns}, default=datetime.isoformat)
        with staged(
            self.spark, f"{self.folder}/{now_ns}-{uuid.uuid4().hex}.json"
        ) as staging_path:
            write_text(self.spark, staging_path, line + "\n")

    def read(self) -> DataFrame:
        ddl = f"{self.ddl}, logged_ns bigint"
        if not count_glob_matches(self.spark, self.folder):
            return empty_dataframe(self.spark, ddl)
        return read_files(self.spark, self.folder, ddl, "json")
