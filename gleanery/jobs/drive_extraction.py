"""Extract documents from drives or a folder tree into chunk messages."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit, upper, zeroifnull

from gleanery.functions.text import extension
from gleanery.jobs.chunk_messages import (
    FILE_ATTRIBUTES,
    build_chunk_message,
    deliver_chunks,
    parse_chunk_messages,
)
from gleanery.jobs.ledger import Job
from gleanery.operators.drives import (
    DRIVE_TYPES,
    Drives,
    count_preceding_chunks,
    has_document_extension,
)
from gleanery.operators.file_text import (
    STANDARD_READERS,
    Readers,
    take_chunks,
    with_file_chunks,
)
from gleanery.plans.spec import (
    ALL,
    INVALID_SPEC,
    SAMPLE,
    UNKNOWN_SOURCE,
    SpecProblem,
    validate_scope,
)
from gleanery.session import run_concurrently
from gleanery.sinks.publish import OUTPUT, PublishedOutput, publish
from gleanery.sources.files import read_files
from gleanery.sources.folder_tree import FolderTree
from gleanery.storage import materialize, scratch_scope


def drive_job_id(run: Job) -> Column:
    """Build the job id for each row's drive within a multi-drive run. Ids are stable across reruns."""
    return concat_ws(":", lit(run.run_id), "drive_type", "source_id").alias("job_id")


def validate_drive_scope(scope: str, sample_size: int | None) -> None:
    validate_scope(scope, sample_size)
    if scope == SAMPLE and sample_size is None:
        raise SpecProblem(INVALID_SPEC, "A sample of a drive needs a size")


@dataclass(frozen=True)
class DriveExtractionResult:
    """Extraction outputs: ``delivered`` holds 'messages' and 'failures'; ``jobs`` has one row per drive."""

    delivered: PublishedOutput
    jobs: PublishedOutput

    @property
    def chunks(self) -> DataFrame:
        """The published messages parsed back into columns, along with their tags."""
        messages_df = self.delivered.output("messages")
        return parse_chunk_messages(
            messages_df, *messages_df.drop("status", "message", "chunk_number").columns
        )

    @property
    def failures(self) -> DataFrame:
        return self.delivered.output("failures").drop("message")


def _limit_chunks_per_task(
    files_df: DataFrame, drives: Drives, limit: int
) -> DataFrame:
    """Keep the first ``limit`` chunks per task. Only chunk counts are sorted by task; the text is joined back once."""
    materialized_df = materialize(
        files_df.withColumn("pieces", take_chunks(lit(limit)))
    )
    chunk_counts_df = drives.tasks().join(
        materialized_df.select("entry_id", "chunk_count"), "entry_id"
    )
    quotas_df = chunk_counts_df.select(
        "entry_id",
        "page_no",
        "task_no",
        (limit - count_preceding_chunks()).alias("room"),
    )
    return materialized_df.join(quotas_df, "entry_id").withColumn(
        "pieces", take_chunks(col("room"))
    )


def _register_drive_jobs(drives: Drives, run: Job, request: object) -> PublishedOutput:
    """Register one job per drive with its ``files`` and ``tasks`` counts, including drives with no documents."""
    source_ids_df = drives.entries.filter(
        col("drive_type") == drives.drive_type
    ).select("source_id")
    sums = (zeroifnull(F.sum(name)).alias(name) for name in ("files", "tasks"))
    totals_df = (
        source_ids_df.unionByName(drives.totals(), allowMissingColumns=True)
        .groupBy("source_id")
        .agg(*sums)
    )
    jobs_df = totals_df.withColumn("drive_type", lit(drives.drive_type)).select(
        drive_job_id(run), *totals_df.columns
    )
    return publish(jobs_df, f"{run.folder}/announced", request=request)


def _build_job_records(
    registered_jobs: PublishedOutput, chunks_output: PublishedOutput
) -> DataFrame:
    chunk_count, failure_count = (
        count_if(col(OUTPUT) == output) for output in ("messages", "failures")
    )
    counts_df = chunks_output.rows.groupBy("source_id").agg(
        chunk_count.alias("chunks"), failure_count.alias("failures")
    )
    jobs_df = registered_jobs.rows.join(counts_df, "source_id", "left").fillna(0)
    return jobs_df.selectExpr(
        "job_id",
        "source_id",
        "'succeeded' AS state",
        "files",
        "tasks",
        "chunks",
        "failures",
    )


def read_drive_job_states(spark: SparkSession, folder: str) -> DataFrame:
    """Return each drive's job in an ``extract_drives`` run with the run's state, even if it is running or has failed."""
    status = Job(spark, folder).status()
    jobs_df = read_files(
        spark,
        f"{folder}/announced",
        "job_id string, source_id string, files bigint, tasks bigint",
    )
    return jobs_df.withColumns(
        {
            name: lit(status[name]).cast("string")
            for name in ("state", "failure_message")
        }
    )


def extract_drives(
    entries_df: DataFrame,
    drive_type: str,
    folder: str,
    *,
    source_id: str | None = None,
    scope: str = ALL,
    sample_size: int | None = None,
    attributes: Sequence[str] = FILE_ATTRIBUTES,
    readers: Readers = STANDARD_READERS,
) -> DriveExtractionResult:
    """Extract document text from one drive, or all drives of a type, and publish it in chunks of about 5 KiB.

    Each drive is a separate job, and its messages are tagged with the job id. Scope 'sample' keeps the first
    ``sample_size`` chunks per task. To resume after an interruption, rerun with the same ``folder``.
    """
    spark = entries_df.sparkSession
    validate_drive_scope(scope, sample_size)
    message = build_chunk_message(attributes)
    if drive_type not in DRIVE_TYPES:
        raise SpecProblem(UNKNOWN_SOURCE, f"Unknown drive type '{drive_type}'")
    if source_id is not None:
        entries_df = entries_df.filter(col("source_id") == source_id)
        if entries_df.filter(col("drive_type") == drive_type).isEmpty():
            raise SpecProblem(
                UNKNOWN_SOURCE, f"Unknown {drive_type} drive '{source_id}'"
            )

    run = Job(spark, folder)
    request = (
        drive_type,
        source_id,
        scope,
        sample_size,
        list(attributes),
        list(readers),
    )
    with scratch_scope(spark):
        drives = DRIVE_TYPES[drive_type](entries_df)
        files_df = drives.chunked_documents(readers).select("*", drive_job_id(run))
        tags = ["job_id", "source_id", "entry_id"]
        if scope == SAMPLE:
            files_df = _limit_chunks_per_task(files_df, drives, sample_size)
            tags += ["page_no", "task_no"]
        write_chunks = partial(deliver_chunks, files_df, message, tags, run, request)
        chunks_output, registered_jobs = run_concurrently(
            spark, [write_chunks, partial(_register_drive_jobs, drives, run, request)]
        )
        jobs_output = publish(
            _build_job_records(registered_jobs, chunks_output), f"{folder}/jobs"
        )
    return DriveExtractionResult(chunks_output, jobs_output)


def extract_folder(
    spark: SparkSession, root: str, folder: str, readers: Readers = STANDARD_READERS
) -> DataFrame:
    """Recursively extract document text under ``root`` and write it as chunk messages to ``<folder>/messages``.

    Returns every file found, with its chunk count (``chunks``) and whether it has a document extension (``admitted``).
    Only files with a document extension are opened.
    """
    tree = FolderTree(spark, root)
    file_type = upper(extension(col("file_name")))
    is_document = has_document_extension(col("file_name"))
    chunked_df = with_file_chunks(tree.contents(is_document), readers).withColumn(
        "file_type", file_type
    )
    chunks_output = deliver_chunks(
        chunked_df,
        build_chunk_message(),
        ["file_path"],
        Job(spark, folder),
        (root, list(readers)),
    )
    chunk_counts_df = chunks_output.output("messages").groupBy("file_path").count()
    return tree.listing.join(chunk_counts_df, "file_path", "left").select(
        "file_path",
        file_type.alias("file_type"),
        "file_size",
        is_document.alias("admitted"),
        zeroifnull("count").cast("int").alias("chunks"),
    )
