"""Process any number of stored drive requests in a single run.

Requests stay in a DataFrame. Each document on a requested drive is read and chunked once, regardless of how many requests
need it, and a single expression builds each message from its request's attribute list. The entries are scanned three
times, each with column pruning: to find the drives, to materialize their listing and to read their documents.
"""

import math
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, least, zeroifnull

from gleanery.jobs.chunk_messages import deliver_chunks, build_requested_chunk_message
from gleanery.jobs.drive_extraction import DriveExtractionResult
from gleanery.jobs.ledger import Job
from gleanery.operators.drives import (
    DRIVE_TYPES,
    count_preceding_chunks,
    plan_all_tasks,
    materialize_listing,
)
from gleanery.operators.file_text import (
    STANDARD_READERS,
    Readers,
    take_chunks,
    with_file_chunks,
)
from gleanery.operators.sieve import BloomFilter
from gleanery.operators.skew import SaltedRows, repartition_and_join, salted_join_lookup
from gleanery.plans.spec import ALL, INVALID_SPEC, SAMPLE, UNKNOWN_COLLECTION
from gleanery.session import run_concurrently
from gleanery.sinks.publish import PublishedOutput, publish
from gleanery.storage import materialize, materialize_with_metrics, scratch_scope

# Target message bytes per Spark task. Bounded because each task sorts its messages by output before writing.
BYTES_PER_TASK = 64 * 2**20
# Estimated size of a message excluding its text: tags, other JSON fields and row overhead.
_MESSAGE_OVERHEAD_BYTES = 256
_PARTS_PER_TASK = 8

_VALIDATION_ERROR_SQL = f"""
    CASE WHEN NOT collection_name <=> 'Files' THEN '{UNKNOWN_COLLECTION}'
         WHEN (size(attrs) > 0 AND (job_scope = '{ALL}' OR job_scope = '{SAMPLE}' AND sample_size IS NOT NULL))
              IS NOT TRUE THEN '{INVALID_SPEC}' END AS problem"""


def _estimate_file_workload(
    files_df: DataFrame, requests_df: DataFrame, drive_sizes_df: DataFrame
) -> tuple[DataFrame, int]:
    """Return the requested files, materialized with a salt bucket count (``parts``), and the number of partitions needed.

    If a file's messages would take up much of a partition, its requests are salted and its text is replicated per bucket.
    """
    request_counts_df = requests_df.groupBy("source_id").agg(count("*").alias("demand"))
    estimated_bytes = expr(
        f"demand * (text_bytes + {_MESSAGE_OVERHEAD_BYTES}L * greatest(chunk_count, 1))"
    )
    num_buckets = least(
        ceil(estimated_bytes * _PARTS_PER_TASK / BYTES_PER_TASK), col("demand")
    )
    requested_files_df = SaltedRows(
        files_df, ["source_id"], drive_sizes_df, "entry_id"
    ).join(request_counts_df)
    workload_df, metrics = materialize_with_metrics(
        requested_files_df.withColumn("parts", num_buckets), load=F.sum(estimated_bytes)
    )
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return workload_df, max(
        math.ceil((metrics["load"] or 0) / BYTES_PER_TASK), parallelism
    )


def _distribute_file_requests(
    files_df: DataFrame,
    totals_df: DataFrame,
    requests_df: DataFrame,
    texts_df: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Join each file in the workload to its text and to every request on its drive, across ``num_partitions`` partitions."""
    file_requests_df = SaltedRows(
        files_df, ["source_id"], totals_df.select("source_id", "files"), "entry_id"
    ).join(requests_df)
    salted_df = file_requests_df.selectExpr("*", "pmod(hash(job_id), parts) AS part")
    # Materialize so Spark knows when this side is small and can avoid shuffling all the text for the join.
    skewed_files_df = materialize(
        files_df.filter("parts > 1")
        .groupBy("entry_id")
        .agg(F.max("parts").alias("parts"))
    )
    replicated_df = texts_df.join(skewed_files_df, "entry_id", "left").selectExpr(
        "entry_id",
        "status",
        "pieces",
        "explode(sequence(0L, coalesce(parts, 1) - 1)) AS part",
    )
    return repartition_and_join(
        salted_df, replicated_df, ["entry_id", "part"], num_partitions
    )


def _aggregate_drive_totals(files_df: DataFrame) -> DataFrame:
    return files_df.groupBy("source_id").agg(
        count("*").alias("files"), expr("count_if(slot = 1) AS tasks")
    )


def _build_job_records(
    requests_df: DataFrame, totals_df: DataFrame, chunks_output: PublishedOutput
) -> DataFrame:
    chunk_counts_df = (
        chunks_output.output("messages")
        .groupBy("job_id")
        .agg(count("*").alias("chunks"))
    )
    jobs_df = salted_join_lookup(
        requests_df, totals_df, "source_id", "job_id", "left"
    ).join(chunk_counts_df, "job_id", "left")
    count_exprs = (
        f"IF(problem IS NULL, coalesce({name}, 0), NULL) AS {name}"
        for name in ("files", "tasks", "chunks")
    )
    state_sql = "IF(problem IS NULL, 'succeeded', 'skipped') AS state"
    return jobs_df.selectExpr("job_id", "source_id", state_sql, *count_exprs, "problem")


def serve_drive_requests(
    requests_df: DataFrame,
    entries_df: DataFrame,
    folder: str,
    readers: Readers = STANDARD_READERS,
) -> DriveExtractionResult:
    """Publish the chunks for each request on a listed drive, tagged with the request's job id.

    ``requests_df`` has the ``extraction_jobs`` schema; requests for other sources are ignored. A sample keeps the
    first chunks of each task. Invalid requests are marked 'skipped' in ``jobs``, with the error code in ``problem``.
    To resume after an interruption, rerun with the same ``folder``.
    """
    spark = requests_df.sparkSession
    with scratch_scope(spark):
        drive_sizes_df = materialize(entries_df.groupBy("source_id").count())
        drive_requests_df = salted_join_lookup(
            requests_df, drive_sizes_df.select("source_id"), "source_id", "job_id"
        )
        limit_sql = f"IF(job_scope = '{SAMPLE}', sample_size, NULL) AS chunks_per_task"
        validated_df = materialize(
            drive_requests_df.selectExpr(
                "job_id",
                "source_id",
                "attrs.attr_name AS wanted",
                limit_sql,
                _VALIDATION_ERROR_SQL,
            )
        )
        valid_requests_df = validated_df.filter("problem IS NULL")
        candidate_entries_df = BloomFilter(valid_requests_df, "source_id").passing(
            entries_df, "source_id"
        )
        documents_df = candidate_entries_df.filter(
            reduce(or_, (drive_cls.is_document() for drive_cls in DRIVE_TYPES.values()))
        )
        chunked_df = with_file_chunks(
            documents_df.select("entry_id", "content"), readers
        )
        text_bytes = zeroifnull(
            expr("aggregate(pieces, 0L, (total, piece) -> total + octet_length(piece))")
        )
        materialize_texts = partial(
            materialize, chunked_df.withColumn("text_bytes", text_bytes)
        )
        texts_df, task_plan_df = run_concurrently(
            spark,
            [
                materialize_texts,
                lambda: plan_all_tasks(materialize_listing(candidate_entries_df)),
            ],
        )
        file_stats_df = task_plan_df.join(
            texts_df.select("entry_id", "chunk_count", "text_bytes"), "entry_id"
        )
        files_df, num_partitions = _estimate_file_workload(
            file_stats_df.withColumn("before", count_preceding_chunks()),
            valid_requests_df,
            drive_sizes_df,
        )
        totals_df = materialize(_aggregate_drive_totals(files_df))

        chunk_limit = coalesce(col("chunks_per_task") - col("before"), "chunk_count")
        chunks_output = deliver_chunks(
            _distribute_file_requests(
                files_df, totals_df, valid_requests_df, texts_df, num_partitions
            ).withColumn("pieces", take_chunks(chunk_limit)),
            build_requested_chunk_message(col("wanted")),
            ["job_id", "entry_id", "chunk_number"],
            Job(spark, folder),
            request=list(readers),
        )
        return DriveExtractionResult(
            chunks_output,
            publish(
                _build_job_records(validated_df, totals_df, chunks_output),
                f"{folder}/jobs",
            ),
        )
