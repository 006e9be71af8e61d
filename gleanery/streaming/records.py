"""Streaming jobs that produce, deduplicate, parse and encrypt record messages.

When redeliveries must be handled however late they arrive, a watermark can never evict state. Those jobs avoid
Spark's state store and keep their state in their output tables, which can grow to any size.
"""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    max_by,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.types import LongType

from gleanery.jobs.loading import QUARANTINE_DDL, parse_messages
from gleanery.operators.keyed_rows import earliest_per_key
from gleanery.operators.keyring import Keyring
from gleanery.operators.typed_rows import GOOD, REJECTED, queue_of, with_typed_columns
from gleanery.plans.extraction import to_json_messages
from gleanery.plans.targets import Target
from gleanery.session import run_concurrently
from gleanery.sinks.logs import BatchLog, StatusLog
from gleanery.sinks.merged_table import MergedTable
from gleanery.sinks.publish import OUTPUT
from gleanery.sources.key_store import KeyStore
from gleanery.storage import materialize
from gleanery.streaming.batches import drain, run_until_idle


@dataclass(frozen=True)
class StreamedExtraction:
    """Output of a streaming extraction: its ``messages``, and ``status`` rows for the start and end of each batch."""

    messages: BatchLog
    status: StatusLog

    def batches(self) -> DataFrame:
        """Return the latest status of each batch. ``time_completed`` is null for unfinished batches."""
        latest = max_by(
            struct("time_started", "time_completed", "objects_extracted"), "logged_ns"
        )
        return (
            self.status.read()
            .groupBy("batch_id")
            .agg(latest.alias("latest"))
            .select("batch_id", "latest.*")
        )


def extract_stream(objects: DataFrame, folder: str) -> StreamedExtraction:
    """Write each row of a streaming collection as a JSON line, logging a start and a completion status per batch."""
    spark = objects.sparkSession
    status_ddl = "batch_id bigint, time_started timestamp, time_completed timestamp, objects_extracted bigint"
    message_log = BatchLog(spark, f"{folder}/messages", "message string", "text")
    status_log = StatusLog(spark, f"{folder}/status", status_ddl)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_status = {
            "batch_id": batch_id,
            "time_started": datetime.now(UTC),
            "objects_extracted": 0,
        }
        status_log.append(start_status)
        result = message_log.append(batch_df, batch_id)
        status_log.append(
            {
                **start_status,
                "time_completed": datetime.now(UTC),
                "objects_extracted": result.row_count,
            }
        )

    drain(to_json_messages(objects), folder, write_batch)
    return StreamedExtraction(message_log, status_log)


def upsert_distinct_messages(messages_df: DataFrame, folder: str) -> MergedTable:
    """Upsert one row per ``job_id`` and ``body``, tracking its ``first_seq`` and number of ``deliveries``."""

    def combine(df: DataFrame) -> DataFrame:
        agg_exprs = F.min("first_seq").alias("first_seq"), F.sum("deliveries").alias(
            "deliveries"
        )
        return df.groupBy("job_id", "body").agg(*agg_exprs).select(df.columns)

    counts_df = messages_df.selectExpr(
        "seq AS first_seq", "job_id", "body", "1L AS deliveries"
    )
    table = MergedTable(
        messages_df.sparkSession, f"{folder}/messages", counts_df.schema, combine
    )
    drain(counts_df, folder, table.merge)
    return table


def deduplicate_and_forward(
    messages_df: DataFrame, folder: str, remember: str = "1 hour"
) -> DataFrame:
    """Append each message to ``<folder>/messages`` on first arrival, dropping duplicates for the ``remember`` interval.

    Suitable for downstream streaming consumers and for brokers that only redeliver shortly after the original. This
    is the only job here that uses the state store, holding one digest per recent message. The watermark is based on
    processing time, so no message is ever dropped as late data.
    """
    digest = unhex(sha2("body", 256))
    hashed_df = messages_df.withColumns(
        {"consumed_at": current_timestamp(), "digest": digest}
    )
    deduped_df = hashed_df.withWatermark(
        "consumed_at", remember
    ).dropDuplicatesWithinWatermark(["job_id", "digest"])
    writer = (
        deduped_df.select(messages_df.columns)
        .writeStream.format("parquet")
        .option("path", f"{folder}/messages")
    )
    run_until_idle(writer, folder)
    return messages_df.sparkSession.read.schema(messages_df.schema).parquet(
        f"{folder}/messages"
    )


def load_stream(
    messages_df: DataFrame, target: Target, folder: str
) -> tuple[MergedTable, BatchLog]:
    """Load the first valid message per key, with its ``seq``, into a typed table. Return the table and quarantine."""
    spark = messages_df.sparkSession
    schema = target.schema.add("seq", LongType())
    table = MergedTable(
        spark,
        f"{folder}/table",
        schema,
        partial(earliest_per_key, key=target.primary_key),
    )
    quarantine = BatchLog(spark, f"{folder}/quarantine", QUARANTINE_DDL)

    def load_batch(df: DataFrame, batch_id: int) -> None:
        typed_df = materialize(parse_messages(df, target))
        merge = partial(
            table.merge, typed_df.filter(GOOD).select(schema.names), batch_id
        )
        run_concurrently(
            df.sparkSession,
            [merge, partial(quarantine.append, typed_df.filter(REJECTED), batch_id)],
        )

    drain(queue_of(messages_df, target), folder, load_batch)
    return table, quarantine


def protect_stream(
    messages: DataFrame,
    target: Target,
    column: str,
    keys: Keyring | KeyStore,
    folder: str,
) -> BatchLog:
    """Write each valid message for a target as a typed row, with ``column`` encrypted as ``<column>_sealed``.

    Valid rows go to the 'protected' output. The 'rejected' output contains only the ``seq`` and ``reason`` of invalid
    messages. The plaintext value is never persisted, even to a scratch table. The latest key is looked up at the
    start of each run.
    """
    keyring = keys.reloaded()
    key_version = expr(f"IF({GOOD}, {keyring.latest_version}L, NULL) AS key_version")
    encrypted_col = f"{column}_sealed"

    def encrypt(batch_df: DataFrame) -> DataFrame:
        value_exprs = (
            expr(f"IF({GOOD}, `{name}`, NULL) AS `{name}`") for name in target.columns
        )
        output_expr = expr(f"IF({GOOD}, 'protected', 'rejected') AS {OUTPUT}")
        typed_df = with_typed_columns(batch_df, target).select(
            "seq", "reason", *value_exprs, key_version, output_expr
        )
        return keyring.with_sealed(typed_df, **{encrypted_col: col(column)}).drop(
            column
        )

    passthrough_ddl = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}"
        for f in target.schema
        if f.name != column
    )
    ddl = f"seq bigint, reason string, {passthrough_ddl}, key_version bigint, `{encrypted_col}` string, {OUTPUT} string"
    log = BatchLog(messages.sparkSession, f"{folder}/rows", ddl, split_by=OUTPUT)
    drain(
        queue_of(messages, target),
        folder,
        lambda df, batch_id: log.append(encrypt(df), batch_id),
    )
    return log


def seal_stream(
    messages_df: DataFrame, keys: Keyring | KeyStore, folder: str
) -> BatchLog:
    """Write each message with its unparsed body encrypted as ``sealed``, using the latest key at startup.

    If the keys are missing or cannot be decrypted, the job fails before writing anything.
    """
    keyring = keys.reloaded()
    log = BatchLog(
        messages_df.sparkSession,
        f"{folder}/rows",
        f"{messages_df.drop('body').schema.toDDL()}, sealed string",
    )

    def write_encrypted_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.append(keyring.with_sealed(batch_df, sealed=col("body")), batch_id)

    drain(messages_df, folder, write_encrypted_batch)
    return log
