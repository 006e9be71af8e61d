"""Route each drive task delivery to 'done', 'retry', 'failed' or 'rejected'."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr

from gleanery.operators.keyring import Keyring
from gleanery.operators.numbering import add_row_numbers
from gleanery.operators.sieve import BloomFilter
from gleanery.operators.task_contexts import (
    explode_listed_files,
    with_decrypted_contexts,
)
from gleanery.operators.task_status import PENDING_QUEUE_FILTER
from gleanery.sinks.logs import BatchLog
from gleanery.sources.tables import SCHEMAS
from gleanery.storage import materialize, scratch_scope
from gleanery.streaming.batches import drain

MAX_RETRIES = 5

_ROUTED_DDL = f"{SCHEMAS['task_messages']}, missing_files int, route string"


@dataclass(frozen=True)
class Routes:
    """A log that stores each delivery exactly once as a task message, partitioned by ``route``.

    'retry' is a pending queue of failed deliveries, with the incremented attempt count, error and encrypted context.
    'failed' is a status queue: each task that has exhausted its retries gets a report with the error, no start or
    completion time and 0 objects. 'rejected' quarantines contexts that cannot be decrypted. 'done' has the rest.
    """

    log: BatchLog

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Routes":
        return cls(BatchLog(spark, f"{folder}/routes", _ROUTED_DDL, split_by="route"))

    def append(self, routed_df: DataFrame, batch_id: int) -> None:
        output_cols = {
            "queue_name": expr(
                "CASE route WHEN 'retry' THEN 'pending' WHEN 'failed' THEN 'status' END"
            ),
            "posted_at": current_timestamp(),
            "sealed_context": expr(
                "IF(route IN ('retry', 'rejected'), sealed_context, NULL)"
            ),
            "objects_extracted": expr("IF(route = 'failed', 0L, NULL)"),
        }
        self.log.append(routed_df.withColumns(output_cols), batch_id)

    def read(self, route: str) -> DataFrame:
        return self.log.read().filter(col("route") == route)

    def path(self, route: str) -> str:
        """Return a glob pattern for a route's files, which another job can use as a streaming source."""
        return f"{self.log.pattern}/route={route}"


def decrypt_deliveries(
    batch_df: DataFrame, batch_id: int, keyring: Keyring
) -> DataFrame:
    """Decrypt the contexts in a batch of pending messages, materializing the result so each is decrypted only once.

    ``seq`` is not unique across producers, so each message gets a unique ``delivery`` ID. IDs are ordered by
    attempt count, then batch ID, then ``seq``, and are stable when a batch is replayed.
    """
    order_by = ("seq", "task_id")
    tiebreakers = (
        "job_id",
        "drive_type",
        "sealed_context",
        "failed_attempts",
        "last_failure",
    )
    cols = order_by + tiebreakers
    df = add_row_numbers(
        batch_df.select(*cols).fillna(0, ["failed_attempts"]),
        [],
        order_by,
        "place",
        tiebreakers,
    )
    delivery_id_expr = f"shiftleft(least(greatest(failed_attempts, 0L), 127), 55) + shiftleft({batch_id}L, 31) + place"
    return materialize(
        with_decrypted_contexts(
            df.selectExpr(*cols, f"{delivery_id_expr} AS delivery"), keyring
        )
    )


def route(
    deliveries_df: DataFrame, fetched_df: DataFrame, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Add ``missing_files`` and ``route`` to decrypted deliveries, and update ``failed_attempts`` and ``last_failure``.

    A delivery fails if any of its files is missing from ``fetched_df``.
    """
    missing_df = (
        explode_listed_files(deliveries_df, "delivery")
        .join(fetched_df, "file_id", "anti")
        .groupBy("delivery")
        .count()
    )
    routed_df = deliveries_df.join(missing_df, "delivery", "left").selectExpr(
        "* EXCEPT (count)",
        "IF(files IS NULL, NULL, int(coalesce(count, 0))) AS missing_files",
        f"""CASE WHEN files IS NULL THEN 'rejected' WHEN count IS NULL THEN 'done'
                 WHEN failed_attempts >= {max_retries} THEN 'failed' ELSE 'retry' END AS route""",
    )
    failure_expr = "IF(missing_files > 0, concat('Could not fetch ', missing_files, ' of the files'), last_failure)"
    return routed_df.withColumns(
        {
            "failed_attempts": expr("failed_attempts + int(route = 'retry')"),
            "last_failure": expr(failure_expr),
        }
    )


def route_stream(
    messages_df: DataFrame,
    entries_df: DataFrame,
    keyring: Keyring,
    folder: str,
    max_retries: int = MAX_RETRIES,
) -> Routes:
    """Route each pending delivery in a stream of task messages exactly once. Retries are not consumed by this run.

    The set of files that have content is read once, at startup.
    """
    routes = Routes.in_folder(entries_df.sparkSession, folder)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries_df = decrypt_deliveries(batch_df, batch_id, keyring)
        candidates_df = BloomFilter(
            explode_listed_files(deliveries_df), "file_id"
        ).passing(fetchable_df, "file_id")
        routes.append(route(deliveries_df, candidates_df, max_retries), batch_id)

    with scratch_scope(entries_df.sparkSession):
        fetchable_df = materialize(
            entries_df.filter("content IS NOT NULL").selectExpr("entry_id AS file_id")
        )
        drain(messages_df.filter(PENDING_QUEUE_FILTER), folder, route_batch)
    return routes
