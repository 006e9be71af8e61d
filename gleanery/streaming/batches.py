"""Run a streaming query until all available data has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gleanery.storage import scratch_scope


def run_until_idle(writer: DataStreamWriter, folder: str) -> None:
    """Process all available data, then stop the query.

    Progress is checkpointed in ``<folder>/checkpoint``, so the next call resumes where this one finished or stopped.
    """
    query = (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def drain(
    stream_df: DataFrame, folder: str, handler: Callable[[DataFrame, int], object]
) -> None:
    """Run the stream with ``run_until_idle``, calling ``handler`` with each micro-batch and its ID.

    An interrupted batch is replayed with the same ID, so ``handler`` must use that ID to write idempotently.
    Scratch tables are deleted at the end of each batch.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    run_until_idle(stream_df.writeStream.foreachBatch(handle_batch), folder)
