"""Read Kafka topics as message queues. Requires the spark-sql-kafka package on the cluster.

A record's key is the job ID, its value is the message body, and its topic is the collection name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Maximum number of partitions per topic that can be encoded in ``seq``.
MAX_PARTITIONS = 2**16


def to_record_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``record_messages`` schema.

    ``seq`` is unique within a topic and increases within a partition, and therefore within a job.
    """
    return kafka_df.selectExpr(
        f"offset * {MAX_PARTITIONS} + partition AS seq",
        "string(key) AS job_id",
        "topic AS collection_name",
        "timestamp AS posted_at",
        "string(value) AS body",
    )


def stream_topics(
    spark: SparkSession, servers: str, topics: Sequence[str], **options: str
) -> DataFrame:
    """Stream the given topics from the earliest offsets, in the schema that the streaming loaders expect."""
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    }
    return to_record_messages(
        spark.readStream.format("kafka").options(**{**defaults, **options}).load()
    )
