"""Kafka sink. Requires the spark-sql-kafka package on the cluster."""

from pyspark.sql import DataFrame


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert rows to Kafka records with ``job_id`` as the key and ``message`` as the value."""
    return messages_df.selectExpr("binary(job_id) AS key", "binary(message) AS value")


def write_to_topic(
    messages_df: DataFrame, bootstrap_servers: str, topic: str, **options: str
) -> None:
    """Write messages with at-least-once delivery; the loaders handle duplicates caused by task retries."""
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        **options,
    }
    to_kafka_records(messages_df).write.format("kafka").options(**kafka_options).save()
