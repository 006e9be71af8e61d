"""Process any number of stored sample requests in a single run.

Requests stay in a DataFrame. Each collection is read once, its first rows are joined to the requests by row index,
and a single expression builds each message from its request's attribute list.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, least, lit, when

from gleanery.operators.frames import union_all
from gleanery.operators.sampling import take_first_rows_with_index
from gleanery.plans import stored_requests
from gleanery.plans.spec import INVALID_SPEC, SAMPLE, UNKNOWN_COLLECTION
from gleanery.plans.transformations import Registry
from gleanery.session import run_concurrently
from gleanery.sinks.publish import PublishedOutput, publish
from gleanery.storage import materialize_with_metrics, scratch_scope


@dataclass(frozen=True)
class SampleRequestResult:
    """Sample outputs: ``messages`` has ``job_id``, the row key and ``message``; ``jobs`` has each request's ``state``.

    Valid requests are 'succeeded' with an ``objects_extracted`` count; others are 'skipped' with a ``problem`` code.
    """

    messages: PublishedOutput
    jobs: PublishedOutput


def _validate_requests(
    requests_df: DataFrame, collections: Mapping[str, DataFrame]
) -> DataFrame:
    is_known_collection = col("collection_name").isin(*collections).eqNullSafe(True)
    error_code = when(~is_known_collection, UNKNOWN_COLLECTION).when(
        expr("(size(attrs) > 0) IS NOT TRUE"), INVALID_SPEC
    )
    for name, collection_df in collections.items():
        error_code = error_code.when(
            col("collection_name") == name,
            stored_requests.first_attribute_problem(collection_df),
        )
    return requests_df.select(
        "job_id", "collection_name", "sample_size", "attrs", error_code.alias("problem")
    )


def serve_sample_requests(
    requests_df: DataFrame,
    collections: Mapping[str, DataFrame],
    key: str,
    registry: Registry,
    folder: str,
) -> SampleRequestResult:
    """For each request with scope 'sample' and a positive size, publish its collection's first rows ordered by ``key``.

    ``requests_df`` holds the requests for one relational source and has the ``extraction_jobs`` schema. Requests may
    use the three standard transformations.
    """
    spark = requests_df.sparkSession
    sample_requests_df = _validate_requests(
        requests_df.filter(f"job_scope = '{SAMPLE}' AND sample_size > 0"), collections
    )
    request_filters = {
        name: isnull("problem") & (col("collection_name") == name)
        for name in collections
    }
    max_sample_sizes = {
        name: F.max(when(condition, col("sample_size")))
        for name, condition in request_filters.items()
    }

    def build_messages(name: str, collection_df: DataFrame) -> DataFrame:
        first_rows_df = take_first_rows_with_index(
            collection_df, metrics[name] or 0, [key]
        )
        valid_requests_df = validated_df.filter(request_filters[name]).withColumn(
            "object_count", least("sample_size", lit(first_rows_df.count()))
        )
        request_rows_df = stored_requests.pair_with_first_rows(
            valid_requests_df, first_rows_df
        )
        messages_df = stored_requests.with_requested_message(
            request_rows_df, collection_df, registry, metrics["_chain"]
        )
        return messages_df.select("job_id", key, "message")

    with scratch_scope(spark):
        validated_df, metrics = materialize_with_metrics(
            sample_requests_df,
            _chain=stored_requests.longest_chain(),
            **max_sample_sizes,
        )
        message_dfs = run_concurrently(
            spark,
            [partial(build_messages, name, df) for name, df in collections.items()],
        )
        messages_output = publish(union_all(message_dfs), f"{folder}/messages")
        jobs_df = validated_df.join(
            messages_output.rows.groupBy("job_id").count(), "job_id", "left"
        ).selectExpr(
            "job_id",
            "IF(problem IS NULL, 'succeeded', 'skipped') AS state",
            "IF(problem IS NULL, coalesce(count, 0), NULL) AS objects_extracted",
            "problem",
        )
        return SampleRequestResult(messages_output, publish(jobs_df, f"{folder}/jobs"))
