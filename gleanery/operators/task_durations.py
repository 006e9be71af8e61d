"""Task duration statistics and forecasts per drive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    expr,
    percentile_approx,
    regr_intercept,
    regr_slope,
)

# A quantile's rank error is at most the task count divided by this value.
QUANTILE_ACCURACY = 1000


def compute_task_durations(jobs_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Return each task's ``source_id``, ``seconds`` and ``objects``, from its latest report with both timestamps.

    Tasks with a negative duration or an unknown job are excluded, as they provide no information about a drive.
    """
    durations_df = reports_df.filter(
        "time_started IS NOT NULL AND time_completed IS NOT NULL"
    ).withColumn(
        "seconds",
        expr("(unix_micros(time_completed) - unix_micros(time_started)) / 1e6"),
    )
    latest_df = durations_df.groupBy("task_id").agg(
        expr(
            "max_by(struct(job_id, seconds, objects_extracted AS objects), seq) AS report"
        )
    )
    job_sources_df = jobs_df.filter("source_id IS NOT NULL").select(
        "job_id", "source_id"
    )
    return (
        latest_df.select("report.*")
        .filter("seconds >= 0")
        .join(job_sources_df, "job_id")
        .drop("job_id")
    )


def compute_duration_quantiles(tasks_df: DataFrame) -> DataFrame:
    """Compute each drive's task count and approximate p50, p90 and p99 durations in seconds."""
    quantiles_df = tasks_df.groupBy("source_id").agg(
        count("*").alias("tasks"),
        percentile_approx("seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
            "found"
        ),
    )
    return quantiles_df.selectExpr(
        "source_id",
        "tasks",
        "found[0] AS p50_seconds",
        "found[1] AS p90_seconds",
        "found[2] AS p99_seconds",
    )


def fit_task_costs(tasks_df: DataFrame) -> DataFrame:
    """Fit the least-squares regression ``seconds = setup_seconds + seconds_per_object * objects`` for each drive."""
    regression_df = (
        tasks_df.filter("objects IS NOT NULL")
        .groupBy("source_id")
        .agg(
            count("*").alias("tasks"),
            regr_intercept("seconds", "objects").alias("setup_seconds"),
            regr_slope("seconds", "objects").alias("seconds_per_object"),
            expr("min(objects) < max(objects) AS determined"),
        )
    )
    return regression_df.filter("determined").drop("determined")


def with_forecast(costs_df: DataFrame, objects: int) -> DataFrame:
    """Add ``forecast_seconds``, the predicted duration of a task that extracts the given number of objects."""
    return costs_df.withColumn(
        "forecast_seconds", expr(f"setup_seconds + seconds_per_object * {objects}")
    )
