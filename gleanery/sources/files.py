"""Batch and streaming readers for file-based collections with an explicit schema."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gleanery.functions.json_messages import MICROSECOND_TIMESTAMP_OPTIONS
from gleanery.storage import resolve_hadoop_path

# Avro needs the spark-avro package on the cluster.
FORMATS = ("parquet", "orc", "avro", "json", "csv", "text")

BYTES_PER_CORE = 128 * 2**20

# RFC 4180, preserving whitespace. An unquoted empty field is null and a quoted one is an empty string.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def _get_dialect_options(file_format: str) -> dict[str, str]:
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown file format '{file_format}'; choose one of {', '.join(FORMATS)}"
        )
    return dict(_CSV_DIALECT) if file_format == "csv" else {}


def get_write_options(file_format: str) -> dict[str, str]:
    """Return the writer options for lossless output in the given format."""
    return _get_dialect_options(file_format) | (
        MICROSECOND_TIMESTAMP_OPTIONS if file_format in ("csv", "json") else {}
    )


def get_read_options(file_format: str) -> dict[str, str]:
    """Return the reader options that round-trip data written with ``get_write_options``."""
    options = _get_dialect_options(file_format)
    if file_format == "csv":
        # The reader replaces unquoted empty fields with nullValue, then converts that sentinel to null.
        # The default, an empty string, would also convert quoted empty fields to null.
        options.update(multiLine="true", nullValue=uuid.uuid4().hex)
    if file_format in ("csv", "json"):
        options.update(mode="FAILFAST")
    return options


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a file or directory without schema inference. A malformed record fails the job."""
    return spark.read.load(
        path, file_format, schema, **{**get_read_options(file_format), **options}
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single file, as a stream.

    A backlog is processed in micro-batches of a few tasks per core, unless ``files_per_batch`` is set.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader.option(
            "maxBytesPerTrigger",
            4 * spark.sparkContext.defaultParallelism * BYTES_PER_CORE,
        )
    # By default Spark ignores files a week older than the newest; late-arriving files must still be processed.
    reader.option("maxFileAge", "36500d")
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.isFile(hadoop_path):
        return reader.parquet(path)
    # The file source requires a directory or a glob, so match a single file with a glob.
    glob_pattern = (
        f"{hadoop_path.getParent().toString() or '.'}/{{{hadoop_path.getName()}}}"
    )
    return reader.parquet(glob_pattern)
