"""Build, parse and write the JSON messages for document chunks."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    expr,
    from_json,
    isnotnull,
    struct,
    transform,
    when,
)

from gleanery.functions.columns import with_columns_evaluated_once
from gleanery.functions.json_messages import json_member, json_object, to_json_message
from gleanery.jobs.ledger import Job
from gleanery.operators.file_text import explode_chunks
from gleanery.plans.spec import INVALID_SPEC, UNKNOWN_COLUMN, SpecProblem
from gleanery.sinks.publish import OUTPUT, PublishedOutput, publish

# Maps each chunk column to its JSON field name and data type.
CHUNK_MEMBERS = {
    "file_name": ("fileName", "string"),
    "file_path": ("filePath", "string"),
    "file_type": ("fileType", "string"),
    "file_size": ("fileSize", "bigint"),
    "file_content": ("fileContent", "string"),
    "chunk_number": ("chunkNumber", "int"),
}
# Maps the request attributes of a drive's 'Files' collection to chunk columns.
_ATTRIBUTE_COLUMNS = {
    "Name": "file_name",
    "Path": "file_path",
    "Type": "file_type",
    "Size": "file_size",
    "Content": "file_content",
    "ChunkNumber": "chunk_number",
}
FILE_ATTRIBUTES = tuple(_ATTRIBUTE_COLUMNS)


def build_chunk_message(attributes: Sequence[str] = FILE_ATTRIBUTES) -> Column:
    """Build a JSON message with the given attributes from the ``CHUNK_MEMBERS`` columns."""
    if not attributes:
        raise SpecProblem(INVALID_SPEC, "At least one attribute is needed")
    if unknown := [name for name in attributes if name not in _ATTRIBUTE_COLUMNS]:
        raise SpecProblem(UNKNOWN_COLUMN, f"'Files' has no column '{unknown[0]}'")
    columns = [_ATTRIBUTE_COLUMNS[name] for name in dict.fromkeys(attributes)]
    return to_json_message(
        struct(*(col(column).alias(CHUNK_MEMBERS[column][0]) for column in columns))
    )


def build_requested_chunk_message(attr_names: Column) -> Column:
    """Build a JSON message from a per-row attribute list, skipping duplicates and attributes a drive doesn't declare."""

    def build_member(attr_name: Column) -> Column:
        declared_columns = {
            name: column
            for name, column in _ATTRIBUTE_COLUMNS.items()
            if name != "Name"
        }
        members = {
            name: json_member(CHUNK_MEMBERS[column][0], col(column))
            for name, column in declared_columns.items()
        }
        return coalesce(
            *(when(attr_name == name, member) for name, member in members.items())
        )

    return json_object(transform(array_distinct(attr_names), build_member))


def parse_chunk_messages(
    messages_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Parse ``message`` into the ``CHUNK_MEMBERS`` columns, retaining ``passthrough_columns``."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in CHUNK_MEMBERS.values()
    )
    parsed_df = with_columns_evaluated_once(
        messages_df, chunk=from_json("message", schema)
    )
    return parsed_df.selectExpr(
        *passthrough_columns,
        *(f"chunk.{name} AS {column}" for column, (name, _) in CHUNK_MEMBERS.items()),
    )


def deliver_chunks(
    files: DataFrame, message: Column, tags: Sequence[str], job: Job, request: object
) -> PublishedOutput:
    """Write file chunks to the job's folder in a single pass. ``files`` must have ``status`` and ``pieces`` columns.

    The 'messages' output has one row per chunk, with the ``tags`` and ``message``. Files with no chunks are written with
    their ``tags`` and ``status`` to 'failures' if their content is missing or unreadable, otherwise to 'passed_over'.
    """
    output_sql = f"""
        CASE WHEN chunk_number IS NOT NULL THEN 'messages' WHEN status IN ('missing', 'unreadable') THEN 'failures'
             ELSE 'passed_over' END AS {OUTPUT}"""
    routed_df = explode_chunks(
        files, col("pieces"), *files.drop("pieces").columns, keep_empty=True
    ).select(
        *tags,
        "status",
        when(isnotnull("chunk_number"), message).alias("message"),
        expr(output_sql),
        expr("coalesce(chunk_number, 1) = 1 AS opens_file"),
    )
    counts = {"objects": count_if("opens_file"), "extracted": count("message")}
    return job.run(
        partial(
            publish,
            routed_df,
            split_by=OUTPUT,
            counts=counts,
            unwritten=["opens_file"],
            request=request,
        )
    )
