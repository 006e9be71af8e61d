"""Extract text from binary file content and split it into numbered chunks. None of these operations shuffle."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    startswith,
    substr,
    try_validate_utf8,
    when,
    zeroifnull,
)

from gleanery.functions.chunking import chunks
from gleanery.functions.columns import with_columns_evaluated_once
from gleanery.functions.office_xml import document_text
from gleanery.functions.text import has_text

# A reader extracts text from a file's bytes. It returns None or raises if the file is unreadable.
Readers = Mapping[str, Callable[[bytes], str | None]]

# Magic bytes for each container format. Files that match none of these are treated as plain text.
FILE_SIGNATURES = {
    "zip": b"PK\x03\x04",
    "pdf": b"%PDF-",
    "rtf": b"{\\rtf",
    "compound": b"\xd0\xcf\x11\xe0",
}
STANDARD_READERS: Readers = {"zip": document_text}

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def detect_container_format(content: Column) -> Column:
    """Return the ``FILE_SIGNATURES`` key matching the magic bytes, 'text' if none matches, or null for null content."""
    matches = [
        when(startswith(content, lit(signature)), name)
        for name, signature in FILE_SIGNATURES.items()
    ]
    return coalesce(*matches, when(isnotnull(content), "text"))


def _make_reader_udf(readers: Readers) -> Callable[[Column, Column], Column]:
    def read_file(file_format: str, content: bytes) -> bytes | None:
        try:
            text = readers[file_format](content)
        except Exception:
            # Corrupt files raise a wide range of codec-specific errors, none of which should fail the job.
            return None
        return None if text is None else text.encode(errors="replace")

    def read_containers(file_formats: pa.Array, contents: pa.Array) -> pa.Array:
        files = zip(file_formats.to_pylist(), contents.to_pylist())
        return pa.array(
            [
                content and read_file(file_format, content)
                for file_format, content in files
            ],
            pa.string(),
        )

    return arrow_udf(read_containers, "string")


def with_file_text(files: DataFrame, readers: Readers = STANDARD_READERS) -> DataFrame:
    """Replace ``content`` with ``file_text`` and a ``status`` of 'ok', 'blank', 'unreadable' or 'missing'.

    The format is detected from the content, never the file name. Only formats with a reader pass through Python.
    All other files must be UTF-8 and are decoded in the JVM, stripping one leading byte order mark.
    """
    content = col("content")
    container = col("_container")
    text = col("file_text")
    has_reader = container.isin(*readers)
    start = when(
        startswith(content, lit(_BYTE_ORDER_MARK)), len(_BYTE_ORDER_MARK) + 1
    ).otherwise(1)
    decoded = try_validate_utf8(substr(content, start).cast("string"))
    extracted = _make_reader_udf(readers)(container, when(has_reader, content))
    texts = with_columns_evaluated_once(
        files.withColumn("_container", detect_container_format(content)),
        file_text=when(has_reader, extracted).otherwise(decoded),
    )
    status = (
        when(isnull(container), "missing")
        .when(isnull(text), "unreadable")
        .when(has_text(text), "ok")
    )
    return texts.withColumn("status", status.otherwise("blank")).drop(
        "content", "_container"
    )


def with_file_chunks(
    files: DataFrame, readers: Readers = STANDARD_READERS
) -> DataFrame:
    """Apply ``with_file_text``, then replace the text with the chunk array ``pieces`` and its length, ``chunk_count``."""
    chunked = with_columns_evaluated_once(
        with_file_text(files, readers), pieces=chunks(col("file_text"))
    ).drop("file_text")
    return chunked.withColumn("chunk_count", zeroifnull(array_size("pieces")))


def take_chunks(count: Column) -> Column:
    """Return the first ``count`` chunks in ``pieces``, or none if ``count`` is less than 1."""
    return F.slice("pieces", lit(1), greatest(count, lit(0)).cast("int"))


def chunk_count(text: Column) -> Column:
    """Return the number of chunks in ``text``, or 0 if it is null or blank."""
    return coalesce(array_size(chunks(text)), lit(0))


def explode_chunks(
    df: DataFrame, chunk_array: Column, *keep_cols: str, keep_empty: bool = False
) -> DataFrame:
    """Explode ``chunk_array`` into rows of ``keep_cols``, a 1-based ``chunk_number`` and ``file_content``.

    If ``keep_empty`` is set, a row with no chunks is kept with null ``chunk_number`` and ``file_content``.
    """
    explode = posexplode_outer if keep_empty else posexplode
    exploded = df.select(
        *keep_cols, explode(chunk_array).alias("chunk_number", "file_content")
    )
    return exploded.withColumn("chunk_number", expr("chunk_number + 1"))
