"""Split text at line boundaries into message-sized chunks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    decode,
    encode,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    rtrim,
    transform,
    when,
)

from gleanery.functions.text import has_text

CHUNK_BYTES = 5 * 1024


def chunks(text: Column, limit: int = CHUNK_BYTES) -> Column:
    """Split text into an array of chunks. Return null for null or blank text.

    Lines end at LF or CRLF, and trailing empty lines are dropped. A chunk accumulates lines, each
    followed by a space, until it exceeds ``limit`` UTF-8 bytes. Lines are never split.

    A chunk is therefore ``limit`` bytes plus the rest of the current line. Decoding as Latin-1 gives one
    character per byte, so a single regex pass finds all chunk boundaries in linear time.
    """
    newline, space = lit("\n"), lit(" ")
    normalized_text = concat(
        rtrim(replace(text, lit("\r\n"), newline), newline), newline
    )
    latin1_chunks = regexp_extract_all(
        decode(normalized_text.cast("binary"), "ISO-8859-1"),
        lit(rf"(?s).{{{limit}}}[^\n]*+\n|.+"),
        0,
    )
    utf8_chunks = transform(
        latin1_chunks,
        lambda chunk: replace(
            encode(chunk, "ISO-8859-1").cast("string"), newline, space
        ),
    )
    single_chunk = array(replace(normalized_text, newline, space))
    return when(
        has_text(text),
        when(octet_length(text) <= limit, single_chunk).otherwise(utf8_chunks),
    )
