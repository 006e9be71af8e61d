"""Serialize and parse the encrypted context of a drive task, which holds its scope and file list.

A decrypted context is a JSON array of objects whose fields are the task's parameters, all of them strings.
The FILES_INFO parameter is itself JSON: an array with one object per file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    expr,
    forall,
    isnotnull,
    lit,
    map_values,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from gleanery.functions.casts import exact_integer
from gleanery.functions.columns import with_columns_evaluated_once
from gleanery.functions.json_messages import (
    SCALAR_MARKER,
    is_marked,
    get_member,
    build_object_schema,
    get_scalar_text,
    to_json_message,
    with_strict_json,
)
from gleanery.operators.keyring import Keyring

# Maps file metadata columns to their JSON field names in a context.
FILE_JSON_FIELDS = {
    "file_id": "fileId",
    "file_name": "fileName",
    "file_path": "filePath",
    "file_type": "fileType",
    "file_size": "fileSize",
}


def serialize_context(
    job_id: Column, scope: str, sample_size: int | None, files: Column
) -> Column:
    """Serialize a task context to plaintext JSON. ``files`` is an array of structs with the fields in ``FILE_JSON_FIELDS``."""
    files_info = transform(
        files,
        lambda file: struct(
            *(
                file[col_name].alias(json_name)
                for col_name, json_name in FILE_JSON_FIELDS.items()
            )
        ),
    )
    parameters = {
        "JOB_ID": job_id,
        "SCOPE": lit(scope.upper()),
        "FILES_INFO": to_json_message(files_info),
    }
    if sample_size is not None:
        parameters["SAMPLESIZE"] = lit(str(sample_size))
    return to_json_message(
        array(*(create_map(lit(name), value) for name, value in parameters.items()))
    )


def _get_context_parameter(name: str) -> Column:
    """Return the value of a context parameter, using the last occurrence if it is repeated."""
    entries_expr = "flatten(transform(_context, part -> map_entries(part)))"
    return expr(
        f"substr(try_element_at(filter({entries_expr}, m -> m.key = '{SCALAR_MARKER}{name}'), -1).value, 2)"
    )


def _parse_file_info(info: Column) -> Column:
    fields = {
        col_name: get_scalar_text(get_member(info, json_name))
        for col_name, json_name in FILE_JSON_FIELDS.items()
    }
    fields["file_size"] = exact_integer(fields["file_size"])
    return struct(*(value.alias(col_name) for col_name, value in fields.items()))


def with_decrypted_contexts(deliveries_df: DataFrame, keyring: Keyring) -> DataFrame:
    """Decrypt ``sealed_context`` and add the ``job_scope``, ``sample_size`` and ``files`` columns.

    ``files`` is null if the context can't be decrypted or parsed. The other parameters, including the drive's access
    token, are not exposed outside this function.
    """
    decrypted_df = keyring.with_opened(deliveries_df, "sealed_context", "_opened")
    context_schema = ArrayType(MapType(StringType(), StringType()))
    parsed_df = with_strict_json(
        decrypted_df,
        "_context",
        col("_opened.text"),
        context_schema,
        mark_numbers=False,
    )
    all_strings = forall(
        "_context", lambda parameters: forall(map_values(parameters), is_marked)
    )
    files_schema = ArrayType(build_object_schema(FILE_JSON_FIELDS.values()))
    with_files_df = with_strict_json(
        parsed_df,
        "_files",
        when(all_strings, _get_context_parameter("FILES_INFO")),
        files_schema,
    )
    return with_columns_evaluated_once(
        with_files_df,
        job_scope=_get_context_parameter("SCOPE"),
        sample_size=exact_integer(_get_context_parameter("SAMPLESIZE"), "int"),
        files=when(forall("_files", isnotnull), transform("_files", _parse_file_info)),
    ).drop("_opened", "_context", "_files")


def explode_listed_files(decrypted_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per listed file, with ``keep_cols``, the file's 1-based position as ``slot``, and its metadata."""
    files_df = decrypted_df.select(
        *keep_cols, posexplode("files").alias("place", "file")
    )
    return files_df.selectExpr(*keep_cols, "place + 1 AS slot", "file.*")
