"""Serialize objects to compact JSON messages, and strictly parse JSON with a known schema.

``from_json`` alone is too permissive for a loader. It ignores content after the first value, converts numbers
to text via doubles, and returns the same text for an object as for a string containing that object's JSON.
To avoid this, strings and numbers are first rewritten as strings with a marker prefix, and the value is
parsed inside an envelope. The envelope's keys have no marker, so the input cannot spoof them.
"""

import json
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    create_map,
    expr,
    from_json,
    isnotnull,
    length,
    lit,
    regexp_replace,
    split,
    startswith,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from gleanery.functions.columns import bind_once, with_columns_evaluated_once

SCALAR_MARKER = ":"

# Spark's default timestamp output formats truncate to milliseconds.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_STRING = r'(?s)"((?:[^"\\]++|\\.?)*+)"?'
_NUMBER = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def to_json_message(value: Column) -> Column:
    """Serialize to compact JSON, preserving field order and omitting null fields."""
    return to_json(value, {"ignoreNullFields": "true", **MICROSECOND_TIMESTAMP_OPTIONS})


def json_member(name: Column | str, value: Column) -> Column:
    """Serialize a single ``"name":value`` member. Return null if the value is null."""
    object_json = to_json_message(create_map(lit(name), value))
    return when(
        isnotnull(value),
        bind_once(object_json, lambda text: substr(text, lit(2), length(text) - 2)),
    )


def json_object(members: Column) -> Column:
    """Build a JSON object from an array of ``json_member`` values, for members that vary by row."""
    return concat(lit("{"), array_join(members, ","), lit("}"))


def build_object_schema(member_names: Iterable[str]) -> StructType:
    """Build the ``with_strict_json`` schema that selects the given members of an object."""
    return StructType(
        [StructField(SCALAR_MARKER + name, StringType()) for name in member_names]
    )


def with_strict_json(
    df: DataFrame,
    name: str,
    text: Column,
    schema: DataType,
    *,
    mark_numbers: bool = True,
) -> DataFrame:
    """Parse ``text`` into column ``name``, which is null unless ``text`` is exactly one JSON value matching ``schema``.

    The leaves of ``schema`` are strings; read them with ``get_member``, ``is_marked`` and ``get_scalar_text``.
    """
    if mark_numbers:
        marked_json = regexp_replace(
            text, f"{_STRING}|{_NUMBER}", f'"{SCALAR_MARKER}$1$2"'
        )
    else:
        marked_json = regexp_replace(text, _STRING, f'"{SCALAR_MARKER}$1"')
    envelope = concat(lit('{"parts":{"value":['), marked_json, lit('],"end":[]}}'))
    envelope_schema = (
        StructType()
        .add("parts", MapType(StringType(), ArrayType(schema)))
        .add("broken", StringType())
    )
    value_sql = f"""
        CASE WHEN {name}.broken IS NULL AND map_keys({name}.parts) = array('value', 'end')
                  AND size({name}.parts['value']) = 1
             THEN get({name}.parts['value'], 0) END"""
    parsed_df = with_columns_evaluated_once(
        df, **{name: from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)}
    )
    return parsed_df.withColumn(name, expr(value_sql))


def _parse_canonical_message(text: Column, member_names: Sequence[str]) -> Column:
    """Return an array: '}' if the message is canonical (else ''), then each member's marked leaf ('' if absent)."""
    string_pattern = r'"([^\x00-\x1f"\\]*+)"'
    integer_pattern = r"(-?+[1-9][0-9]*+|0)"
    # The colon before each value doubles as its marker, so a member's three capture groups concatenate to its leaf.
    value_pattern = (
        rf'({SCALAR_MARKER})(?:{string_pattern}|{integer_pattern})(?:,(?=")|(?=\}}))'
    )
    members_pattern = "".join(
        f"(?:{re.escape(json.dumps(member))}{value_pattern})?+"
        for member in member_names
    )
    closing_group = 3 * len(member_names) + 1
    replacements = [
        f"${closing_group}",
        *(f"${group}${group + 1}${group + 2}" for group in range(1, closing_group, 3)),
    ]
    return split(
        regexp_replace(
            text, rf"(?s)\A(?:\{{{members_pattern}(\}}\z)|.*)", "\n".join(replacements)
        ),
        "\n",
    )


def with_flat_json_object(
    df: DataFrame, name: str, text: Column, member_names: Sequence[str]
) -> DataFrame:
    """Apply ``with_strict_json`` with ``build_object_schema(member_names)``, using a fast path for canonical messages.

    A canonical message is in the format that extraction writes: compact, with members in order and no escapes or
    fractions. A single regex match validates and parses it, so only other messages reach the more expensive parser.
    """
    is_canonical = expr("_usual[0] != ''")
    leaves = (
        expr(f"nullif(_usual[{index}], '')").alias(SCALAR_MARKER + member)
        for index, member in enumerate(member_names, 1)
    )
    fast_path_df = df.withColumn("_usual", _parse_canonical_message(text, member_names))
    parsed_df = with_strict_json(
        fast_path_df, name, when(~is_canonical, text), build_object_schema(member_names)
    )
    return parsed_df.withColumn(
        name, when(is_canonical, struct(*leaves)).otherwise(col(name))
    ).drop("_usual")


def get_member(parsed: Column, name: str) -> Column:
    """Return a member's leaf value from a parsed object, or null if the member is absent or null."""
    return parsed[SCALAR_MARKER + name]


def is_marked(leaf: Column) -> Column:
    """Check whether a leaf was a JSON string, or a number parsed with ``mark_numbers`` enabled."""
    return startswith(leaf, lit(SCALAR_MARKER))


def get_scalar_text(leaf: Column) -> Column:
    """Return a string's content, or the literal text of a marked number or a boolean; null for objects and arrays."""
    return when(is_marked(leaf), substr(leaf, lit(2))).when(
        leaf.isin("true", "false"), leaf
    )
