"""DuckDB SQL fragments shared by the ``*_SQL`` constants."""

from pyspark.sql.types import DataType, DateType, DecimalType, VarcharType

from gleanery.functions.type_names import TYPE_NAMES
from gleanery.plans.targets import Target


def trimmed(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def upper_case(text: str) -> str:
    return f"upper(replace({text}, 'ß', 'ss'))"


def country_code(text: str) -> str:
    lookup_key = f"replace(regexp_replace(lower({text}), '^the ', ''), ' the ', ' ')"
    return f"""(SELECT arg_max(line.alpha2, line.line_no) FROM country_codes line
                WHERE {lookup_key} IN (lower(line.country_name), lower(line.alpha2), lower(line.alpha3)))"""


def canonical_type(type_name: str) -> str:
    cases = " ".join(
        f"WHEN {type_name} IN {aliases} THEN '{canonical}'"
        for canonical, aliases in TYPE_NAMES.items()
    )
    return f"CASE {cases} END"


def parse_date(text: str, separator: str = "-") -> str:
    pattern = f"[0-9]{{4}}[{separator}][0-9]{{2}}[{separator}][0-9]{{2}}"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001'
                    THEN try_cast(replace({text}, '{separator}', '-') AS DATE) END"""


def json_object(*columns: str, **json_exprs: str) -> str:
    """Build SQL for a compact JSON object of ``columns`` and then the pre-serialized ``json_exprs``, omitting nulls."""
    members = {**{name: f"to_json({name})" for name in columns}, **json_exprs}
    members_sql = ", ".join(
        f"""'"{name}":' || {value}""" for name, value in members.items()
    )
    return f"'{{' || concat_ws(',', {members_sql}) || '}}'"


def json_list(array_expr: str, element_expr: str) -> str:
    """Build SQL for a compact JSON array of the non-null elements; ``element_expr`` refers to each as ``entry``."""
    elements_sql = f"[{element_expr} FOR entry IN {array_expr} IF entry IS NOT NULL]"
    return f"CASE WHEN {array_expr} IS NOT NULL THEN '[' || coalesce(array_to_string({elements_sql}, ','), '') || ']' END"


def _try_cast(text: str, data_type: DataType) -> str:
    if isinstance(data_type, VarcharType):
        return f"CASE WHEN length({text}) <= {data_type.length} THEN {text} END"
    if isinstance(data_type, DateType):
        return parse_date(text)
    pattern = "[+-]?[0-9]+" + (
        rf"(\.[0-9]{{0,{data_type.scale}}})?"
        if isinstance(data_type, DecimalType)
        else ""
    )
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {data_type.simpleString()}) END"


def valid_messages(target: Target) -> str:
    """Build a subquery selecting ``seq`` and the typed columns of the record messages that are valid for ``target``."""
    cast_exprs = [
        _try_cast(f"(object ->> '{name}')", data_type) + f" AS {name}"
        for name, data_type in target.columns.items()
    ]
    type_checks = [
        f"""(coalesce(json_type(object, '{name}'), 'NULL') = 'NULL'
             OR {name} IS NOT NULL AND json_type(object, '{name}') NOT IN ('OBJECT', 'ARRAY'))"""
        for name in target.columns
    ]
    key_checks = [f"{name} IS NOT NULL" for name in target.primary_key]
    return f"""(
        SELECT * EXCLUDE (object)
        FROM (SELECT seq, object, {", ".join(cast_exprs)}
              FROM (SELECT seq, CASE WHEN json_valid(body) THEN body END AS object
                    FROM record_messages WHERE collection_name = '{target.name}'))
        WHERE {" AND ".join(type_checks + key_checks)})"""


def loaded_rows(target: Target) -> str:
    """Build a subquery that deduplicates ``valid_messages`` by primary key, keeping the lowest ``seq``."""
    key_sql = ", ".join(target.primary_key)
    return f"(SELECT * FROM {valid_messages(target)} QUALIFY seq = min(seq) OVER (PARTITION BY {key_sql}))"
