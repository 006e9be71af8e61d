import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import ArrayType, StringType, StructType, VariantType

from gleanery.operators.type_trees import (
    REFERENCE,
    build_declared_type_document,
    infer_type_documents,
)
from gleanery.queries import metadata
from tests import models
from tests.support import (
    assert_same_rows,
    collect_as_dicts,
    create_dataframe,
    run_query_on_datasets,
)


def infer_merged_type(values):
    def filter_by_type(python_type):
        return [value for value in values if type(value) is python_type]

    numeric_type = (
        "decimal"
        if any(set(text) & set(".eE") for text in filter_by_type(models.RawJsonNumber))
        else "integer"
    )
    scalar_types = [
        (bool, "boolean"),
        (models.RawJsonNumber, numeric_type),
        (str, "string"),
    ]
    types = [
        {"kind": "value", "dataType": name}
        for python_type, name in scalar_types
        if filter_by_type(python_type)
    ]
    if filter_by_type(list):
        types.append(
            {
                "kind": "list",
                "entryType": infer_merged_type(
                    [element for array in filter_by_type(list) for element in array]
                ),
            }
        )
    if filter_by_type(dict):
        field_types = {
            name: infer_merged_type([obj.get(name) for obj in filter_by_type(dict)])
            for name in sorted(set().union(*filter_by_type(dict)))
        }
        attributes = [
            {"name": name, "type": field_type}
            for name, field_type in field_types.items()
            if field_type
        ]
        types.append({"kind": "object", "attributes": attributes or None})
    return (
        {"kind": "union", "possibleTypes": types}
        if types[1:]
        else next(iter(types), None)
    )


def arrow_type_to_type_tree(arrow_type):
    if pa.types.is_list(arrow_type):
        return {
            "kind": "list",
            "entryType": arrow_type_to_type_tree(arrow_type.value_type),
        }
    if pa.types.is_struct(arrow_type):
        return {
            "kind": "object",
            "attributes": [
                {"name": f.name, "type": arrow_type_to_type_tree(f.type)}
                for f in arrow_type
            ],
        }
    return {
        "kind": "value",
        "dataType": "integer" if pa.types.is_integer(arrow_type) else "string",
    }


def build_schema_document(name, entry_type):
    return models.compact(
        models.prune_fields(
            {"name": name, "type": {"kind": "list", "entryType": entry_type}}, {}
        )
    )


def expected_message_schemas(messages):
    parsed = [
        (name, body)
        for name, text in messages
        if isinstance(body := models.parse_json(text), dict)
    ]
    return [
        (
            name,
            build_schema_document(
                name, infer_merged_type([b for n, b in parsed if n == name])
            ),
        )
        for name in dict(parsed)
    ]


def test_nested_metadata_documents_match_profile_and_message_schemas(spark, all_tables):
    for tables, actual in run_query_on_datasets(
        spark, metadata.nested_metadata_documents, all_tables
    ):
        profile_type = arrow_type_to_type_tree(
            pa.struct(pq.read_schema(f"{tables.folder}/employee_profiles.parquet"))
        )
        message_schemas = expected_message_schemas(
            (row["collection_name"], row["body"]) for row in tables["record_messages"]
        )
        expected = [
            ("table", "Employees", build_schema_document("Employees", profile_type)),
            *(("messages", *row) for row in message_schemas),
        ]
        assert_same_rows(actual, expected)


def test_type_inference_handles_path_like_field_names_unions_and_deep_nesting(spark):
    bodies = [
        '{"a.b":1,"a":{"b":"x","[]":true},"":[],"n":null}',
        '{"a":[1,2e0,[null]],"é":{},"Z":-0}',
        '{"a":false}',
    ]
    messages = [*(("odd", body) for body in bodies), ("bare", "{}"), ("none", "[]")]
    nested_message = ("deep", '{"a":' + "[" * 20_000 + "]" * 20_000 + "}")
    actual = collect_as_dicts(
        infer_type_documents(
            create_dataframe(
                spark,
                [*messages, nested_message],
                "collection_name string, body string",
            )
        )
    )
    assert_same_rows(
        [row for row in actual if row["collection_name"] != "deep"],
        expected_message_schemas(messages),
    )
    assert max(row["document"].count('"list"') for row in actual) == 20_001


def test_declared_recursive_type_uses_named_reference():
    folder_ref_metadata = {REFERENCE: "Folder"}
    reference = {"kind": "reference", "reference": "Folder"}
    folder_schema = (
        StructType()
        .add("name", StringType())
        .add("below", ArrayType(VariantType()), metadata=folder_ref_metadata)
    )
    schema = StructType().add("root", VariantType(), metadata=folder_ref_metadata)
    document = json.loads(
        build_declared_type_document("Drives", schema, {"Folder": folder_schema})
    )
    assert document["type"]["entryType"]["attributes"] == [
        {"name": "root", "type": reference}
    ]
    (declared_type,) = document["types"]
    assert declared_type["name"] == "Folder"
    assert declared_type["type"]["attributes"][1]["type"] == {
        "kind": "list",
        "entryType": reference,
    }
