"""Describe a hierarchical collection's full type tree as the JSON document that clients use to build nested requests.

Each type has a ``kind`` and one other field: ``dataType`` for a 'value', ``entryType`` for a 'list', ``attributes``
for an 'object', ``possibleTypes`` for a 'union', and the name of a declared type for a 'reference'.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cache
from hashlib import blake2b
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, struct
from pyspark.sql.types import ArrayType, DataType, StructType

from gleanery.functions.json_documents import parse_objects, render
from gleanery.operators.profiling import get_canonical_type_name
from gleanery.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Field metadata key that names the declared type of the field's values, or of its array elements.
REFERENCE = "reference"

_KINDS = {bool: "boolean", str: "string", list: "list", dict: "object"}
_UNION_ORDER = ("boolean", "integer", "decimal", "string", "list", "object")
_ROOT = b""


def _build_named_type(name: str, type_descriptor: dict) -> dict:
    return {"name": name, "type": type_descriptor}


def _build_collection_type(name: str, entry_type: dict) -> dict:
    return _build_named_type(name, {"kind": "list", "entryType": entry_type})


def _describe_declared_type(data_type: DataType, reference: str | None = None) -> dict:
    if isinstance(data_type, ArrayType):
        return {
            "kind": "list",
            "entryType": _describe_declared_type(data_type.elementType, reference),
        }
    if reference:
        return {"kind": "reference", "reference": reference}
    if isinstance(data_type, StructType):
        fields = [
            _build_named_type(
                f.name, _describe_declared_type(f.dataType, f.metadata.get(REFERENCE))
            )
            for f in data_type
        ]
        return {"kind": "object", "attributes": fields or None}
    return {"kind": "value", "dataType": get_canonical_type_name(data_type)}


def build_declared_type_document(
    name: str, schema: StructType, types: Mapping[str, DataType] | None = None
) -> str:
    """Build the type document for a collection with a declared schema.

    Spark types can't be recursive. Pass a recursive type by name in ``types``, and set that name under ``REFERENCE``
    in the metadata of every field that holds it, including the type's own fields.
    """
    named_types = [
        _build_named_type(type_name, _describe_declared_type(data_type))
        for type_name, data_type in (types or {}).items()
    ]
    return render(
        _build_collection_type(name, _describe_declared_type(schema))
        | {"types": named_types or None},
        {},
    ).decode()


def _infer_json_kind(value: Any) -> str:
    return _KINDS.get(type(value)) or (
        "integer" if value.lstrip(b"-").isdigit() else "decimal"
    )


def _hash_child_path(parent: bytes, member: str | None) -> tuple[bytes, bytes | None]:
    """Return a child's path hash and UTF-8 field name. A ``member`` of None denotes an array's elements."""
    encoded_name = None if member is None else member.encode(errors="surrogatepass")
    return (
        blake2b(
            b"[]" if encoded_name is None else b"." + encoded_name,
            key=parent,
            digest_size=16,
        ).digest(),
        encoded_name,
    )


def _extract_json_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths, hash_child = set(), cache(_hash_child_path)
        for collection, document in zip(
            batch["collection_name"].to_pylist(), parse_objects(batch["body"])
        ):
            stack = [(None, _ROOT, None, document)]
            while stack:
                parent_hash, path_hash, name, value = stack.pop()
                if value is not None:
                    paths.add(
                        (
                            collection,
                            name,
                            parent_hash,
                            path_hash,
                            _infer_json_kind(value),
                        )
                    )
                if isinstance(value, dict):
                    stack += [
                        (path_hash, *hash_child(path_hash, key), child)
                        for key, child in value.items()
                    ]
                elif isinstance(value, list):
                    stack += [
                        (path_hash, *hash_child(path_hash, None), element)
                        for element in value
                    ]
        if paths:
            arrow_types = (
                pa.string(),
                pa.binary(),
                pa.binary(),
                pa.binary(),
                pa.string(),
            )
            columns = list(map(pa.array, zip(*paths), arrow_types))
            yield pa.record_batch(
                columns, ["collection_name", "name", "parent", "place", "kind"]
            )


def _build_inferred_type_document(collection: str, places: list[dict]) -> bytes:
    """Build the type document without recursion: each path's type is shared with its parent and updated in place."""
    kinds_by_path = defaultdict(set)
    types_by_path = defaultdict(dict)
    element_types = {}
    field_types = defaultdict(dict)
    for name, parent_hash, path_hash, kind in map(dict.values, places):
        kinds_by_path[path_hash].add(kind)
        if name is None:
            element_types[parent_hash] = types_by_path[path_hash]
        else:
            field_types[parent_hash][name.decode(errors="surrogatepass")] = (
                types_by_path[path_hash]
            )
    for path_hash, kinds in kinds_by_path.items():
        attributes = [
            _build_named_type(name, field_types[path_hash][name])
            for name in sorted(field_types[path_hash])
        ]
        nested_types = {
            "list": {"entryType": element_types.get(path_hash)},
            "object": {"attributes": attributes or None},
        }
        kinds -= {"integer"} if "decimal" in kinds else set()
        possible_types = [
            (
                {"kind": kind, **nested_types[kind]}
                if kind in nested_types
                else {"kind": "value", "dataType": kind}
            )
            for kind in sorted(kinds, key=_UNION_ORDER.index)
        ]
        types_by_path[path_hash].update(
            possible_types[0]
            if len(possible_types) == 1
            else {"kind": "union", "possibleTypes": possible_types}
        )
    return render(_build_collection_type(collection, types_by_path[_ROOT]), {})


def infer_type_documents(messages_df: DataFrame) -> DataFrame:
    """Infer a type ``document`` for each ``collection_name`` from its JSON objects, at any nesting depth.

    Nulls are ignored because they carry no type information. Messages are reduced to their distinct paths before the
    shuffle, so the data that a task collects is bounded by the size of the document that it builds.
    """

    def build_documents(collections: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _build_inferred_type_document,
                collections.to_pylist(),
                paths.to_pylist(),
            ),
            pa.string(),
        )

    schema = (
        "collection_name string, name binary, parent binary, place binary, kind string"
    )
    paths_df = (
        messages_df.select("collection_name", "body")
        .mapInArrow(_extract_json_paths, schema)
        .distinct()
    )
    grouped_df = paths_df.groupBy("collection_name").agg(
        collect_list(struct(*paths_df.columns[1:])).alias("places")
    )
    return grouped_df.select(
        "collection_name",
        arrow_udf(build_documents, "string")(*grouped_df.columns).alias("document"),
    )
