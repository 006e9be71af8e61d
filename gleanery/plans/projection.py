"""Build a single projection from the requested attributes and prune the read schema to match."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    flatten,
    isnotnull,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from gleanery.functions.columns import column_named
from gleanery.plans.spec import Attribute, TransformationStep, as_attributes
from gleanery.plans.transformations import Registry

TypedColumn = tuple[Column, DataType]


def get_required_type(data_type: DataType, attributes: Sequence[Attribute]) -> DataType:
    """Prune a type to the fields required by ``attributes``.

    Spark prunes struct fields automatically, except for structs that a function rebuilds inside an array.
    Reading files with this pruned schema skips the unused fields in both cases.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(get_required_type(data_type.elementType, attributes))
    if not attributes or not isinstance(data_type, StructType):
        return data_type
    fields = []
    for field in data_type:
        if selections := [
            attribute.children
            for attribute in attributes
            if attribute.name == field.name
        ]:
            children = (
                [child for selection in selections for child in selection]
                if all(selections)
                else []
            )
            fields.append(
                StructField(field.name, get_required_type(field.dataType, children))
            )
    # Read at least one field to distinguish a null struct from one with none of the requested fields.
    return StructType(fields or data_type.fields[:1])


def _iter_steps(attributes: Sequence[Attribute]) -> Iterator[TransformationStep]:
    for attribute in attributes:
        yield from attribute.transformations
        yield from _iter_steps(attribute.children)


def _project_fields(
    get_field: Callable[[str], Column],
    schema: StructType,
    attributes: Sequence[Attribute],
    registry: Registry,
) -> dict[str, TypedColumn]:
    projected_cols: dict[str, TypedColumn] = {}
    for attribute in attributes:
        if attribute.name in schema.names:
            typed_col = _project_nested_value(
                get_field(attribute.name),
                schema[attribute.name].dataType,
                attribute.children,
                registry,
            )
            for step in attribute.transformations:
                typed_col = registry.require(step.function).apply(*typed_col, step)
            projected_cols.setdefault(attribute.delivered_name, typed_col)
    return projected_cols


def _project_nested_value(
    value: Column,
    data_type: DataType,
    children: Sequence[Attribute],
    registry: Registry,
) -> TypedColumn:
    if children and isinstance(data_type, ArrayType):
        element_types = []

        def project_element(element: Column) -> Column:
            projected_element, element_type = _project_nested_value(
                element, data_type.elementType, children, registry
            )
            element_types.append(element_type)
            return projected_element

        return transform(value, project_element), ArrayType(element_types[0])
    if children and isinstance(data_type, StructType):
        projected_cols = _project_fields(value.getField, data_type, children, registry)
        projected_struct = struct(
            *(column.alias(name) for name, (column, _) in projected_cols.items())
        )
        fields = [
            StructField(name, field_type)
            for name, (_, field_type) in projected_cols.items()
        ]
        return when(isnotnull(value), projected_struct), StructType(fields)
    return value, data_type


def _prepare_rows(
    df: DataFrame,
    parent_structs: TypedColumn | None,
    attributes: Sequence[Attribute],
    registry: Registry,
) -> DataFrame:
    """Run each step's ``prepare`` hook. ``parent_structs`` is the per-row array of structs that hold ``attributes``."""
    schema = parent_structs[1].elementType if parent_structs else df.schema
    for attribute in attributes:
        prepare_hooks = [
            registry.require(step.function).prepare for step in _iter_steps([attribute])
        ]
        if attribute.name not in schema.names or not any(prepare_hooks):
            continue
        values = (
            parent_structs[0][attribute.name]
            if parent_structs
            else array(column_named(attribute.name))
        )
        data_type = schema[attribute.name].dataType
        while isinstance(data_type, ArrayType):
            values = flatten(array_compact(values))
            data_type = data_type.elementType
        if isinstance(data_type, StructType):
            df = _prepare_rows(
                df, (values, ArrayType(data_type)), attribute.children, registry
            )
        inputs = _project_nested_value(
            values, ArrayType(data_type), attribute.children, registry
        )
        for step in attribute.transformations:
            transformation = registry.require(step.function)
            outputs = transformation.apply(*inputs, step)
            df = transformation.prepare(df, inputs[0]) if transformation.prepare else df
            inputs = outputs
    return df


def project(
    df: DataFrame, attributes: Sequence[Attribute | str], registry: Registry
) -> DataFrame:
    """Select the requested attributes in order, pruning nested fields and applying transformations at any depth.

    The structure is preserved: arrays keep their length, and null arrays, elements and fields are retained. Missing
    attributes are skipped, children of scalar values are ignored, and for duplicate output names the first is used.
    """
    requested = as_attributes(attributes)
    projected_cols = _project_fields(column_named, df.schema, requested, registry)
    return _prepare_rows(df, None, requested, registry).select(
        *(value.alias(name) for name, (value, _) in projected_cols.items())
    )


def _contains_array(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_contains_array(field.dataType) for field in data_type)
    return isinstance(data_type, ArrayType)


def drop_null_elements(value: Column, data_type: DataType) -> Column:
    """Recursively remove null elements from every array in a value."""
    if not _contains_array(data_type):
        return value
    if isinstance(data_type, StructType):
        fields = (
            drop_null_elements(value[f.name], f.dataType).alias(f.name)
            for f in data_type
        )
        return when(isnotnull(value), struct(*fields))
    elements = array_compact(value)
    element_type = data_type.elementType
    if not _contains_array(element_type):
        return elements
    return transform(
        elements, lambda element: drop_null_elements(element, element_type)
    )


def flatten_children(
    df: DataFrame, attributes: Sequence[Attribute | str], separator: str = "_"
) -> DataFrame:
    """Flatten requested children into top-level ``<parent><separator><child>`` columns, for targets without nested types.

    A child of an array of structs becomes an array, so columns from the same parent are aligned by position.
    """
    columns = []
    for attribute in as_attributes(attributes):
        parent, name = column_named(attribute.name), attribute.delivered_name
        children = [
            parent[c.name].alias(f"{name}{separator}{c.delivered_name}")
            for c in attribute.children
        ]
        columns += children or [parent.alias(name)]
    return df.select(*columns)
