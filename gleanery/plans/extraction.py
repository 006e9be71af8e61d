"""Build a lazy DataFrame of objects or messages from an extraction spec."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from gleanery.functions.columns import column_named
from gleanery.functions.json_messages import to_json_message
from gleanery.operators.sampling import take_first_rows, sample_random_rows
from gleanery.plans.projection import get_required_type, project, drop_null_elements
from gleanery.plans.spec import (
    INVALID_SPEC,
    SAMPLE,
    UNKNOWN_COLLECTION,
    UNKNOWN_COLUMN,
    UNKNOWN_SOURCE,
    ExtractionSpec,
    SpecProblem,
    as_attributes,
    validate_scope,
)
from gleanery.plans.transformations import Registry, build_standard_registry
from gleanery.sources.catalog import RELATIONAL, Catalog, Collection


def _resolve_and_validate_collection(
    spec: ExtractionSpec, catalog: Catalog
) -> Collection:
    source = catalog.get(spec.source)
    if source is None:
        raise SpecProblem(UNKNOWN_SOURCE, f"Unknown data source '{spec.source}'")
    collection = source.collections.get(spec.collection)
    if collection is None:
        raise SpecProblem(UNKNOWN_COLLECTION, f"Unknown collection '{spec.collection}'")
    if not spec.attributes:
        raise SpecProblem(INVALID_SPEC, "At least one attribute is needed")
    validate_scope(spec.scope, spec.sample_size)
    if source.kind == RELATIONAL:
        columns = collection.schema.names
        for attribute in spec.attributes:
            if attribute.name not in columns:
                raise SpecProblem(
                    UNKNOWN_COLUMN,
                    f"'{spec.collection}' has no column '{attribute.name}'",
                )
            if attribute.children:
                raise SpecProblem(
                    INVALID_SPEC, f"The column '{attribute.name}' can't have children"
                )
    return collection


def extract(
    spec: ExtractionSpec, catalog: Catalog, registry: Registry | None = None
) -> DataFrame:
    """Extract the objects requested by a spec, with one typed column per attribute.

    The spec is validated up front, and the first error is raised as a ``SpecProblem``. Scope 'all'
    needs only one scan and one projection.
    """
    collection = _resolve_and_validate_collection(spec, catalog)
    should_sample = spec.scope == SAMPLE and (spec.sample_size or 0) > 0
    key_cols = collection.key if should_sample else ()
    df = collection.read(
        get_required_type(
            collection.schema, [*spec.attributes, *as_attributes(key_cols)]
        )
    )
    if should_sample and spec.random:
        df = sample_random_rows(df, spec.sample_size, key_cols, spec.seed)
    elif should_sample:
        df = take_first_rows(df, spec.sample_size, key_cols or df.columns)
    return project(df, spec.attributes, registry or build_standard_registry())


def build_json_message(schema: StructType) -> Column:
    """Serialize the columns of ``schema`` to a compact JSON object, omitting null fields and null array elements."""
    fields = (
        drop_null_elements(column_named(f.name), f.dataType).alias(f.name)
        for f in schema
    )
    return to_json_message(struct(*fields))


def to_json_messages(df: DataFrame) -> DataFrame:
    """Serialize each row to JSON in a ``message`` column."""
    return df.select(build_json_message(df.schema).alias("message"))
