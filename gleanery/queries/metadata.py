"""Queries for declared source metadata, schema inference and data profiling."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from gleanery.operators import attribute_kinds, metadata, profiling
from gleanery.operators.frames import union_all
from gleanery.operators.load_order import compute_load_levels
from gleanery.operators.type_trees import (
    build_declared_type_document,
    infer_type_documents,
)
from gleanery.queries import sql_fragments as sql
from gleanery.sinks.publish import publish
from gleanery.sources.tables import read_table, get_table_path
from gleanery.storage import generate_temp_path

_FLAT_TABLES = ("employees", "addresses", "employee_addresses", "pay_checks")


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    profile: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return union_all(
        profile(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in names
    )


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each declared column's type name to one of nine canonical types."""
    columns = metadata.with_data_type(read_table(spark, data_dir, "source_columns"))
    return columns.select("source_id", "collection_name", "attr_name", "data_type")


CANONICAL_TYPES_SQL = f"""
    SELECT source_id, collection_name, attr_name, {sql.canonical_type("type_name")} AS data_type FROM source_columns"""


def source_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the declared columns into collections with ordered attributes, primary key and foreign keys."""
    return metadata.collection_metadata(read_table(spark, data_dir, "source_columns"))


COLLECTION_METADATA_SQL = f"""
    SELECT source_id, collection_name,
           list(struct_pack(attr_name, data_type, attr_size, is_nullable) ORDER BY attr_pos, attr_name) AS attrs,
           coalesce(list(attr_name ORDER BY attr_pos, attr_name) FILTER (in_primary_key), []) AS primary_key,
           coalesce(list(struct_pack(attr_name, target_collection, target_attr) ORDER BY attr_pos, attr_name)
                    FILTER (target_collection IS NOT NULL), []) AS foreign_keys
    FROM (SELECT *, {sql.canonical_type("type_name")} AS data_type FROM source_columns) GROUP BY ALL"""


def metadata_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each collection's metadata to the JSON document that clients use to build requests."""
    return metadata.metadata_documents(source_metadata(spark, data_dir))


def nested_metadata_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive type trees, including lists, objects and unions, for the employee profiles and each message collection."""
    schema = spark.read.parquet(get_table_path(data_dir, "employee_profiles")).schema
    declared_df = spark.range(1).select(
        *map(
            lit,
            ("table", "Employees", build_declared_type_document("Employees", schema)),
        )
    )
    inferred_df = infer_type_documents(read_table(spark, data_dir, "record_messages"))
    return inferred_df.select(lit("messages").alias("origin"), "*").union(declared_df)


def validate_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored extraction request against the source metadata and report its first error."""
    read_input = partial(read_table, spark, data_dir)
    return metadata.request_problems(
        read_input("extraction_jobs"), read_input("source_columns")
    )


REQUEST_PROBLEMS_SQL = f"""
    WITH findings AS (
        SELECT job_id, 0 AS place,
               CASE WHEN NOT EXISTS (FROM source_columns c WHERE c.source_id = j.source_id) THEN 'unknownDataSource'
                    WHEN NOT EXISTS (FROM source_columns c
                                     WHERE c.source_id = j.source_id AND c.collection_name = j.collection_name)
                        THEN 'unknownCollection'
                    WHEN coalesce(len(attrs), 0) = 0 OR coalesce(job_scope, '') NOT IN ('all', 'sample')
                        THEN 'invalidDataExtractionSpec' END AS finding
        FROM extraction_jobs j
        UNION ALL
        SELECT job_id, place,
               CASE WHEN t.attr_name IS NULL THEN 'unknownColumn'
                    WHEN len(attr.children) > 0 THEN 'invalidDataExtractionSpec'
                    WHEN len([step FOR step IN attr.transformations
                              IF coalesce(step.func_name, '') NOT IN ('Trim', 'UpperCase', 'CountryCode')]) > 0
                        THEN 'transformsNotSupported'
                    WHEN len(attr.transformations) > 0 AND data_type IS DISTINCT FROM 'string'
                        THEN 'requiresString' END
        FROM (SELECT job_id, source_id, collection_name, unnest(attrs) AS attr, generate_subscripts(attrs, 1) AS place
              FROM extraction_jobs
              SEMI JOIN (FROM source_columns WHERE source_kind = 'relational') USING (source_id, collection_name)) a
        LEFT JOIN ({CANONICAL_TYPES_SQL}) t
            ON t.source_id = a.source_id AND t.collection_name = a.collection_name AND t.attr_name = attr.attr_name)
    SELECT job_id, coalesce(arg_min(finding, place), 'none') AS problem,
           nullif(min(place) FILTER (finding IS NOT NULL), 0)::INTEGER AS attr_no
    FROM findings GROUP BY job_id"""


def plan_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each source's collections so that dependencies load first, and identify those blocked by cycles."""
    return compute_load_levels(read_table(spark, data_dir, "source_columns"))


LOAD_LEVELS_SQL = """
    WITH RECURSIVE collections AS (
        SELECT source_id, collection_name, count(*) OVER (PARTITION BY source_id) AS siblings
        FROM (SELECT DISTINCT source_id, collection_name FROM source_columns)),
    needs AS (
        SELECT DISTINCT c.source_id, c.collection_name, c.target_collection
        FROM source_columns c
        JOIN collections t ON t.source_id = c.source_id AND t.collection_name = c.target_collection
        WHERE c.target_collection != c.collection_name),
    chains AS (
        SELECT *, 0 AS steps FROM collections
        UNION
        SELECT n.source_id, n.collection_name, siblings, steps + 1
        FROM needs n JOIN chains ON chains.source_id = n.source_id AND chains.collection_name = n.target_collection
        WHERE steps < siblings)
    SELECT source_id, collection_name, count(DISTINCT target_collection)::INTEGER AS depends_on,
           CASE WHEN max(steps) < max(siblings) THEN max(steps) END AS load_level
    FROM chains LEFT JOIN needs USING (source_id, collection_name) GROUP BY ALL"""


def describe_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the schema of each staff table, with occurrence and null counts per attribute."""
    return _profile_tables(
        spark, data_dir, (*_FLAT_TABLES, "employee_profiles"), profiling.describe_schema
    )


def describe_message_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each collection's schema from its messages, including union and recursive types."""
    return profiling.profile_message_schemas(
        read_table(spark, data_dir, "record_messages")
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each attribute to identify candidate keys and categorical columns."""
    return _profile_tables(spark, data_dir, _FLAT_TABLES, profiling.distinct_profile)


def _build_labelled_values(employees: DataFrame, addresses: DataFrame) -> DataFrame:
    employee_values = employees.unpivot(
        [], ["ssn", "email", "dob", "last_name"], "label", "value"
    )
    return employee_values.union(
        addresses.unpivot([], ["street", "postal_code"], "label", "value")
    ).dropna()


def learn_attribute_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a six-class attribute classifier on the relational source, then classify the profile values."""
    read_input = partial(read_table, spark, data_dir)
    training_df = _build_labelled_values(
        read_input("employees"), read_input("addresses")
    )
    model = publish(
        attribute_kinds.train(training_df), generate_temp_path(spark, "attribute-kinds")
    )
    profiles = read_input("employee_profiles")
    values = _build_labelled_values(
        profiles, profiles.select(inline("addresses"))
    ).distinct()
    return attribute_kinds.with_prediction(
        values.toDF("attr_name", "attr_value"), "attr_value", model.rows
    )
