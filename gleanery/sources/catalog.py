"""Catalog of connected sources, keyed by ID, and their collections, keyed by name."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gleanery.sources.files import read_files
from gleanery.sources.tables import SCHEMAS, get_table_path

RELATIONAL = "relational"
HIERARCHICAL = "hierarchical"


@dataclass(frozen=True)
class Collection:
    """A collection of records with a schema declared in DDL.

    ``read`` takes the pruned schema that an extraction requires and returns at least those fields.
    ``key`` uniquely identifies records and defines the sort order for first-N sampling.
    """

    ddl: str
    read: Callable[[StructType], DataFrame]
    key: Sequence[str] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)


@dataclass(frozen=True)
class Source:
    """A connected source system. Relational sources reject unknown attributes; hierarchical sources ignore them."""

    kind: str
    collections: Mapping[str, Collection]


Catalog = Mapping[str, Source]


def collection_from_files(
    spark: SparkSession,
    path: str,
    ddl: str,
    file_format: str = "parquet",
    key: Sequence[str] = (),
    **options: str,
) -> Collection:
    """Create a collection from a data lake file or directory. Unused fields are pruned, even in arrays of structs."""

    def read(required_schema: StructType) -> DataFrame:
        # CSV columns are resolved by position, so the reader needs the full schema.
        schema = ddl if file_format == "csv" else required_schema
        return read_files(spark, path, schema, file_format, **options)

    return Collection(ddl, read, key)


def collection_from_table(
    spark: SparkSession, table_name: str, ddl: str, key: Sequence[str] = ()
) -> Collection:
    """Create a collection from a Spark catalog table or view (e.g. Hive). It must conform to the declared schema."""
    return Collection(
        ddl, lambda _: spark.table(table_name).to(StructType.fromDDL(ddl)), key
    )


def collection_from_dataframe(df: DataFrame, key: Sequence[str] = ()) -> Collection:
    """Create a collection from any DataFrame. Use this for connectors distributed as Spark packages."""
    return Collection(df.schema.toDDL(), lambda _: df, key)


def build_staff_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Build a catalog of the two staff sources in the standard tables: relational 'hr' and hierarchical 'hr-nested'."""

    def build_collection(table_name: str, *key: str) -> Collection:
        return collection_from_files(
            spark, get_table_path(data_dir, table_name), SCHEMAS[table_name], key=key
        )

    relational_collections = {
        "Employees": build_collection("employees", "id"),
        "Addresses": build_collection("addresses", "id"),
        "EmployeeToAddress": build_collection(
            "employee_addresses", "employee_id", "address_id"
        ),
        "PayChecks": build_collection("pay_checks", "id"),
    }
    return {
        "hr": Source(RELATIONAL, relational_collections),
        "hr-nested": Source(
            HIERARCHICAL, {"Employees": build_collection("employee_profiles", "id")}
        ),
    }
