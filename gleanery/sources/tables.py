"""Schemas and readers for the standard tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.sources.files import read_files, stream_files

_ADDRESS_DDL = (
    "street string, city string, region string, postal_code string, country string"
)
_PERSON_DDL = "id bigint, first_name string, last_name string, ssn string, email string"
_EMPLOYMENT_DDL = "hire_date string, dob string, nationality string, salary bigint, commission_pct int, manager_id bigint"

SCHEMAS = {
    # Staff records from a relational source and a hierarchical source.
    "employees": f"{_PERSON_DDL}, {_EMPLOYMENT_DDL}",
    "addresses": f"id bigint, {_ADDRESS_DDL}",
    "employee_addresses": "employee_id bigint, address_id bigint",
    "pay_checks": "id bigint, employee_id bigint, payment_date string, amount bigint",
    "employee_profiles": f"""
        {_PERSON_DDL}, addresses array<struct<{_ADDRESS_DDL}>>, phone_numbers array<string>,
        pay_checks array<struct<payment_date string, amount bigint>>, {_EMPLOYMENT_DDL}""",
    # Documents: cloud drive listings with binary file content, plain text documents and web pages.
    "drive_entries": """
        entry_id string, source_id string, drive_type string, list_pos bigint, is_folder boolean,
        parent_id string, entry_name string, path_display string, mime_type string, size_bytes bigint,
        is_owned boolean, download_link string, content binary""",
    "documents": "doc_id bigint, text string, lang string, source string",
    "pages": "page_id bigint, url string, html string",
    # Requests and queues. In a queue, seq is the arrival order.
    "extraction_jobs": """
        job_id string, source_id string, collection_name string,
        attrs array<struct<attr_name string, children array<string>,
                           transformations array<struct<func_name string, params array<string>>>>>,
        job_scope string, sample_size int, submitted_at timestamp, tasks_count bigint, object_count bigint""",
    "record_messages": "seq bigint, job_id string, collection_name string, posted_at timestamp, body string",
    "task_messages": """
        seq bigint, queue_name string, posted_at timestamp, task_id string, job_id string,
        failed_attempts int, last_failure string, drive_type string, sealed_context string,
        time_started timestamp, time_completed timestamp, objects_extracted bigint""",
    # Metadata and lookup tables.
    "source_columns": """
        source_id string, source_kind string, collection_name string, attr_name string, attr_pos int,
        type_name string, attr_size int, is_nullable boolean, in_primary_key boolean,
        target_collection string, target_attr string""",
    "country_codes": """
        line_no bigint, country_name string, alpha2 string, alpha3 string, numeric_code int,
        expected_weight int""",
    "key_catalog": "key_version bigint, key_text string",
}


def get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_files(spark, get_table_path(data_dir, name), SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_files(spark, get_table_path(data_dir, name), SCHEMAS[name])
