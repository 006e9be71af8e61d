"""CLI command handlers. Each takes the parsed options and returns a summary."""

import json
from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gleanery.functions.crypto import CBC, GCM
from gleanery.jobs import drive_extraction
from gleanery.jobs.database_loading import load_database
from gleanery.jobs.dispatch import dispatch_drives, requeue_unfinished_tasks
from gleanery.jobs.drive_requests import serve_drive_requests
from gleanery.jobs.extraction import run_extraction
from gleanery.jobs.ledger import list_jobs
from gleanery.jobs.loading import load_schema
from gleanery.jobs.protection import protect_columns, rotate_column_key
from gleanery.jobs.record_requests import serve_record_requests, staff_offers
from gleanery.operators.keyring import Keyring
from gleanery.plans.spec import ExtractionSpec
from gleanery.plans.targets import staff_targets
from gleanery.plans.transformations import (
    OPTIONAL_TRANSFORMATIONS,
    Registry,
    build_standard_registry,
)
from gleanery.queries.index import ready_made_queries
from gleanery.sinks.database import DatabaseLoader
from gleanery.sinks.kafka import write_to_topic
from gleanery.sinks.publish import publish
from gleanery.sources.catalog import build_staff_catalog
from gleanery.sources.database import Database
from gleanery.sources.declared import build_declared_catalog
from gleanery.sources.files import read_files, stream_files
from gleanery.sources.kafka import stream_topics
from gleanery.sources.key_store import KeyStore
from gleanery.sources.tables import SCHEMAS, read_table, stream_table, get_table_path
from gleanery.storage import exists
from gleanery.streaming import records
from gleanery.streaming.monitor import monitor_jobs
from gleanery.streaming.worker import process_tasks_with_retries

Summary = dict[str, object]

CIPHERS = {"gcm": GCM, "cbc": CBC}
TARGETS = {target.name: target for target in staff_targets()}


def _load_registry(spark: SparkSession, options: Namespace) -> Registry:
    has_countries = exists(spark, get_table_path(options.data, "country_codes"))
    return build_standard_registry(
        read_table(spark, options.data, "country_codes") if has_countries else None,
        *OPTIONAL_TRANSFORMATIONS,
    )


def _open_key_store(spark: SparkSession, options: Namespace) -> KeyStore:
    store_path, master_path = options.key_store
    master_keyring = Keyring(
        read_files(spark, master_path, SCHEMAS["key_catalog"]), GCM
    )
    return KeyStore(store_path, master_keyring, CIPHERS[options.cipher])


def _load_keyring(spark: SparkSession, options: Namespace) -> Keyring:
    if options.key_store:
        return _open_key_store(spark, options).reloaded()
    return Keyring(
        read_table(spark, options.data, "key_catalog"), CIPHERS[options.cipher]
    )


def _read_task_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return stream_files(
        spark,
        options.queue or get_table_path(options.data, "task_messages"),
        SCHEMAS["task_messages"],
    )


def _count_by(df: DataFrame, column: str) -> Summary:
    return dict(df.groupBy(column).count().collect())


def extract(spark: SparkSession, options: Namespace) -> Summary:
    """Extract a collection to JSON messages."""
    spec = ExtractionSpec.from_request(json.loads(options.request.read_text()))
    if options.catalog:
        catalog = build_declared_catalog(spark, json.loads(options.catalog.read_text()))
    else:
        catalog = build_staff_catalog(spark, options.data)
    result = run_extraction(
        spec,
        catalog,
        options.output,
        job_id=options.job_id,
        registry=_load_registry(spark, options),
    )
    if options.kafka:
        write_to_topic(
            result.messages.withColumn("job_id", lit(result.job.job_id)),
            options.kafka,
            spec.collection,
        )
    return result.job.status().asDict()


def serve_requests(spark: SparkSession, options: Namespace) -> Summary:
    """Process all stored extraction requests for the staff sources or the drives."""
    requests_df = read_table(spark, options.data, "extraction_jobs")
    if options.sources == "drives":
        result = serve_drive_requests(
            requests_df,
            read_table(spark, options.data, "drive_entries"),
            options.output,
        )
    else:
        available_sources = staff_offers(spark, options.data)
        result = serve_record_requests(
            requests_df,
            available_sources,
            options.output,
            _load_registry(spark, options),
        )
    return _count_by(result.jobs.rows, "state")


def jobs(spark: SparkSession, options: Namespace) -> Summary:
    """Count the extraction jobs in an output folder by state."""
    return _count_by(list_jobs(spark, options.data), "state")


def extract_drives(spark: SparkSession, options: Namespace) -> Summary:
    """Extract text from drive documents and write it in chunks."""
    result = drive_extraction.extract_drives(
        read_table(spark, options.data, "drive_entries"),
        options.drive_type,
        options.output,
        source_id=options.drive,
        scope=options.scope,
        sample_size=options.sample_size,
    )
    return {
        "jobs": result.jobs.row_count,
        "chunks": result.delivered.counts["extracted"],
    }


def extract_folder(spark: SparkSession, options: Namespace) -> Summary:
    """Extract text from the documents under a folder and write it in chunks."""
    files_df = drive_extraction.extract_folder(spark, options.data, options.output)
    return {"files": publish(files_df, f"{options.output}/files").row_count}


def dispatch(spark: SparkSession, options: Namespace) -> Summary:
    """Start a job for each drive and enqueue its encrypted tasks."""
    entries_df = read_table(spark, options.data, "drive_entries")
    result = dispatch_drives(
        entries_df,
        _load_keyring(spark, options),
        options.output,
        options.scope,
        options.sample_size,
    )
    return {"jobs": result.jobs.row_count, "tasks": result.pending.row_count}


def work(spark: SparkSession, options: Namespace) -> Summary:
    """Process pending drive tasks, retrying each until it succeeds or fails permanently."""
    task_stream = _read_task_stream(spark, options)
    load_entries = partial(read_table, spark, options.data, "drive_entries")
    retry_options = {"max_retries": options.retries, "pause_seconds": options.pause}
    result = process_tasks_with_retries(
        task_stream,
        load_entries,
        _load_keyring(spark, options),
        options.output,
        **retry_options,
    )
    return _count_by(result.routes.log.read(), "route")


def monitor(spark: SparkSession, options: Namespace) -> Summary:
    """Update the stored task statuses and job states."""
    path = options.jobs or get_table_path(options.data, "extraction_jobs")
    jobs_df = read_files(spark, path, SCHEMAS["extraction_jobs"])
    return _count_by(
        monitor_jobs(
            _read_task_stream(spark, options), jobs_df, options.output
        ).job_states(),
        "state",
    )


def resume(spark: SparkSession, options: Namespace) -> Summary:
    """Requeue unfinished drive tasks."""
    return {
        "tasks": requeue_unfinished_tasks(
            read_table(spark, options.data, "task_messages"), options.output
        ).row_count
    }


def load(spark: SparkSession, options: Namespace) -> Summary:
    """Load staff collection messages into typed tables and, optionally, into a database."""
    messages_df = read_table(spark, options.data, "record_messages")
    targets = staff_targets(options.minimal)
    if options.database:
        database = Database(spark, **json.loads(options.database.read_text()))
        loader = DatabaseLoader(
            database, options.prefix, options.loaders, options.batch_size
        )
        report = load_database(messages_df, targets, loader, options.output)
    else:
        _, report = load_schema(messages_df, targets, options.output)
    return {"tables": [row.asDict() for row in report.rows.collect()]}


def load_stream(spark: SparkSession, options: Namespace) -> Summary:
    """Incrementally merge a collection's new messages into its typed table."""
    if options.kafka:
        message_stream = stream_topics(spark, options.kafka, [options.collection])
    else:
        message_stream = stream_table(spark, options.data, "record_messages")
    table, _ = records.load_stream(
        message_stream, TARGETS[options.collection], options.output
    )
    return {
        "version": table.version,
        "snapshot": table.compact() if options.compact else None,
    }


def protect(spark: SparkSession, options: Namespace) -> Summary:
    """Copy a Parquet table, encrypting the given columns with the latest key."""
    df = spark.read.parquet(options.table)
    return protect_columns(
        df, options.columns, _load_keyring(spark, options), options.output
    ).counts


def seal_stream(spark: SparkSession, options: Namespace) -> Summary:
    """Store the messages received since the last run, encrypting their bodies."""
    keyring = _load_keyring(spark, options)
    encrypted_output = records.seal_stream(
        stream_table(spark, options.data, "record_messages"), keyring, options.output
    )
    return {
        "key_version": keyring.latest_version,
        "rows": encrypted_output.read().count(),
    }


def add_key(spark: SparkSession, options: Namespace) -> Summary:
    """Add a new key to a key store. A new store is seeded from the key_catalog table, if it exists."""
    store = _open_key_store(spark, options)
    if exists(spark, get_table_path(options.data, "key_catalog")):
        store.start_with(read_table(spark, options.data, "key_catalog"))
    return {"key_version": store.add_key()}


def rotate(spark: SparkSession, options: Namespace) -> Summary:
    """Copy a Parquet table, re-encrypting the given column with the latest key."""
    df = spark.read.parquet(options.table)
    table, _ = rotate_column_key(
        df, options.column, _load_keyring(spark, options), options.output
    )
    return _count_by(table.rows, "last_rotation.outcome")


def query(spark: SparkSession, options: Namespace) -> Summary:
    """Run a built-in query and write its result as Parquet."""
    result_df = ready_made_queries()[options.name](spark, options.data)
    return publish(
        result_df, options.output, request=(options.name, options.data)
    ).counts


def transformations(spark: SparkSession, options: Namespace) -> Summary:
    """List the transformations available to a request."""
    return _load_registry(spark, options).descriptions()
