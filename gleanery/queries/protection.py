"""Queries for encryption, decryption and key rotation using versioned keys from the key catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gleanery.functions.chunking import chunks
from gleanery.functions.crypto import GCM
from gleanery.jobs import protection
from gleanery.operators.file_text import explode_chunks
from gleanery.operators.keyring import Keyring
from gleanery.operators.task_status import PENDING_QUEUE_FILTER
from gleanery.plans.extraction import build_json_message
from gleanery.plans.projection import project
from gleanery.plans.spec import Attribute, ExtractionSpec
from gleanery.plans.targets import EMPLOYEES
from gleanery.plans.transformations import build_standard_registry
from gleanery.queries.extraction import extract_staff
from gleanery.sinks.publish import OUTPUT
from gleanery.sources.key_store import KeyStore, generate_key_catalog
from gleanery.sources.tables import read_table, stream_table
from gleanery.storage import generate_temp_path
from gleanery.streaming.records import protect_stream

_PLAINTEXT_DIGEST_EXPR = "sha2(opened.text, 256) AS plain_sha256"


def _load_keyring(spark: SparkSession, data_dir: str) -> Keyring:
    return Keyring(read_table(spark, data_dir, "key_catalog"))


def _read_pending_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "task_messages").filter(PENDING_QUEUE_FILTER)


def encrypt_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write employees with SSN and email encrypted, then decrypt the stored values to verify the round trip."""
    keyring = _load_keyring(spark, data_dir)
    employees = read_table(spark, data_dir, "employees")
    stored_df = protection.protect_columns(
        employees, ["ssn", "email"], keyring, generate_temp_path(spark, "protected")
    ).rows
    for col_name in ("ssn", "email"):
        stored_df = keyring.with_opened(
            stored_df, f"{col_name}_sealed", col_name, strict=True
        )
    return stored_df.selectExpr(
        "id",
        f"{keyring.latest_version}L AS key_version",
        "ssn_sealed",
        "email_sealed",
        "length(email_sealed) AS email_sealed_length",
        "ssn.text AS ssn_opened",
        "email.text AS email_opened",
    )


def decrypt_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt each pending task's context and return its plaintext digest or the reason decryption failed.

    Invalid values never fail this job. Use ``Keyring.with_opened`` in strict mode for jobs that should fail on them.
    """
    decrypted_df = _load_keyring(spark, data_dir).with_opened(
        _read_pending_messages(spark, data_dir), "sealed_context", "opened"
    )
    return decrypted_df.selectExpr(
        "seq", "opened.status", "opened.key_version", _PLAINTEXT_DIGEST_EXPR
    )


def rotate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encrypt pending task contexts with the latest key, leaving up-to-date and undecryptable values unchanged."""
    keyring = _load_keyring(spark, data_dir)
    output_dir = generate_temp_path(spark, "rotation")
    table, _ = protection.rotate_column_key(
        _read_pending_messages(spark, data_dir), "sealed_context", keyring, output_dir
    )
    new_version_expr = (
        "IF(opened.status = 'ok', opened.key_version, NULL) AS new_version"
    )
    decrypted_df = keyring.with_opened(table.rows, "sealed_context", "opened")
    rotation_cols = ("last_rotation.outcome", "last_rotation.old_version")
    return decrypted_df.selectExpr(
        "seq",
        *rotation_cols,
        new_version_expr,
        "sealed_context",
        _PLAINTEXT_DIGEST_EXPR,
    )


def add_key_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a key to a copy of the catalog and report which key versions pending tasks still use.

    This is a dry run: the copy's master key is generated for the run and then discarded. To persist a new key, use a
    ``KeyStore`` with your own master key.
    """
    store = KeyStore(
        generate_temp_path(spark, "keys"),
        master=Keyring(generate_key_catalog(spark, 1), GCM),
    )
    store.start_with(read_table(spark, data_dir, "key_catalog")).add_key()
    return protection.summarize_key_usage(
        store.reloaded(), _read_pending_messages(spark, data_dir), "sealed_context"
    )


def seal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five attributes of each profile as a single encrypted value, then decrypt it back into typed columns."""
    keyring = _load_keyring(spark, data_dir)
    profiles = read_table(spark, data_dir, "employee_profiles")
    records = profiles.select(
        "id", "ssn", "dob", "salary", "phone_numbers", "addresses"
    )
    encrypted_table = protection.encrypt_records(
        records, ["id"], keyring, generate_temp_path(spark, "protected")
    )
    return protection.decrypt_records(
        encrypted_table.rows, records.drop("id").schema, keyring
    )


def _build_sensitive_attributes(*steps: str) -> list[Attribute | str]:
    return [
        "id",
        Attribute("ssn", transformations=steps),
        Attribute("phone_numbers", transformations=steps),
        Attribute("addresses", [Attribute("street", transformations=steps), "city"]),
    ]


def extract_protected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract profiles with SSNs, phone numbers and streets trimmed and encrypted in place, then decrypt them."""
    registry = build_standard_registry(
        None, *_load_keyring(spark, data_dir).transformations()
    )
    spec = ExtractionSpec(
        "hr-nested", "Employees", _build_sensitive_attributes("Trim", "Seal")
    )
    extraction = extract_staff(spark, data_dir, spec, registry)
    ciphertexts_expr = (
        "flatten(array_compact(array(array(ssn), phone_numbers, addresses.street)))"
    )
    encrypted_df = extraction.parsed.withColumn(
        "sealed_values", expr(f"size(array_compact({ciphertexts_expr}))")
    )
    decrypted_df = project(
        encrypted_df,
        ["message", "sealed_values", *_build_sensitive_attributes("Open")],
        registry,
    )
    return decrypted_df.select(
        "id",
        "message",
        "sealed_values",
        build_json_message(extraction.object_schema).alias("opened_message"),
    )


def protect_document_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all document chunks with authenticated encryption and verify that each stored chunk decrypts."""
    keyring = Keyring(read_table(spark, data_dir, "key_catalog"), GCM)
    chunks_df = explode_chunks(
        read_table(spark, data_dir, "documents"), chunks(col("text")), "doc_id"
    )
    encrypted_table = protection.protect_columns(
        chunks_df, ["file_content"], keyring, generate_temp_path(spark, "protected")
    )
    encrypted_df = encrypted_table.rows.withColumnRenamed(
        "file_content_sealed", "sealed"
    )
    decrypted_df = keyring.with_opened(encrypted_df, "sealed", "opened", strict=True)
    return decrypted_df.selectExpr(
        "doc_id",
        "chunk_number",
        "sealed",
        "octet_length(sealed) AS sealed_length",
        _PLAINTEXT_DIGEST_EXPR,
    )


def stream_protect_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream employee messages to storage with SSNs encrypted, then decrypt them to verify the round trip."""
    keyring = _load_keyring(spark, data_dir)
    messages = stream_table(spark, data_dir, "record_messages")
    stored_df = protect_stream(
        messages, EMPLOYEES, "ssn", keyring, generate_temp_path(spark, "stream-protect")
    ).read()
    decrypted_df = keyring.with_opened(
        stored_df.filter(f"{OUTPUT} = 'protected'"), "ssn_sealed", "opened", strict=True
    )
    return decrypted_df.selectExpr(
        "seq",
        "id",
        "last_name",
        "key_version",
        "ssn_sealed",
        "opened.text AS ssn_opened",
    )
