"""Jobs for encrypting data at rest and managing its encryption keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, from_json, struct
from pyspark.sql.types import StructType

from gleanery.functions.columns import with_columns_evaluated_once
from gleanery.functions.json_messages import to_json_message
from gleanery.operators.keyring import Keyring
from gleanery.sinks.publish import PublishedOutput, publish


def protect_columns(
    df: DataFrame, columns: Sequence[str], keyring: Keyring, path: str
) -> PublishedOutput:
    """Write a table with each of the string ``columns`` replaced by an encrypted ``<column>_sealed``."""
    encrypted_df = keyring.with_sealed(
        df, **{f"{name}_sealed": col(name) for name in columns}
    )
    return publish(encrypted_df.drop(*columns), path, request=keyring.cipher)


def encrypt_records(
    df: DataFrame, plaintext_columns: Sequence[str], keyring: Keyring, path: str
) -> PublishedOutput:
    """Write ``plaintext_columns`` as is and all other columns, nested or not, as one encrypted JSON object in ``sealed``."""
    record_json = to_json_message(struct(*df.drop(*plaintext_columns).columns))
    return publish(
        keyring.with_sealed(df, sealed=record_json).select(
            *plaintext_columns, "sealed"
        ),
        path,
        request=keyring.cipher,
    )


def decrypt_records(
    encrypted_df: DataFrame, schema: StructType, keyring: Keyring
) -> DataFrame:
    """Decrypt ``sealed``, adding ``key_version`` and the columns of ``schema``. Any decryption failure fails the job."""
    decrypted_df = keyring.with_opened(encrypted_df, "sealed", "_opened", strict=True)
    parsed_df = with_columns_evaluated_once(
        decrypted_df, _record=from_json("_opened.text", schema, {"mode": "FAILFAST"})
    )
    return parsed_df.select(*encrypted_df.columns, "_opened.key_version", "_record.*")


def rotate_column_key(
    df: DataFrame, column: str, keyring: Keyring, folder: str
) -> tuple[PublishedOutput, PublishedOutput]:
    """Write all rows, re-encrypting values that use an older key with the latest key.

    The ``last_rotation`` struct records the result. Its ``outcome`` is 'rotated', or 'current', 'missing' or
    'unreadable' for unchanged values. ``old_version`` is set when decryption succeeds and ``problem`` when it
    fails. Returns the full table and a copy of the unreadable rows.
    """
    rotation_sql = f"""
        struct(CASE WHEN _opened.status = 'missing' THEN 'missing' WHEN _opened.status != 'ok' THEN 'unreadable'
                    WHEN _opened.key_version < {keyring.latest_version} THEN 'rotated' ELSE 'current' END AS outcome,
               IF(_opened.status = 'ok', _opened.key_version, NULL) AS old_version,
               IF(_opened.status IN ('ok', 'missing'), NULL, _opened.status) AS problem)"""
    classified_df = keyring.with_opened(df, column, "_opened").withColumn(
        "last_rotation", expr(rotation_sql)
    )
    text_to_reencrypt = expr(
        "IF(last_rotation.outcome = 'rotated', _opened.text, NULL)"
    )
    rotated_df = keyring.with_sealed(
        classified_df, _resealed=text_to_reencrypt
    ).withColumn(column, coalesce("_resealed", column))
    request = column, keyring.cipher, keyring.latest_version
    output = publish(
        rotated_df.drop("_opened", "_resealed"), f"{folder}/rotated", request=request
    )
    return output, publish(
        output.rows.filter("last_rotation.outcome = 'unreadable'"),
        f"{folder}/unreadable",
    )


def summarize_key_usage(keyring: Keyring, df: DataFrame, column: str) -> DataFrame:
    """Return each key version's encrypted value count (``sealed_values``) and its ``is_latest`` and ``can_retire`` flags."""
    decrypted_df = keyring.with_opened(df, column, "opened").filter(
        "opened.status = 'ok'"
    )
    latest_version = keyring.latest_version
    return keyring.catalog.join(
        decrypted_df.groupBy("opened.key_version").count(), "key_version", "left"
    ).selectExpr(
        "key_version",
        f"key_version = {latest_version} AS is_latest",
        "coalesce(count, 0) AS sealed_values",
        f"key_version != {latest_version} AND count IS NULL AS can_retire",
    )
