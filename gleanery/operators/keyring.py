"""Encrypt and decrypt columns using a catalog of versioned keys.

Keys reach the tasks as data, through a scalar subquery or a join. They are never embedded as literals or collected
into Python, so they don't appear in query plans, logs or error messages.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    raise_error,
    struct,
    transform,
    try_element_at,
    when,
)

from gleanery.functions.columns import bind_once, with_columns_evaluated_once
from gleanery.functions.crypto import (
    CBC,
    Cipher,
    derive_aes_key,
    seal,
    extract_encrypted_payload,
    sealed_version,
    decrypt_payload,
)
from gleanery.operators.lookups import with_lookup_entries
from gleanery.operators.skew import salted_join_lookup
from gleanery.plans.transformations import Transformation

# Catalogs with at most this many keys are sent to every task; larger ones are joined.
MAX_INLINE_KEYS = 1000

_LATEST_KEY_COLUMN = "_latest_key"
_KEYS_COLUMN = "_keys"


class Keyring:
    """A catalog of ``key_version`` and ``key_text``. Encrypts with the latest version and decrypts with any."""

    def __init__(self, catalog: DataFrame, cipher: Cipher = CBC) -> None:
        self.catalog = catalog
        self.cipher = cipher

    @cached_property
    def latest_version(self) -> int:
        return self._find_latest_version()

    def _find_latest_version(self) -> int:
        latest = self.catalog.select("key_version").orderBy(desc("key_version")).first()
        if latest is None:
            raise LookupError("The key catalog holds no key")
        return latest.key_version

    def reloaded(self) -> "Keyring":
        """Return a new keyring with the latest version refreshed from the catalog."""
        refreshed = Keyring(self.catalog, self.cipher)
        refreshed.latest_version = refreshed._find_latest_version()
        return refreshed

    def _with_latest_key(
        self, rows: DataFrame, plaintexts: Column | None = None
    ) -> DataFrame:
        latest = self.catalog.filter(f"key_version = {self.latest_version}")
        return rows.withColumn(
            _LATEST_KEY_COLUMN, latest.select(derive_aes_key(col("key_text"))).scalar()
        )

    def _seal(self, plaintext: Column) -> Column:
        # A null key would silently turn every value into null.
        key = coalesce(
            _LATEST_KEY_COLUMN, raise_error("The latest key has left the catalog")
        )
        return seal(plaintext, self.latest_version, key, self.cipher)

    def with_sealed(self, rows: DataFrame, /, **plaintexts: Column) -> DataFrame:
        """Add or replace each named column with its plaintext encrypted under the latest key."""
        encrypted_cols = {
            name: self._seal(plaintext) for name, plaintext in plaintexts.items()
        }
        return (
            self._with_latest_key(rows)
            .withColumns(encrypted_cols)
            .drop(_LATEST_KEY_COLUMN)
        )

    @cached_property
    def _is_small(self) -> bool:
        return self.catalog.limit(MAX_INLINE_KEYS + 1).count() <= MAX_INLINE_KEYS

    def _with_keys(self, rows: DataFrame, encrypted_values: Column) -> DataFrame:
        """Add a version-to-key map with at least the keys needed to decrypt each row's ``encrypted_values``."""
        keys = self.catalog.select("key_version", derive_aes_key(col("key_text")))
        if self._is_small:
            return rows.withColumn(
                _KEYS_COLUMN,
                keys.agg(map_from_entries(collect_list(struct("*")))).scalar(),
            )
        return with_lookup_entries(
            rows, transform(encrypted_values, sealed_version), keys, _KEYS_COLUMN
        )

    def _open(self, encrypted: Column) -> Column:
        key = try_element_at(_KEYS_COLUMN, sealed_version(encrypted))
        error = when(isnotnull(encrypted), raise_error("A sealed value doesn't open"))
        return coalesce(
            bind_once(
                extract_encrypted_payload(encrypted),
                lambda payload: decrypt_payload(payload, key, self.cipher),
            ),
            error,
        )

    def transformations(self) -> tuple[Transformation, Transformation]:
        """Return 'Seal' and 'Open', which a spec can apply at any nesting depth. A decryption error fails the job."""
        return (
            Transformation(
                "Seal",
                "Encrypts text under the latest key.",
                self._seal,
                prepare=self._with_latest_key,
            ),
            Transformation(
                "Open",
                "Decrypts text sealed under any key.",
                self._open,
                prepare=self._with_keys,
            ),
        )

    def with_opened(
        self,
        rows: DataFrame,
        encrypted_col: str,
        output_col: str,
        *,
        strict: bool = False,
    ) -> DataFrame:
        """Decrypt ``encrypted_col`` into ``output_col``, a struct of ``status``, ``key_version`` and ``text``.

        The status is 'ok', 'missing' (null input), 'bad_format', 'unknown_key' or 'bad_cipher'. In strict mode
        any of the last three fails the job.
        """
        keys = self.catalog.select(
            col("key_version").alias("_version"),
            derive_aes_key(col("key_text")).alias("_key"),
        )
        versioned = rows.withColumn("_version", sealed_version(col(encrypted_col)))
        if self._is_small:
            joined = versioned.join(broadcast(keys), "_version", "left")
        else:
            joined = salted_join_lookup(
                versioned, keys, "_version", spread_by=encrypted_col, how="left"
            )
        decoded = joined.withColumn(
            "_payload", extract_encrypted_payload(col(encrypted_col))
        )
        decrypted = with_columns_evaluated_once(
            decoded, _text=decrypt_payload(col("_payload"), col("_key"), self.cipher)
        )
        status = expr(
            f"""
            CASE WHEN `{encrypted_col}` IS NULL THEN 'missing' WHEN _version IS NULL THEN 'bad_format'
                 WHEN _key IS NULL THEN 'unknown_key' WHEN _text IS NULL THEN 'bad_cipher' ELSE 'ok' END"""
        )
        if strict:
            error_message = concat(
                lit(f"A value of {encrypted_col} doesn't open: "), status
            )
            decrypted = decrypted.filter(
                isnull(assert_true(status.isin("ok", "missing"), error_message))
            )
        result = struct(
            status.alias("status"),
            expr("_version AS key_version"),
            expr("_text AS text"),
        )
        return decrypted.withColumn(output_col, result).drop(
            "_version", "_key", "_payload", "_text"
        )
