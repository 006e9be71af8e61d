"""An append-only key catalog, encrypted at rest with a master key."""

import secrets
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gleanery.functions.crypto import CBC, Cipher
from gleanery.operators.keyring import Keyring
from gleanery.sinks.logs import BatchLog


def generate_key_catalog(spark: SparkSession, version: int) -> DataFrame:
    """Generate a catalog with one new key. The key is passed to Spark as data so it never appears in a query plan."""
    key_data = {
        "key_version": pa.array([version], pa.int64()),
        "key_text": [secrets.token_urlsafe(32)],
    }
    return spark.createDataFrame(pa.table(key_data))


@dataclass(frozen=True)
class KeyStore:
    """Data encryption keys for ``cipher``, stored in ``folder``. All operations fail if the master key is wrong."""

    folder: str
    master: Keyring
    cipher: Cipher = CBC

    @property
    def _log(self) -> BatchLog:
        return BatchLog(
            self.master.catalog.sparkSession,
            self.folder,
            "key_version bigint, key_text_sealed string",
        )

    def _store(self, keys_df: DataFrame, batch_name: str) -> None:
        self._log.append(
            self.master.with_sealed(keys_df, key_text_sealed=col("key_text")),
            batch_name,
        )

    def catalog(self) -> DataFrame:
        """Decrypt and return the currently stored keys."""
        decrypted_df = self.master.with_opened(
            self._log.read(), "key_text_sealed", "opened", strict=True
        )
        return decrypted_df.selectExpr("key_version", "opened.text AS key_text")

    def _highest_version(self) -> int | None:
        return self.catalog().agg(F.max("key_version")).first()[0]

    def start_with(self, catalog_df: DataFrame) -> "KeyStore":
        """Seed the store from a plaintext key catalog, unless it already contains keys."""
        if self._highest_version() is None:
            self._store(catalog_df, "start")
        return self

    def add_key(self) -> int:
        """Generate and store a key with the next version number, and return that version."""
        max_version = self._highest_version()
        version = 1 if max_version is None else max_version + 1
        self._store(
            generate_key_catalog(self.master.catalog.sparkSession, version),
            f"key-{version}",
        )
        return version

    def reloaded(self) -> Keyring:
        """Return a keyring of the currently stored keys. Raises if the store is empty or decryption fails."""
        return Keyring(self.catalog(), self.cipher).reloaded()
