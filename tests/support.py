"""Helpers for building inputs and comparing results."""

import base64
import hashlib
import os
from collections import Counter
from datetime import datetime
from functools import cache, partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.session import run_concurrently
from gleanery.sources.tables import SCHEMAS


class Tables:
    """A directory of the standard tables that can be read as lists of dicts or queried with DuckDB."""

    def __init__(self, folder):
        self.folder = str(folder)

    @cache
    def __getitem__(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def sql(self, query):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.sql(
                    f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'"
                )
            return connection.sql(query).to_arrow_table().to_pylist()


class JceCipher:
    """AES encryption and decryption using javax.crypto directly, independent of Spark's implementation."""

    def __init__(self, spark):
        self.crypto = spark._jvm.javax.crypto
        self.cipher, self.key_spec = self.crypto.Cipher, self.crypto.spec.SecretKeySpec
        self.iv_spec, self.gcm_spec = (
            self.crypto.spec.IvParameterSpec,
            self.crypto.spec.GCMParameterSpec,
        )

    def _run(self, op_mode, key_text, iv, data):
        is_gcm = len(iv) == 12
        cipher = self.cipher.getInstance(
            "AES/GCM/NoPadding" if is_gcm else "AES/CBC/PKCS5Padding"
        )
        key = self.key_spec(hashlib.sha1(key_text.encode()).digest()[:16], "AES")
        cipher.init(
            op_mode, key, self.gcm_spec(128, iv) if is_gcm else self.iv_spec(iv)
        )
        return bytes(cipher.doFinal(data))

    def seal(self, plaintext, version, key_text):
        iv = os.urandom(16)
        data = plaintext if isinstance(plaintext, bytes) else plaintext.encode()
        return f"{version}#{base64.b64encode(iv + self._run(1, key_text, iv, data)).decode()}"

    def decrypt(self, payload, key_text, iv_size=16):
        """Return the decrypted bytes, or None if the padding or authentication tag is invalid."""
        try:
            return self._run(2, key_text, payload[:iv_size], payload[iv_size:])
        except Py4JJavaError:
            return None


def create_arrow_table(rows, ddl):
    """Create an Arrow table with the given schema from tuples or dicts. Dicts may omit columns."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(ddl, ddl)))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def create_dataframe(spark, rows, ddl):
    """Create a DataFrame from rows. ``ddl`` is a DDL schema string or the name of a standard table."""
    return spark.createDataFrame(create_arrow_table(rows, ddl), SCHEMAS.get(ddl, ddl))


def write_parquet(path, rows, ddl):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, ddl), path)


def write_tables(folder, tables):
    for name in SCHEMAS:
        write_parquet(f"{folder}/{name}.parquet", tables.get(name, []), name)
    return Tables(folder)


def collect_as_dicts(df):
    return df.toArrow().to_pylist()


def apply_column_function(spark, function, values, data_type="string"):
    """Apply a column function to a list of values and return the results in input order."""
    df = create_dataframe(
        spark, list(enumerate(values)), f"place int, value {data_type}"
    ).repartition(1)
    return [
        row["result"]
        for row in collect_as_dicts(
            df.select("place", function(df.value).alias("result")).orderBy("place")
        )
    ]


def _normalize_for_comparison(value):
    if isinstance(value, float):
        return round(value, 6) + 0.0
    if isinstance(value, datetime):
        return value.timestamp()
    if isinstance(value, dict):
        return _normalize_for_comparison(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_for_comparison, value))
    return value


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicate counts. Columns are compared by position."""
    actual = Counter(
        map(
            _normalize_for_comparison,
            actual if isinstance(actual, list) else collect_as_dicts(actual),
        )
    )
    expected = Counter(map(_normalize_for_comparison, expected))
    assert (
        actual == expected
    ), f"surplus: {list(actual - expected)[:3]}, absent: {list(expected - actual)[:3]}"


def run_query_on_datasets(spark, query, datasets):
    """Run the query on each dataset concurrently and return (dataset, result rows) pairs."""

    def run_query(tables):
        return tables, collect_as_dicts(query(spark, tables.folder))

    return run_concurrently(spark, [partial(run_query, tables) for tables in datasets])


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_stored_bytes(folder):
    """Concatenate all files under a directory into one searchable byte string, decoding Parquet files first."""
    files = [path for path in Path(folder).rglob("*") if path.is_file()]
    return b"".join(
        (
            repr(pq.ParquetFile(path).read().to_pylist()).encode()
            if path.suffix == ".parquet"
            else path.read_bytes()
        )
        for path in files
    )
