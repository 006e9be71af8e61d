"""Build a catalog from JSON configuration instead of code."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from gleanery.sources.catalog import (
    Catalog,
    Collection,
    Source,
    collection_from_files,
    collection_from_table,
)
from gleanery.sources.database import Database


def _build_source(spark: SparkSession, config: Mapping[str, Any]) -> Source:
    def build_collection(spec: Mapping[str, Any]) -> Collection:
        ddl, key = spec["schema"], spec.get("key", ())
        if "database" in config:
            return Database(spark, **config["database"]).collection(
                spec["table"], ddl, key
            )
        if "table" in spec:
            return collection_from_table(spark, spec["table"], ddl, key)
        file_format = spec.get("format", "parquet")
        options = spec.get("options", {})
        return collection_from_files(
            spark, spec["path"], ddl, file_format, key, **options
        )

    return Source(
        config["kind"],
        {name: build_collection(spec) for name, spec in config["collections"].items()},
    )


def build_declared_catalog(
    spark: SparkSession, catalog_config: Mapping[str, Any]
) -> Catalog:
    """Build a catalog from a mapping of source ID to source config.

    Each source has a ``kind``, ``collections`` by name, and an optional ``database`` with ``url`` and ``properties``.
    Each collection has a DDL ``schema``, a list of ``key`` columns, and either a ``table`` or ``path`` and ``format``.
    Files accept reader ``options``; ``{"multiLine": "false"}`` makes a CSV file with one line per record splittable.
    """
    return {
        source_id: _build_source(spark, config)
        for source_id, config in catalog_config.items()
    }
