"""Look up a small number of files by ID in a large table of drive entries."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gleanery.operators.sieve import BloomFilter
from gleanery.storage import materialize


class IndexedFileStore:
    """Drive entries with an index from entry ID to data file path. Building the index does not read ``content``."""

    def __init__(self, entries_df: DataFrame) -> None:
        self._entries = entries_df
        try:
            self._data_file = entries_df.metadataColumn("_metadata").file_path
        except AnalysisException:
            # Treat entries from a non-file source as belonging to a single data file.
            self._data_file = lit("")
        self._index = materialize(
            entries_df.select(
                col("entry_id").alias("file_id"), self._data_file.alias("path")
            )
        )

    def around(self, ids_df: DataFrame) -> DataFrame:
        """Return ``file_id`` and non-null ``content`` for the requested files, without shuffling the content.

        The result may include a few Bloom filter false positives. Only data files that contain a requested file are
        scanned. Their paths are a subset of the file index that Spark already holds on the driver.
        """
        bloom_filter = BloomFilter(ids_df, "file_id")
        paths = (
            bloom_filter.passing(self._index, "file_id")
            .join(ids_df, "file_id", "semi")
            .select("path")
            .distinct()
        )
        pruned_df = self._entries.filter(
            self._data_file.isin([row.path for row in paths.collect()])
        )
        return bloom_filter.passing(
            pruned_df.selectExpr("entry_id AS file_id", "content").dropna(), "file_id"
        )
