"""A keyed Parquet table that supports incremental upserts."""

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct
from pyspark.sql.types import StructType

from gleanery.operators.frames import empty_dataframe
from gleanery.operators.skew import salted_join_lookup
from gleanery.sinks.publish import publish
from gleanery.storage import list_child_names, resolve_hadoop_path

# Number of layers in one tier that are compacted into a single layer of the next tier.
FAN_IN = 4
# Maximum number of key range predicates that a lookup pushes down to Parquet.
KEY_RANGES = 32

_LAYER_FOLDER_PATTERN = re.compile(r"(\d{12})-(\d{12})")


def _get_compaction_tier(layer: range) -> int:
    return (len(layer).bit_length() - 1) // (FAN_IN.bit_length() - 1)


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table with one row per key, stored in *layers* that each hold the changes of a version range.

    ``combine`` reduces rows to one per key. Its result must not depend on how the rows are batched, as with min, sum
    and last-write-wins. Size-tiered compaction keeps both the rewrites per row and the layers per read logarithmic.
    Each layer is committed atomically, so an interrupted merge leaves the table unchanged. Files are sorted by the
    ``sorted_by`` column, which lets ``matching`` skip most of them.

    A layer that this instance's merges wrote and then compacted is deleted one merge later, giving in-flight readers
    time to finish. Other obsolete layers are not deleted, only listed by ``superseded``.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    combine: Callable[[DataFrame], DataFrame]
    sorted_by: str | None = None
    _own_layers: set[range] = field(default_factory=set, init=False, repr=False)

    def _layers(self) -> tuple[list[range], list[range]]:
        """Return the superseded layers (those covered by a wider version range) and the active layers, oldest first."""
        matches = filter(
            None,
            map(
                _LAYER_FOLDER_PATTERN.fullmatch,
                list_child_names(self.spark, self.folder),
            ),
        )
        layers = [range(int(match[1]), int(match[2]) + 1) for match in matches]
        superseded, active = [], []
        for layer in sorted(layers, key=lambda layer: (layer.start, -layer.stop)):
            (superseded if active and layer.stop <= active[-1].stop else active).append(
                layer
            )
        return superseded, active

    def _path(self, layer: range) -> str:
        return f"{self.folder}/{layer[0]:012d}-{layer[-1]:012d}"

    def _rows_of(self, layers: list[range]) -> DataFrame:
        if not layers:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._path, layers))

    def _write(self, df: DataFrame, layer: range) -> str:
        return publish(
            df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df,
            self._path(layer),
        ).path

    @property
    def version(self) -> int:
        """The latest version, or -1 if none has been committed."""
        _, active = self._layers()
        return active[-1][-1] if active else -1

    def superseded(self) -> list[str]:
        """List the directories that new readers no longer use, for a retention policy to delete."""
        return list(map(self._path, self._layers()[0]))

    def read(self) -> DataFrame:
        """Read the current snapshot, with one row per key."""
        _, active = self._layers()
        df = self._rows_of(active)
        return self.combine(df) if len(active) > 1 else df

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows whose ``sorted_by`` value appears in ``lookup_df``, which should be materialized."""
        _, active = self._layers()
        if not active:
            return self._rows_of(active)
        sort_key = col(self.sorted_by)
        keys_df = lookup_df.select(self.sorted_by).distinct()
        key_ranges = keys_df.repartitionByRange(KEY_RANGES, sort_key).groupBy(
            spark_partition_id()
        )
        range_filters = (
            sort_key.between(low, high)
            for _, low, high in key_ranges.agg(
                F.min(sort_key), F.max(sort_key)
            ).collect()
        )
        candidates_df = self._rows_of(active).filter(
            reduce(or_, range_filters, lit(False))
        )
        return self.combine(
            salted_join_lookup(
                candidates_df,
                keys_df,
                self.sorted_by,
                spread_by=struct(*candidates_df.columns),
            )
        )

    def merge(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Upsert rows. Streaming callers pass the batch id as ``version`` so that a replayed batch is ignored."""
        superseded, active = self._layers()
        next_version = active[-1].stop if active else 0
        layer = range(next_version, (next_version if version is None else version) + 1)
        layers_to_compact = []
        if not layer:
            return
        while len(candidates := active[1 - FAN_IN :]) == FAN_IN - 1 and max(
            map(_get_compaction_tier, candidates)
        ) <= _get_compaction_tier(layer):
            layer = range(candidates[0].start, layer.stop)
            active = active[: 1 - FAN_IN]
            layers_to_compact = candidates + layers_to_compact
        self._write(
            self.combine(self._rows_of(layers_to_compact).unionByName(changes_df)),
            layer,
        )
        self._own_layers.add(layer)
        for obsolete_layer in self._own_layers.intersection(superseded):
            file_system, hadoop_path = resolve_hadoop_path(
                self.spark, self._path(obsolete_layer)
            )
            file_system.delete(hadoop_path, True)
            self._own_layers.remove(obsolete_layer)

    def compact(self) -> str | None:
        """Compact all layers into one that any Parquet reader can use and return its path. It is never deleted."""
        _, active = self._layers()
        if not active:
            return None
        compacted_layer = range(active[-1].stop)
        self._own_layers.discard(compacted_layer)
        return (
            self._write(self.read(), compacted_layer)
            if len(active) > 1
            else self._path(compacted_layer)
        )

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as a full snapshot at the next version. It must already have one row per key."""
        self._write(df, range(self.version + 2))
