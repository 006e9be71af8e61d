"""Profile collections before extraction. Each profile scans its collection once."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimeType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from gleanery.functions.columns import column_named, with_columns_evaluated_once
from gleanery.functions.json_documents import count_values
from gleanery.operators.sampling import sample_random_rows
from gleanery.storage import materialize_with_metrics

# 2^15 registers give a standard error of about 0.6% at 32 KiB per column.
SKETCH_BITS = 15

_CANONICAL_TYPES = (
    (BooleanType, "boolean"),
    (IntegralType, "integer"),
    (DecimalType, "decimal"),
    (FractionalType, "float"),
    ((DateType, TimestampType, TimestampNTZType), "date"),
    (TimeType, "time"),
    (StringType, "string"),
    (BinaryType, "binary"),
)

Measure = Callable[[Column], Column]


def get_canonical_type_name(data_type: DataType) -> str | None:
    """Return the canonical name of a primitive Spark type, or None if it has none."""
    return next(
        (name for types, name in _CANONICAL_TYPES if isinstance(data_type, types)), None
    )


@dataclass(frozen=True)
class _Node:
    """A schema tree node. ``total`` sums a measure over all occurrences of the node within one row."""

    path: str
    data_type: DataType
    total: Callable[[Measure], Column]

    def subtree(self) -> Iterator["_Node"]:
        yield self
        if isinstance(self.data_type, ArrayType):
            yield from self._entries().subtree()
        elif isinstance(self.data_type, StructType):
            for field in self.data_type:
                yield from self._field(field).subtree()

    def _entries(self) -> "_Node":
        def sum_measure(measure: Measure) -> Column:
            def accumulate(acc: Column, element: Column) -> Column:
                return acc + zeroifnull(measure(element))

            return self.total(lambda elements: aggregate(elements, lit(0), accumulate))

        return _Node(f"{self.path}[]", self.data_type.elementType, sum_measure)

    def _field(self, field: StructField) -> "_Node":
        def sum_measure(measure: Measure) -> Column:
            return self.total(
                lambda value: when(isnotnull(value), measure(value[field.name]))
            )

        return _Node(f"{self.path}.{field.name}", field.dataType, sum_measure)

    def description(self) -> Column:
        kind = {ArrayType: "list", StructType: "object", VariantType: "union"}.get(
            type(self.data_type)
        )
        type_name = get_canonical_type_name(self.data_type)
        slot_count = F.sum(self.total(lambda _: lit(1)))
        null_count = F.sum(self.total(lambda value: when(isnull(value), 1)))
        return struct(
            lit(self.path),
            lit(kind or "value"),
            lit(type_name),
            zeroifnull(slot_count),
            zeroifnull(null_count),
        )


def describe_schema(rows: DataFrame) -> DataFrame:
    """Return one row per schema node, with its occurrence count including nulls (``slots``) and ``null_count``.

    In ``attr_path``, array elements append '[]' and struct fields append '.' and the field name.
    """

    def build_column_node(field: StructField) -> _Node:
        return _Node(
            field.name,
            field.dataType,
            lambda measure: measure(column_named(field.name)),
        )

    node_stats = [
        node.description()
        for field in rows.schema
        for node in build_column_node(field).subtree()
    ]
    stats_type = "struct<attr_path string, kind string, data_type string, slots bigint, null_count bigint>"
    return rows.agg(
        array(*node_stats).cast(f"array<{stats_type}>").alias("nodes")
    ).select(inline("nodes"))


def distinct_profile(rows: DataFrame) -> DataFrame:
    """Return each column's exact non-null count (``filled``) and a HyperLogLog ``distinct_estimate``."""
    column_stats = []
    for name in rows.columns:
        value = column_named(name)
        # Hash the values first, because the sketch supports few types and skips empty strings.
        sketch = hll_sketch_agg(when(isnotnull(value), xxhash64(value)), SKETCH_BITS)
        column_stats.append(
            struct(lit(name), count(value), hll_sketch_estimate(sketch))
        )
    profile = rows.agg(array(*column_stats).alias("columns")).select(inline("columns"))
    return profile.toDF("attr_name", "filled", "distinct_estimate")


def profile_message_schemas(messages: DataFrame) -> DataFrame:
    """Return the paths and JSON types observed in each collection's messages, with their ``occurrences``.

    ``is_union`` marks paths with more than one non-null type.
    """
    type_count = expr("count_if(kind != 'null')").over(
        Window.partitionBy("collection_name", "attr_path")
    )
    return count_values(messages, "collection_name", "body").withColumn(
        "is_union", type_count > 1
    )


def count_entry_classes(
    rows: DataFrame, array_col: str, classify: Callable[[Column], Column]
) -> DataFrame:
    """Classify array elements and count, per ``class``, the ``entries`` and the ``rows`` containing any of them."""
    classified = with_columns_evaluated_once(
        rows, _classes=transform(array_col, classify)
    )
    # Count a row only at the first occurrence of each class in its array, avoiding the shuffle of a distinct count.
    is_first = expr("array_position(_classes, class) = place + 1")
    exploded = classified.select(
        "_classes", posexplode("_classes").alias("place", "class")
    )
    return exploded.groupBy("class").agg(
        count("*").alias("entries"), count_if(is_first).alias("rows")
    )


def compare_shares(counts: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the ``actual_share`` and ``expected_share`` of each category.

    ``counts`` has ``category`` and ``row_count``, ``weights`` has ``category`` and ``weight``; both may repeat a
    category. Weights don't need to sum to 100.
    """
    combined = counts.unionByName(
        weights.dropna(subset=["weight"]), allowMissingColumns=True
    )
    sum_exprs = {name: zeroifnull(F.sum(name)) for name in ("row_count", "weight")}
    categories, totals = materialize_with_metrics(
        combined.groupBy("category").agg(
            *(value.alias(name) for name, value in sum_exprs.items())
        ),
        **sum_exprs,
    )
    return categories.select(
        "category",
        "row_count",
        try_divide("row_count", lit(totals["row_count"])).alias("actual_share"),
        try_divide("weight", lit(totals["weight"])).alias("expected_share"),
    )


def estimate_shares(
    rows: DataFrame, key: str, sample_size: int, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return the fraction of a random sample that satisfies each named condition. Null counts as false."""
    condition_stats = [
        struct(lit(name), count("*"), try_divide(count_if(condition), count("*")))
        for name, condition in conditions.items()
    ]
    estimates = sample_random_rows(rows, sample_size, [key]).agg(
        array(*condition_stats).alias("measures")
    )
    return estimates.select(inline("measures")).toDF(
        "measure", "sampled", "estimated_share"
    )
