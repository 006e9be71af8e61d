"""Classify text values by attribute type to label the columns of a newly connected source.

The model is naive Bayes over a value's shape, in which words and digits are replaced by their character class:
'12 Elm St' becomes '99 a a'. Raw names, numbers and addresses are never stored in the model.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    regexp_replace,
    size,
    split,
    translate,
)

from gleanery.functions.text import trim
from gleanery.storage import materialize

SMOOTHING = 0.1

# Bias feature present in every value. It provides the per-label counts and ensures that every value gets a score.
_ANY = "any"


def _value_shape(value: Column) -> Column:
    return translate(
        regexp_replace(trim(value), r"[\p{L}\p{M}]+", "a"), "0123456789", "9999999999"
    )


def _features(shape: Column) -> Column:
    """Return the bias feature, the shape, its outline (digit runs collapsed) and its distinct characters."""
    outline = regexp_replace(shape, "9+", "9")
    base_features = array(
        lit(_ANY), concat(lit("shape "), shape), concat(lit("outline "), outline)
    )
    return concat(base_features, array_distinct(split(outline, "")))


def train(examples: DataFrame) -> DataFrame:
    """Train on ``label`` and ``value`` rows, returning the number of ``examples`` per ``feature`` and ``label``."""
    shape_counts = (
        examples.dropna()
        .groupBy("label", _value_shape(col("value")).alias("shape"))
        .count()
    )
    features = shape_counts.select(
        explode(_features(col("shape"))).alias("feature"), "label", "count"
    )
    return features.groupBy("feature", "label").agg(F.sum("count").alias("examples"))


def with_prediction(df: DataFrame, value_col: str, model: DataFrame) -> DataFrame:
    """Add ``predicted``, the most likely label for ``value_col``. It is null only if the model is empty.

    Each distinct shape is scored once. Features not seen in training are ignored.
    """
    with_shape = df.withColumn("shape", _value_shape(col(value_col)))
    label_counts = model.filter(col("feature") == _ANY).selectExpr(
        "label", "examples AS size"
    )
    evidence = (
        with_shape.select("shape")
        .distinct()
        .select("shape", explode(_features(col("shape"))).alias("feature"))
        .join(model, "feature")
        .withColumn(
            "known", size(collect_set("feature").over(Window.partitionBy("shape")))
        )
        .groupBy("shape", "label", "known")
        .agg(expr(f"sum(ln(1 + examples / {SMOOTHING})) AS support"))
    )
    # Each known feature starts at the smoothed zero-count probability; support corrects for those seen with the label.
    score = f"round(ln(size) + known * ln({SMOOTHING}D / (size + 2 * {SMOOTHING})) + support, 9)"
    predictions = (
        evidence.join(label_counts, "label")
        .groupBy("shape")
        .agg(expr(f"max(struct({score}, label)).label AS predicted"))
    )
    return with_shape.join(materialize(predictions), "shape", "left").drop("shape")
