"""Convert staff data between its relational and nested forms."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    desc,
    isnull,
    lead,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from gleanery.functions.casts import exact_day
from gleanery.operators.skew import find_hot_keys

ADDRESS_FIELDS = ("street", "city", "region", "postal_code", "country")

# The nested collection stores only an employee's latest pay checks; older ones are just counted.
PAY_CHECKS_PER_PROFILE = 20


def nest_staff(
    employees: DataFrame,
    address_links: DataFrame,
    addresses: DataFrame,
    pay_checks: DataFrame,
) -> DataFrame:
    """Add each employee's ``addresses``, latest ``pay_checks`` and ``check_count``. Empty arrays are null.

    Checks are shuffled once, by employee. Only hot keys are handled separately: their checks are counted and
    limited to the latest across many tasks. Detecting hot keys eagerly scans the ``employee_id`` of the checks.
    All addresses of an employee do end up in one task, since the result stores them in one row.
    """
    nested = employees.join(
        _collect_addresses(address_links, addresses), "id", "left"
    ).join(_collect_pay_checks(pay_checks), "id", "left")
    return nested.fillna(0, ["check_count"])


def _collect_addresses(address_links: DataFrame, addresses: DataFrame) -> DataFrame:
    address_lookup = addresses.select(col("id").alias("address_id"), *ADDRESS_FIELDS)
    joined = (
        address_links.dropna()
        .distinct()
        .join(address_lookup, "address_id")
        .withColumnRenamed("employee_id", "id")
    )
    entry = struct("address_id", struct(*ADDRESS_FIELDS).alias("address"))
    # The join spreads an employee's addresses across partitions, so map-side aggregation would only wrap single rows.
    return (
        joined.repartition("id")
        .groupBy("id")
        .agg(sort_array(collect_list(entry))["address"].alias("addresses"))
    )


def _latest_checks_window() -> WindowSpec:
    """Return a window over each employee's checks, latest first. Only duplicate checks tie."""
    return Window.partitionBy("id").orderBy(
        desc("payment_date"), desc("check_id"), desc("amount"), "bad_date"
    )


def _limit_pooled_checks(hot_key_checks: DataFrame) -> DataFrame:
    """Return each ID's latest checks and total ``pooled_count`` without shuffling all its checks to one task."""
    deduplicated = hot_key_checks.distinct()
    counts = deduplicated.groupBy("id").agg(count("*").alias("pooled_count"))
    ranked = deduplicated.withColumn(
        "place", row_number().over(_latest_checks_window())
    )
    return (
        ranked.filter(f"place <= {PAY_CHECKS_PER_PROFILE}")
        .drop("place")
        .join(counts, "id")
    )


def _collect_pay_checks(pay_checks: DataFrame) -> DataFrame:
    parsed_date = exact_day(col("payment_date"))
    checks = pay_checks.filter("employee_id IS NOT NULL").select(
        col("employee_id").alias("id"),
        col("id").alias("check_id"),
        "amount",
        parsed_date.alias("payment_date"),
        # Checks that differ only in an unparseable date string are still distinct.
        when(isnull(parsed_date), col("payment_date")).alias("bad_date"),
    )
    is_hot_key = col("id").isin(find_hot_keys(checks, "id"))
    balanced = checks.filter(~is_hot_key).unionByName(
        _limit_pooled_checks(checks.filter(is_hot_key)), allowMissingColumns=True
    )

    # Duplicates share a dense rank, so an employee's maximum rank is the number of distinct checks.
    window = _latest_checks_window()
    is_latest = col("place") <= PAY_CHECKS_PER_PROFILE
    ranked = balanced.withColumns(
        {"place": dense_rank().over(window), "is_last": isnull(lead("id").over(window))}
    )
    entry = when(
        is_latest, struct("place", struct("payment_date", "amount").alias("check"))
    )
    return (
        ranked.filter(is_latest | col("is_last"))
        .groupBy("id")
        .agg(
            sort_array(collect_set(entry))["check"].alias("pay_checks"),
            F.max(coalesce("pooled_count", "place")).alias("check_count"),
        )
    )


def get_array_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, ArrayType)]


def explode_child_rows(
    df: DataFrame, key: str, parent_key: str, array_col: str
) -> DataFrame:
    """Explode an array into one row per non-null element, with ``key`` aliased as ``parent_key`` and ``entry_no``.

    ``entry_no`` is 1-based and counts null elements. Structs expand into their fields; other elements become ``value``.
    """
    exploded = df.select(
        col(key).alias(parent_key), posexplode(array_col).alias("place", "value")
    )
    is_struct = isinstance(exploded.schema["value"].dataType, StructType)
    return exploded.filter("value IS NOT NULL").selectExpr(
        parent_key, "place + 1 AS entry_no", "value.*" if is_struct else "value"
    )
