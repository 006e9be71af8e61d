"""Jobs that restructure a collection by enforcing key constraints, unnesting arrays or extracting a subset."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    expr,
    isnull,
    min_by,
    struct,
    when,
)

from gleanery.functions.casts import exact_day
from gleanery.jobs.loading import require_count
from gleanery.operators.constraints import with_dangling_flag
from gleanery.operators.hierarchy import with_ancestors
from gleanery.operators.nesting import explode_child_rows, get_array_columns
from gleanery.operators.sampling import take_first_rows
from gleanery.plans.targets import MONEY
from gleanery.session import run_concurrently
from gleanery.sinks.publish import OUTPUT, PublishedOutput, publish
from gleanery.storage import materialize, scratch_scope


def enforce_unique(
    df: DataFrame, column: str, key: str, folder: str
) -> tuple[PublishedOutput, PublishedOutput]:
    """Deduplicate on ``column``, keeping the row with the lowest ``key``. Rows where ``column`` is null are all kept.

    Returns the kept rows with their duplicate count (``dropped``), and the dropped rows with ``kept_id``.
    """
    # Put each null in its own group, which also prevents nulls from skewing a single partition.
    grouped = df.groupBy(column, when(isnull(column), col(key)))
    deduplicated_df = grouped.agg(
        min_by(struct(*df.columns), key).alias("first"), expr("count(*) - 1 AS dropped")
    )
    unique_output = publish(
        deduplicated_df.select("first.*", "dropped"),
        f"{folder}/kept",
        request=(column, key),
    )
    kept_ids_df = unique_output.rows.filter("dropped > 0").select(
        column, col(key).alias("kept_id")
    )
    duplicates_df = df.join(kept_ids_df, column).filter(col(key) != col("kept_id"))
    return unique_output, publish(
        duplicates_df.select(*df.columns, "kept_id"), f"{folder}/dropped"
    )


def clean_link_table(
    links_df: DataFrame, foreign_keys: Mapping[str, DataFrame], folder: str
) -> PublishedOutput:
    """Deduplicate and validate a link table. ``foreign_keys`` maps each column to the table whose ``id`` it references.

    Each distinct link is written once with its row count (``copies``): to the 'links' output if all its foreign keys
    resolve, otherwise to 'quarantine' with a ``reason``.
    """
    distinct_df = links_df.groupBy(*foreign_keys).agg(count("*").alias("copies"))
    violations = []
    for column, referenced_df in foreign_keys.items():
        distinct_df = with_dangling_flag(
            distinct_df, column, referenced_df, f"lost_{column}"
        )
        violations.append(when(isnull(column), f"{column} is null"))
        violations.append(when(col(f"lost_{column}"), f"{column} is unknown"))
    validated_df = distinct_df.select(
        *foreign_keys, "copies", coalesce(*violations).alias("reason")
    )
    routed_df = validated_df.withColumn(
        OUTPUT, expr("IF(reason IS NULL, 'links', 'quarantine')")
    )
    return publish(routed_df, f"{folder}/links", split_by=OUTPUT)


def unnest_staff(profiles_df: DataFrame, folder: str) -> dict[str, PublishedOutput]:
    """Write the nested staff collection as a typed 'profiles' table and one child table per array column.

    Each child table's row count is reconciled against the array element count observed while writing the parent.
    """
    array_columns = get_array_columns(profiles_df)
    child_dfs = {
        name: explode_child_rows(profiles_df, "id", "employee_id", name)
        for name in array_columns
    }
    child_dfs["phone_numbers"] = child_dfs["phone_numbers"].withColumnRenamed(
        "value", "number"
    )
    child_dfs["pay_checks"] = (
        child_dfs["pay_checks"]
        .withColumn("day", exact_day(col("payment_date"), "."))
        .select(
            "employee_id",
            "entry_no",
            col("day").alias("payment_date"),
            expr("payment_date IS NOT NULL AND day IS NULL AS bad_date"),
            col("amount").cast(MONEY),
        )
    )
    parent_df = profiles_df.withColumns(
        {name: exact_day(col(name)) for name in ("hire_date", "dob")}
        | {name: col(name).cast(MONEY) for name in ("salary", "commission_pct")}
        | {name: array_size(array_compact(name)) for name in array_columns}
    )
    element_counts = {name: F.sum(name) for name in array_columns}

    def write_child(name: str) -> tuple[PublishedOutput, int]:
        output = publish(child_dfs[name], f"{folder}/{name}")
        return output, output.rows.count()

    write_parent = partial(
        publish,
        parent_df,
        f"{folder}/profiles",
        counts=element_counts,
        unwritten=array_columns,
    )
    parent_output, *child_results = run_concurrently(
        profiles_df.sparkSession,
        [write_parent, *(partial(write_child, name) for name in array_columns)],
    )
    for name, (_, actual_count) in zip(array_columns, child_results):
        require_count(name, actual_count, parent_output.counts[name])
    return {"profiles": parent_output} | {
        name: output for name, (output, _) in zip(array_columns, child_results)
    }


def write_sample_with_dependencies(
    pay_checks_df: DataFrame,
    employees_df: DataFrame,
    links_df: DataFrame,
    addresses_df: DataFrame,
    size: int,
    folder: str,
) -> dict[str, PublishedOutput]:
    """Write the pay checks with the ``size`` lowest ids and their dependencies, preserving referential integrity.

    Dependencies are their employees, each employee's full management chain, and the links and addresses of both.
    Each step reads the previous step's materialized output, so a small sample is broadcast in joins with the large tables.
    """

    def semi_join(
        left_df: DataFrame, left_key: str, right_df: DataFrame, right_key: str
    ) -> DataFrame:
        return left_df.join(
            right_df.select(col(right_key).alias(left_key)), left_key, "semi"
        ).select(left_df.columns)

    with scratch_scope(pay_checks_df.sparkSession):
        sample_ids_df = take_first_rows(
            pay_checks_df.select("id").distinct(), size, ["id"]
        )
        pay_checks_output = publish(
            semi_join(pay_checks_df, "id", sample_ids_df, "id"),
            f"{folder}/pay_checks",
            request=size,
        )
        manager_edges_df = employees_df.selectExpr("id AS node", "manager_id AS parent")
        employee_ids_df = with_ancestors(
            manager_edges_df, pay_checks_output.rows.selectExpr("employee_id AS node")
        )
        employees_output = publish(
            semi_join(employees_df, "id", employee_ids_df, "node"),
            f"{folder}/employees",
        )
        sample_links_df = materialize(
            semi_join(links_df, "employee_id", employees_output.rows, "id").distinct()
        )
        addresses_output = publish(
            semi_join(addresses_df, "id", sample_links_df, "address_id"),
            f"{folder}/addresses",
        )
        links_output = publish(
            semi_join(sample_links_df, "address_id", addresses_output.rows, "id"),
            f"{folder}/employee_addresses",
        )
    return {
        "pay_checks": pay_checks_output,
        "employees": employees_output,
        "addresses": addresses_output,
        "employee_addresses": links_output,
    }
