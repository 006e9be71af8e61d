import json

import pytest
from gleanery.jobs.restructuring import (
    clean_link_table,
    enforce_unique,
    unnest_staff,
    write_sample_with_dependencies,
)
from gleanery.queries.loading import LOAD_REPORT_SQL
from gleanery.sources.tables import read_table
from tests.support import assert_same_rows, create_dataframe


def queue(spark, collection, *bodies):
    rows = [
        {"seq": seq, "collection_name": collection, "body": json.dumps(body)}
        for seq, body in enumerate(bodies)
    ]
    return create_dataframe(spark, rows, "record_messages")


def test_dropped_duplicates_reference_retained_row(spark, folder):
    df = create_dataframe(
        spark,
        [(3, "a"), (1, "a"), (2, "a"), (4, None), (5, None)],
        "id int, ssn string",
    )
    deduplicated, duplicates = enforce_unique(df, "ssn", "id", folder)
    assert_same_rows(deduplicated.rows, [(1, "a", 2), (4, None, 0), (5, None, 0)])
    assert_same_rows(duplicates.rows, [(2, "a", 1), (3, "a", 1)])


def test_invalid_foreign_keys_are_quarantined_with_reason(spark, folder):
    links_df = create_dataframe(
        spark, [(0, 0), (None, 0), (0, 7), (0, 7)], "a bigint, b bigint"
    )
    result = clean_link_table(
        links_df, {"a": spark.range(1), "b": spark.range(1)}, folder
    )
    assert_same_rows(
        result.output("quarantine"),
        [(None, 0, 1, "a is null"), (0, 7, 2, "b is unknown")],
    )


def test_unnest_writes_one_table_per_array_column(spark, awkward, folder):
    tables = unnest_staff(
        read_table(spark, awkward.folder, "employee_profiles"), folder
    )
    profiles = awkward["employee_profiles"]
    assert (
        tables["profiles"].rows.count() == len(profiles)
        and "addresses" not in tables["profiles"].rows.columns
    )
    assert_same_rows(
        tables["phone_numbers"].rows,
        [
            (p["id"], pos, n)
            for p in profiles
            for pos, n in enumerate(p["phone_numbers"] or [], 1)
            if n is not None
        ],
    )
    assert_same_rows(
        tables["addresses"].rows,
        [
            (p["id"], pos, *a.values())
            for p in profiles
            for pos, a in enumerate(p["addresses"] or [], 1)
            if a
        ],
    )


def test_sample_preserves_full_rows_and_referential_integrity(spark, awkward, folder):
    table_names = ("pay_checks", "employees", "employee_addresses", "addresses")
    tables = write_sample_with_dependencies(
        *(read_table(spark, awkward.folder, name) for name in table_names),
        size=1,
        folder=folder
    )
    assert_same_rows(
        tables["pay_checks"].rows,
        [row for row in awkward["pay_checks"] if row["id"] == 1],
    )
    assert_same_rows(
        tables["employees"].rows,
        [row for row in awkward["employees"] if row["id"] == 1],
    )
    assert_same_rows(tables["employee_addresses"].rows, [(1, 1), (1, -3)])
