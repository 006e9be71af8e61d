"""Tests that nesting shuffles most paychecks once and builds the same profile with or without employee ID skew."""

import re
from datetime import date

import pytest

from gleanery.operators.nesting import nest_staff
from tests.support import assert_same_rows, create_dataframe, get_physical_plan


def build_nested_staff(spark, employees, paychecks, links=(), addresses=()):
    return nest_staff(
        create_dataframe(spark, employees, "id bigint, last_name string"),
        create_dataframe(spark, links, "employee_addresses"),
        create_dataframe(spark, addresses, "addresses"),
        create_dataframe(spark, paychecks, "pay_checks"),
    )


def make_unrelated_paychecks(count):
    return [(i, i, "2020-01-01", 1) for i in range(1000, 1000 + count)]


@pytest.mark.parametrize("others", [100, 5000])
def test_evenly_distributed_paychecks_are_shuffled_once(spark, many_partitions, others):
    nested_df = build_nested_staff(
        spark, [(1000, "a")], make_unrelated_paychecks(others)
    )
    formatted_plan = spark._jvm.PythonSQLUtils.explainString(
        nested_df._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*\bamount#", formatted_plan)) == 1


def test_skewed_employee_paychecks_are_limited_before_shuffle(spark, many_partitions):
    skewed_paychecks = [(i, 1, None, i) for i in range(500)]
    nested_df = build_nested_staff(
        spark,
        [(1, "a"), (1000, "b")],
        skewed_paychecks + make_unrelated_paychecks(4000) + skewed_paychecks,
    )
    assert re.search(r"WindowGroupLimit.*Partial", get_physical_plan(nested_df))
    expected_latest = [(None, amount) for amount in range(499, 479, -1)]
    assert_same_rows(
        nested_df,
        [
            (1, "a", None, expected_latest, 500),
            (1000, "b", None, [(date(2020, 1, 1), 1)], 1),
        ],
    )


@pytest.mark.parametrize("others", [0, 5000], ids=["pooled", "among many"])
def test_handles_nulls_duplicates_and_invalid_dates(spark, many_partitions, others):
    # Synthetic rows with intentional data quality issues.
    daily = [(day, 1, f"2021-03-{day:02}", day) for day in range(1, 26)]
    edge_cases = [
        (5, 2, "2021-02-28", None),
        (5, 2, "2021-02-28", 4),
        (None, 2, "2021-02-28", 9),
        *((6, 2, date_str, 7) for date_str in ("2021-02-30", "2021-2-28", "", None)),
        (None, 2, None, None),
        (8, None, "2021-01-01", 1),
    ]
    employees = [(1, "a"), (2, "b"), (2, "b"), (3, None), (None, "d")]
    links = [(1, 20), (1, 20), (1, 10), (2, 30), (3, 404), (3, None), (None, 10)]
    addresses = [
        {"id": 10, "city": "Z"},
        {"id": 20},
        *[{"id": 30, "city": "Y"}] * 2,
        {"city": "X"},
    ]
    nested_df = build_nested_staff(
        spark,
        employees,
        daily + edge_cases + make_unrelated_paychecks(others) + edge_cases + daily,
        links,
        addresses,
    )

    def expected_addresses(*cities):
        return [(None, city, None, None, None) for city in cities]

    expected_daily = [(date(2021, 3, day), day) for day in range(25, 5, -1)]
    expected_edge_cases = [
        *((date(2021, 2, 28), amount) for amount in (4, None, 9)),
        *[(None, 7)] * 4,
        (None, None),
    ]
    assert_same_rows(
        nested_df,
        [
            (1, "a", expected_addresses("Z", None), expected_daily, 25),
            *[(2, "b", expected_addresses("Y", "Y"), expected_edge_cases, 8)] * 2,
            (3, None, None, None, 0),
            (None, "d", None, None, 0),
        ],
    )


@pytest.mark.parametrize(
    "checks", [[], [(1, None, None, 1)]], ids=["none", "of nobody"]
)
def test_handles_no_matching_paychecks(spark, checks):
    assert_same_rows(
        build_nested_staff(spark, [(1, "a")], checks), [(1, "a", None, None, 0)]
    )
