"""Data quality checks and cleanup for the staff data: key constraints, expected row counts and value rules."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, isnotnull, lit

from gleanery.functions.countries import CountryCodes
from gleanery.functions.identifiers import PHONE_PATTERNS, phone_shape, ssn_verdict
from gleanery.functions.text import trim
from gleanery.jobs.restructuring import clean_link_table, enforce_unique
from gleanery.operators import constraints
from gleanery.operators.frames import union_all
from gleanery.operators.profiling import (
    compare_shares,
    count_entry_classes,
    estimate_shares,
)
from gleanery.plans.projection import project
from gleanery.plans.spec import Attribute
from gleanery.plans.targets import ADDRESSES, EMPLOYEE_TO_ADDRESS, EMPLOYEES, PAY_CHECKS
from gleanery.plans.transformations import build_standard_registry
from gleanery.queries import sql_fragments as sql
from gleanery.sources.tables import read_table
from gleanery.storage import generate_temp_path

# Maps each exported table to the target definition that declares its keys and expected size.
EXPORTS = {
    "employees": EMPLOYEES,
    "addresses": ADDRESSES,
    "employee_addresses": EMPLOYEE_TO_ADDRESS,
    "pay_checks": PAY_CHECKS,
}
# (child table, foreign key column, parent table); each foreign key references the parent's id.
FOREIGN_KEYS = (
    ("pay_checks", "employee_id", "employees"),
    ("employee_addresses", "employee_id", "employees"),
    ("employee_addresses", "address_id", "addresses"),
)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the four exported tables."""

    def find_violations(table_name: str) -> DataFrame:
        key_columns = EXPORTS[table_name].primary_key
        return constraints.primary_key_violations(
            read_table(spark, data_dir, table_name), key_columns
        ).selectExpr(
            f"'{table_name}' AS table_name",
            f"{key_columns[0]} AS key_1",
            f"bigint({key_columns[1] if key_columns[1:] else 'NULL'}) AS key_2",
            "problem",
            "row_count",
            "variants",
        )

    return union_all(map(find_violations, EXPORTS))


PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, key[1] AS key_1, key[2] AS key_2,
               CASE WHEN list_count(key) < len(key) THEN 'null_key' ELSE 'duplicate' END AS problem,
               count(*) AS row_count, count(DISTINCT whole) AS variants
        FROM (SELECT [{", ".join(target.primary_key)}] AS key, exported AS whole FROM {table} exported)
        GROUP BY key HAVING count(*) > 1 OR list_count(key) < len(key)"""
    for table, target in EXPORTS.items()
)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference nonexistent employees or addresses."""
    load_table = partial(read_table, spark, data_dir)
    return union_all(
        constraints.missing_references(
            load_table(child), column, load_table(parent)
        ).select(lit(child).alias("table_name"), lit(column).alias("attr_name"), "*")
        for child, column, parent in FOREIGN_KEYS
    )


FOREIGN_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS table_name, '{column}' AS attr_name, {column} AS missing_id, count(*) AS row_count
        FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent}) GROUP BY {column}"""
    for child, column, parent in FOREIGN_KEYS
)


def manager_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees whose ``manager_id`` references themselves or a nonexistent employee."""
    return constraints.self_reference_violations(
        read_table(spark, data_dir, "employees"), "id", "manager_id"
    )


MANAGER_VIOLATIONS_SQL = """
    SELECT id, manager_id, CASE WHEN manager_id = id THEN 'self' ELSE 'unknown' END AS problem
    FROM employees WHERE manager_id = id OR manager_id NOT IN (SELECT id FROM employees)"""


def verify_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each exported table's row count with its expected multiple of the employee count."""
    tables = {
        name: (read_table(spark, data_dir, name), target.multiple)
        for name, target in EXPORTS.items()
    }
    return constraints.verify_multiples(tables)


EXPECTED_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, found, expected, found - expected AS difference, found = expected AS verified
        FROM (SELECT count(*) AS found, (SELECT count(*) FROM employees) * {target.multiple} AS expected
              FROM {table})"""
    for table, target in EXPORTS.items()
)


def dedupe_ssn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate employees by SSN, keeping the one with the lowest id."""
    employees_df = read_table(spark, data_dir, "employees").select(
        "id", "ssn", "last_name"
    )
    deduplicated, _ = enforce_unique(
        employees_df, "ssn", "id", generate_temp_path(spark, "unique-ssn")
    )
    return deduplicated.rows


FIRST_SSN_HOLDERS_SQL = """
    SELECT id, ssn, last_name, CASE WHEN ssn IS NULL THEN 0 ELSE count(*) OVER holders - 1 END AS dropped
    FROM employees WINDOW holders AS (PARTITION BY ssn) QUALIFY ssn IS NULL OR id = min(id) OVER holders"""


def clean_address_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the employee-address link table and drop rows whose employee or address does not exist."""
    load_table = partial(read_table, spark, data_dir)
    parent_tables = {
        "employee_id": load_table("employees"),
        "address_id": load_table("addresses"),
    }
    return (
        clean_link_table(
            load_table("employee_addresses"),
            parent_tables,
            generate_temp_path(spark, "links"),
        )
        .output("links")
        .drop("reason")
    )


CLEAN_LINKS_SQL = """
    SELECT employee_id, address_id, count(*) AS copies FROM employee_addresses
    WHERE employee_id IN (SELECT id FROM employees) AND address_id IN (SELECT id FROM addresses) GROUP BY ALL"""


def ssn_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each employee's SSN and report which rule it violates, if any."""
    return read_table(spark, data_dir, "employees").select(
        "id", ssn_verdict(col("ssn")).alias("verdict")
    )


SSN_VERDICTS_SQL = """
    SELECT id, CASE WHEN ssn IS NULL THEN 'missing'
                    WHEN NOT regexp_full_match(ssn, '[0-9]{3}-[0-9]{2}-[0-9]{4}') THEN 'bad_shape'
                    WHEN ssn[:3] IN ('000', '666') OR ssn[1] = '9' THEN 'bad_area' WHEN ssn[5:6] = '00' THEN 'bad_group'
                    WHEN ssn[8:] = '0000' THEN 'bad_serial' ELSE 'valid' END AS verdict
    FROM employees"""


def phone_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count phone numbers and distinct profiles per phone number format."""
    profiles_df = read_table(spark, data_dir, "employee_profiles")
    return count_entry_classes(profiles_df, "phone_numbers", phone_shape).toDF(
        "shape", "entries", "profiles"
    )


_PHONE_FORMAT_CASES = " ".join(
    f"WHEN number SIMILAR TO '{pattern}' THEN '{name}'"
    for name, pattern in PHONE_PATTERNS.items()
)
PHONE_FORMAT_COUNTS_SQL = f"""
    SELECT CASE WHEN number IS NULL THEN 'missing' {_PHONE_FORMAT_CASES} ELSE 'other' END AS shape,
           count(*) AS entries, count(DISTINCT id) AS profiles
    FROM (SELECT id, unnest(phone_numbers) AS number FROM employee_profiles) GROUP BY shape"""


def country_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's actual and expected share of addresses, grouping unknown countries under '?'."""
    country_codes_df = read_table(spark, data_dir, "country_codes")
    raw_counts_df = (
        read_table(spark, data_dir, "addresses")
        .groupBy("country")
        .agg(count("*").alias("row_count"))
    )
    counts_df = (
        CountryCodes(country_codes_df)
        .join(raw_counts_df, trim(col("country")), "category")
        .fillna("?", ["category"])
    )
    shares_df = compare_shares(
        counts_df,
        country_codes_df.selectExpr("alpha2 AS category", "expected_weight AS weight"),
    )
    return shares_df.withColumnsRenamed(
        {"category": "country_code", "row_count": "address_count"}
    )


COUNTRY_SHARES_SQL = f"""
    SELECT country_code, sum(found)::BIGINT AS address_count,
           sum(found) / nullif(sum(sum(found)) OVER (), 0) AS actual_share,
           sum(weight) / nullif(sum(sum(weight)) OVER (), 0) AS expected_share
    FROM (SELECT coalesce({sql.country_code(sql.trimmed("country"))}, '?') AS country_code, 1 AS found, 0 AS weight
          FROM addresses
          UNION ALL SELECT alpha2, 0, expected_weight FROM country_codes WHERE expected_weight IS NOT NULL)
    GROUP BY country_code"""


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and reconcile the relational and nested staff collections, listing the mismatched columns."""
    load_table = partial(read_table, spark, data_dir)
    attributes = [
        "id",
        Attribute("last_name", transformations=["Trim", "UpperCase"]),
        Attribute("email", transformations=["Trim", "UpperCase"]),
        Attribute("ssn", transformations=["Trim"]),
        Attribute("nationality", transformations=["Trim", "CountryCode"]),
        "salary",
    ]
    registry = build_standard_registry(load_table("country_codes"))
    relational_df, nested_df = (
        project(load_table(name), attributes, registry)
        for name in ("employees", "employee_profiles")
    )
    return constraints.reconcile(
        relational_df, nested_df, "id", "relational_only", "nested_only"
    )


_CLEANED_STAFF_COLUMNS_SQL = f"""
    id, {sql.upper_case(sql.trimmed("last_name"))} AS last_name, {sql.upper_case(sql.trimmed("email"))} AS email,
    {sql.trimmed("ssn")} AS ssn, {sql.country_code(sql.trimmed("staff.nationality"))} AS nationality, salary"""
_MISMATCH_CASES = ", ".join(
    f"CASE WHEN a.id = b.id AND a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in ("last_name", "email", "ssn", "nationality", "salary")
)
SOURCE_DIFFERENCES_SQL = f"""
    SELECT coalesce(relational, nested) AS id,
           CASE WHEN nested IS NULL THEN 'relational_only' WHEN relational IS NULL THEN 'nested_only'
                WHEN len(differing) = 0 THEN 'same' ELSE 'different' END AS outcome, differing
    FROM (SELECT a.id AS relational, b.id AS nested,
                 [name FOR name IN [{_MISMATCH_CASES}] IF name IS NOT NULL] AS differing
          FROM (SELECT {_CLEANED_STAFF_COLUMNS_SQL} FROM employees staff) a
          FULL JOIN (SELECT {_CLEANED_STAFF_COLUMNS_SQL} FROM employee_profiles staff) b ON a.id = b.id)"""


def estimate_quality_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate data quality metrics from a random sample of 500 employees before a full extraction."""
    country_lookup = CountryCodes(read_table(spark, data_dir, "country_codes"))
    checks = {
        "ssn_valid": ssn_verdict(col("ssn")) == "valid",
        "nationality_known": isnotnull(country_lookup.code(col("nationality"))),
        "commission_present": isnotnull("commission_pct"),
    }
    employees_df = country_lookup.prepare(
        read_table(spark, data_dir, "employees"), array("nationality")
    )
    return estimate_shares(employees_df, "id", 500, checks)
