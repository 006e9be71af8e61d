"""Load staff data from message queues into typed tables, and convert between its relational and nested models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gleanery.jobs.loading import (
    load_collection,
    load_schema,
    load_unordered,
    refreshable_table,
    upsert,
)
from gleanery.jobs.restructuring import unnest_staff
from gleanery.operators.frames import union_all
from gleanery.operators.nesting import nest_staff
from gleanery.plans.spec import ExtractionSpec
from gleanery.plans.targets import EMPLOYEES, MONEY, PAY_CHECKS, Target, staff_targets
from gleanery.queries import sql_fragments as sql
from gleanery.queries.extraction import extract_staff
from gleanery.session import run_concurrently
from gleanery.sinks.publish import publish
from gleanery.sources.tables import read_table, stream_table
from gleanery.storage import generate_temp_path
from gleanery.streaming.records import (
    extract_stream,
    deduplicate_and_forward,
    load_stream,
    upsert_distinct_messages,
)


def load_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load employee messages into a typed table with a primary key, quarantining invalid messages."""
    messages = read_table(spark, data_dir, "record_messages")
    return load_collection(
        messages, EMPLOYEES, generate_temp_path(spark, "load")
    ).table.rows


LOADED_EMPLOYEES_SQL = f"SELECT * EXCLUDE (seq) FROM {sql.loaded_rows(EMPLOYEES)}"


def bulk_load_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five staff collections, verify their row counts and count rows with foreign key violations.

    ``load_schema`` accepts any directory and targets, e.g. ``staff_targets(minimal=True)`` to exclude pay checks.
    """
    messages = read_table(spark, data_dir, "record_messages")
    _, report = load_schema(
        messages, staff_targets(), generate_temp_path(spark, "load")
    )
    return report.rows


def _build_report_row_sql(target: Target) -> str:
    orphan_condition = " OR ".join(
        f"{key.column} IS NOT NULL AND {key.column} NOT IN (SELECT id FROM loaded_{key.target})"
        for key in target.foreign_keys
    )
    return f"""
        SELECT '{target.name}' AS collection_name,
               (SELECT count(*) FROM record_messages m WHERE m.collection_name = '{target.name}') AS messages,
               (SELECT count(*) FROM {sql.valid_messages(target)}) AS good, count(*) AS loaded,
               (SELECT count(*) FROM loaded_Employees) * {target.multiple} AS expected,
               count(*) FILTER ({orphan_condition or "false"}) AS orphans
        FROM loaded_{target.name}"""


def build_load_report_sql(targets: list[Target]) -> str:
    return f"""
        WITH {", ".join(f"loaded_{target.name} AS {sql.loaded_rows(target)}" for target in targets)}
        SELECT collection_name, messages, messages - good AS rejected, good - loaded AS repeated, loaded, expected,
               loaded = expected AS verified, orphans
        FROM ({" UNION ALL ".join(map(_build_report_row_sql, targets))})"""


LOAD_REPORT_SQL = build_load_report_sql(staff_targets())


def copy_pay_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract pay checks as messages, load them into a typed table and reconcile row counts with the source."""
    extraction = extract_staff(
        spark, data_dir, ExtractionSpec("hr", "PayChecks", list(PAY_CHECKS.columns))
    )
    bodies = extraction.messages.toDF("body")
    sent_count = extraction.delivered.row_count
    return load_unordered(
        bodies, sent_count, PAY_CHECKS, generate_temp_path(spark, "load")
    ).table.rows


COPIED_PAY_CHECKS_SQL = f"""
    SELECT id, employee_id, {sql.parse_date("written")} AS payment_date, amount::DECIMAL(38, 18) AS amount
    FROM (SELECT DISTINCT id, employee_id, payment_date AS written, amount FROM pay_checks)
    WHERE written IS NULL OR {sql.parse_date("written")} IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY id) = 1"""


def upsert_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a later extraction into an employee table and return each row with its merge outcome."""
    output_dir = generate_temp_path(spark, "upsert")
    employees = read_table(spark, data_dir, "employees")
    initial_df = employees.select(
        "id", "last_name", "email", col("salary").cast(MONEY), "manager_id"
    )
    table = refreshable_table(initial_df, EMPLOYEES.primary_key, output_dir)
    upsert(table, read_table(spark, data_dir, "record_messages"), EMPLOYEES, output_dir)
    return table.read()


REFRESHED_EMPLOYEES_SQL = f"""
    WITH stored AS (SELECT id, last_name, email, salary::DECIMAL(38, 18) AS salary, manager_id FROM employees),
    changes AS (SELECT id, last_name, email, salary, manager_id FROM {sql.valid_messages(EMPLOYEES)}
                QUALIFY seq = max(seq) OVER (PARTITION BY id)),
    different AS (SELECT * FROM changes EXCEPT SELECT * FROM stored)
    SELECT *, CASE WHEN id IN (SELECT id FROM stored) THEN 'updated' ELSE 'inserted' END AS outcome FROM different
    UNION ALL SELECT *, 'unchanged' FROM stored ANTI JOIN different USING (id)"""


def stream_load_pay_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pay check messages into a typed table until the queue is idle."""
    messages = stream_table(spark, data_dir, "record_messages")
    table, _ = load_stream(
        messages, PAY_CHECKS, generate_temp_path(spark, "stream-load")
    )
    return table.read()


LOADED_PAY_CHECKS_SQL = (
    f"SELECT * EXCLUDE (seq), seq FROM {sql.loaded_rows(PAY_CHECKS)}"
)


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an at-least-once stream into a table with one row per job and message body."""
    deliveries = stream_table(spark, data_dir, "record_messages")
    return upsert_distinct_messages(
        deliveries, generate_temp_path(spark, "stream-dedupe")
    ).read()


DISTINCT_MESSAGES_SQL = """
    SELECT min(seq) AS first_seq, job_id, body, count(*) AS deliveries FROM record_messages GROUP BY job_id, body"""


def stream_forward_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward each message on first arrival, retaining deduplication state for only one hour."""
    forwarded = deduplicate_and_forward(
        stream_table(spark, data_dir, "record_messages"),
        generate_temp_path(spark, "stream-forward"),
    )
    return forwarded.select("job_id", "body")


# Assumes the backlog is processed within an hour; duplicates that arrive later are forwarded again.
FORWARDED_MESSAGES_SQL = "SELECT DISTINCT job_id, body FROM record_messages"


def stream_extract_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract employees and pay checks as streams, and compare batch status counts with the delivered messages."""

    def extract_and_summarize(name: str) -> DataFrame:
        run = extract_stream(
            stream_table(spark, data_dir, name),
            generate_temp_path(spark, f"stream-{name}"),
        )
        combined_df = run.batches().unionByName(
            run.messages.read(), allowMissingColumns=True
        )
        return combined_df.selectExpr(
            f"'{name}' AS collection_name",
            "coalesce(sum(objects_extracted), 0) AS objects_extracted",
            "count(message) AS messages",
            "coalesce(sum(octet_length(message)), 0) AS message_bytes",
            "count(time_started) - count(time_completed) AS open_batches",
        )

    return union_all(
        run_concurrently(
            spark,
            [
                partial(extract_and_summarize, name)
                for name in ("employees", "pay_checks")
            ],
        )
    )


EXTRACTION_TOTALS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS collection_name, count(*) AS objects_extracted, count(*) AS messages,
               coalesce(sum(strlen({sql.json_object(*target.columns)})), 0)::BIGINT AS message_bytes,
               0::BIGINT AS open_batches
        FROM {table}"""
    for table, target in (("employees", EMPLOYEES), ("pay_checks", PAY_CHECKS))
)


def nest_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nested staff collection from the relational tables."""
    read_input = partial(read_table, spark, data_dir)
    employees = read_input("employees").select("id", "last_name")
    nested = nest_staff(
        employees,
        read_input("employee_addresses"),
        read_input("addresses"),
        read_input("pay_checks"),
    )
    return publish(nested, generate_temp_path(spark, "profiles")).rows


NESTED_EMPLOYEES_SQL = f"""
    WITH homes AS (
        SELECT employee_id,
               list(struct_pack(a.street, a.city, a.region, a.postal_code, a.country) ORDER BY a.id) AS addresses
        FROM (SELECT DISTINCT * FROM employee_addresses) JOIN addresses a ON a.id = address_id GROUP BY employee_id),
    checks AS (
        SELECT employee_id, count(*) AS check_count,
               list(struct_pack(payment_date := day, amount := amount)
                    ORDER BY day DESC NULLS LAST, id DESC, amount DESC NULLS LAST)[:20] AS pay_checks
        FROM (SELECT DISTINCT *, {sql.parse_date("payment_date")} AS day FROM pay_checks) GROUP BY employee_id)
    SELECT id, last_name, homes.addresses, checks.pay_checks, coalesce(check_count, 0) AS check_count
    FROM employees LEFT JOIN homes ON homes.employee_id = id LEFT JOIN checks ON checks.employee_id = id"""


def unnest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the nested collection into typed relational tables and return the pay checks table."""
    tables = unnest_staff(
        read_table(spark, data_dir, "employee_profiles"),
        generate_temp_path(spark, "unnested"),
    )
    return tables["pay_checks"].rows


UNNESTED_PAY_CHECKS_SQL = f"""
    SELECT id AS employee_id, entry_no::INTEGER AS entry_no, {sql.parse_date("entry.payment_date", ".")} AS payment_date,
           entry.payment_date IS NOT NULL AND payment_date IS NULL AS bad_date, entry.amount::DECIMAL(38, 18) AS amount
    FROM (SELECT id, unnest(pay_checks) AS entry, generate_subscripts(pay_checks, 1) AS entry_no FROM employee_profiles)
    WHERE entry IS NOT NULL"""
