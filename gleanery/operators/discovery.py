"""Data discovery for drives: extraction coverage and PII detection."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, transform

from gleanery.functions.columns import with_columns_evaluated_once
from gleanery.functions.identifiers import extract_identifiers, ssn_verdict
from gleanery.functions.text import trim
from gleanery.operators.drives import DRIVE_TYPES, TreeDrives
from gleanery.operators.file_text import chunk_count, with_file_text
from gleanery.session import run_concurrently
from gleanery.storage import materialize


def _get_reachable_folders(entries: DataFrame) -> DataFrame:
    return TreeDrives(entries).reached_folders.selectExpr(
        "source_id", "node", "true AS reached"
    )


def summarize_coverage(entries: DataFrame) -> DataFrame:
    """Count files, bytes and chunks per drive and ``outcome`` ('not_admitted' or the text extraction status).

    Files are classified during the scan and aggregated by folder. Only the aggregates are joined to the reachable
    folders, so file content is never shuffled.
    """
    is_document = reduce(
        or_, (drive_cls.is_document() for drive_cls in DRIVE_TYPES.values())
    )
    files = entries.filter("NOT is_folder").withColumn("is_document", is_document)
    classified = with_file_text(
        files.withColumn("content", expr("IF(is_document, content, NULL)"))
    ).select(
        "source_id",
        expr(f"drive_type = '{TreeDrives.drive_type}' AS walked"),
        col("parent_id").alias("node"),
        expr("IF(is_document, status, 'not_admitted') AS outcome"),
        expr("1 AS file_count"),
        expr("coalesce(size_bytes, 0) AS total_bytes"),
        chunk_count(col("file_text")).alias("chunks"),
    )
    sums = [F.sum(name).alias(name) for name in ("file_count", "total_bytes", "chunks")]
    sum_by_folder = partial(
        materialize,
        classified.groupBy("source_id", "walked", "node", "outcome").agg(*sums),
    )
    find_reachable = partial(_get_reachable_folders, entries)
    folder_totals, reachable_folders = run_concurrently(
        entries.sparkSession, [sum_by_folder, find_reachable]
    )
    is_unreachable = "walked AND reached IS NULL"
    overrides = {
        "outcome": expr(f"IF({is_unreachable}, 'not_admitted', outcome)"),
        "chunks": expr(f"IF({is_unreachable}, 0, chunks)"),
    }
    joined = folder_totals.join(reachable_folders, ["source_id", "node"], "left")
    return joined.withColumns(overrides).groupBy("source_id", "outcome").agg(*sums)


def _extract_file_identifiers(entries: DataFrame) -> DataFrame:
    texts = with_file_text(entries.filter("NOT is_folder AND content IS NOT NULL"))
    with_identifiers = with_columns_evaluated_once(
        texts, found=extract_identifiers(col("file_text"))
    )
    return with_identifiers.filter("size(found) > 0").select(
        "entry_id", "source_id", "found"
    )


def count_identifiers(entries: DataFrame) -> DataFrame:
    """Count ``valid_ssns``, ``invalid_ssns`` and ``phones`` for each file that contains SSNs or phone numbers."""
    # Any extracted identifier that doesn't match the SSN format is a phone number.
    return (
        _extract_file_identifiers(entries)
        .withColumn("verdicts", transform("found", ssn_verdict))
        .selectExpr(
            "entry_id",
            "source_id",
            "bigint(size(filter(verdicts, v -> v = 'valid'))) AS valid_ssns",
            "bigint(size(filter(verdicts, v -> v NOT IN ('valid', 'bad_shape')))) AS invalid_ssns",
            "bigint(size(filter(verdicts, v -> v = 'bad_shape'))) AS phones",
        )
    )


def match_employees_to_files(employees: DataFrame, entries: DataFrame) -> DataFrame:
    """Join employees to the files containing their SSN and count the ``mentions``. The output never includes the SSN."""
    valid_ssns = F.filter(
        "found", lambda identifier: ssn_verdict(identifier) == "valid"
    )
    ssn_counts = (
        _extract_file_identifiers(entries)
        .select("entry_id", "source_id", explode(valid_ssns).alias("ssn"))
        .groupBy("entry_id", "source_id", "ssn")
        .agg(count("*").alias("mentions"))
    )
    employee_ssns = employees.select(
        col("id").alias("employee_id"), trim(col("ssn")).alias("ssn")
    )
    return ssn_counts.join(employee_ssns, "ssn").select(
        "employee_id", "entry_id", "source_id", "mentions"
    )
