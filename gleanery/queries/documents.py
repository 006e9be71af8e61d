"""Queries for drive documents: task planning, text extraction and data discovery.

These extractions cover all drives of a given type. ``extract_drives`` also accepts a single drive and a scope, and
returns a side output of failed files and a job record for each drive along with the chunks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace

from gleanery.functions.chunking import CHUNK_BYTES, chunks
from gleanery.functions.html import body_text
from gleanery.jobs.dispatch import dispatch_drives
from gleanery.jobs.drive_extraction import extract_drives
from gleanery.jobs.drive_requests import serve_drive_requests
from gleanery.operators import discovery
from gleanery.operators.drives import (
    DOCUMENT_EXTENSIONS,
    DOCUMENT_MEDIA_TYPES,
    FILE_COLUMNS,
    FlatDrives,
    PagedDrives,
    TreeDrives,
)
from gleanery.operators.file_text import explode_chunks, with_file_text
from gleanery.operators.keyring import Keyring
from gleanery.plans.spec import SAMPLE
from gleanery.sources.tables import read_table
from gleanery.storage import generate_temp_path

_PLANNED_FILE_COLUMNS = (
    "entry_id",
    "source_id",
    "task_no",
    "slot",
    "file_path",
    "file_type",
)


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drive_entries")


def plan_flat_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the documents of each flat drive into tasks of ten files, in listing order."""
    drives = FlatDrives(_entries(spark, data_dir))
    return drives.describe(drives.tasks()).select(*_PLANNED_FILE_COLUMNS)


FLAT_TASKS_SQL = f"""
    SELECT entry_id, source_id, place // 10 + 1 AS task_no, (place % 10 + 1)::INTEGER AS slot,
           path_display AS file_path, upper(extension) AS file_type
    FROM (SELECT *, string_split(entry_name, '.')[-1] AS extension,
                 row_number() OVER (PARTITION BY source_id ORDER BY list_pos, entry_id) - 1 AS place
          FROM drive_entries WHERE drive_type = 'flat' AND NOT is_folder AND extension IN {DOCUMENT_EXTENSIONS})"""


def plan_tree_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the documents of each folder-tree drive into tasks of ten files, in traversal order."""
    drives = TreeDrives(_entries(spark, data_dir))
    return drives.describe(drives.tasks()).select(*_PLANNED_FILE_COLUMNS)


TREE_TASKS_SQL = f"""
    WITH RECURSIVE tree AS (SELECT * EXCLUDE (content) FROM drive_entries WHERE drive_type = 'tree'),
    walk AS (
        SELECT source_id, entry_id, [struct_pack(list_pos, entry_id)] AS way, concat('/', entry_name) AS file_path
        FROM tree WHERE is_folder AND parent_id IS NULL
        UNION ALL
        SELECT t.source_id, t.entry_id, list_append(way, struct_pack(t.list_pos, t.entry_id)),
               concat(file_path, '/', t.entry_name)
        FROM tree t JOIN walk ON t.source_id = walk.source_id AND t.parent_id = walk.entry_id WHERE t.is_folder)
    SELECT entry_id, source_id, place // 10 + 1 AS task_no, (place % 10 + 1)::INTEGER AS slot, file_path, file_type
    FROM (SELECT t.entry_id, t.source_id, file_path, string_split(entry_name, '.')[-1] AS file_type,
                 row_number() OVER (PARTITION BY t.source_id ORDER BY way, t.list_pos, t.entry_id) - 1 AS place
          FROM tree t JOIN walk ON t.source_id = walk.source_id AND t.parent_id = walk.entry_id
          WHERE NOT is_folder AND file_type IN {DOCUMENT_EXTENSIONS} AND NOT contains(entry_name, 'managed_users'))"""


def plan_paged_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the documents of each paged drive into tasks of ten files, within each listing page."""
    tasks = PagedDrives(_entries(spark, data_dir)).tasks()
    return tasks.select("entry_id", "source_id", "page_no", "task_no", "slot")


PAGED_TASKS_SQL = f"""
    SELECT entry_id, source_id, page_no, place // 10 + 1 AS task_no, (place % 10 + 1)::INTEGER AS slot
    FROM (SELECT *, row_number() OVER (PARTITION BY source_id, page_no ORDER BY list_pos, entry_id) - 1 AS place
          FROM (SELECT * EXCLUDE (content),
                       (row_number() OVER (PARTITION BY source_id ORDER BY list_pos, entry_id) + 999) // 1000 AS page_no
                FROM drive_entries
                WHERE drive_type = 'paged' AND NOT is_folder AND is_owned
                  AND NOT regexp_matches(coalesce(mime_type, ''), '(image|audio|video|photo)/'))
          WHERE download_link IS NOT NULL AND mime_type IN {tuple(DOCUMENT_MEDIA_TYPES.values())})"""


def dispatch_drive_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a job per drive, enqueue its tasks with encrypted contexts, and return each job's totals and state."""
    keyring = Keyring(read_table(spark, data_dir, "key_catalog"))
    dispatch = dispatch_drives(
        _entries(spark, data_dir), keyring, generate_temp_path(spark, "dispatch")
    )
    return dispatch.jobs.rows.drop("job_id")


DRIVE_JOB_TOTALS_SQL = f"""
    WITH planned AS (
        SELECT source_id, 'tree' AS drive_type, [1, task_no] AS task FROM ({TREE_TASKS_SQL})
        UNION ALL SELECT source_id, 'flat', [1, task_no] FROM ({FLAT_TASKS_SQL})
        UNION ALL SELECT source_id, 'paged', [page_no, task_no] FROM ({PAGED_TASKS_SQL}))
    SELECT source_id, drive_type, count(DISTINCT task) AS tasks_count, count(task) AS object_count,
           CASE WHEN count(task) = 0 THEN 'succeeded' ELSE 'waiting' END AS state
    FROM (SELECT DISTINCT source_id, drive_type FROM drive_entries) LEFT JOIN planned USING (source_id, drive_type)
    GROUP BY ALL"""


def _extract_all_drives(
    spark: SparkSession, data_dir: str, drive_type: str
) -> DataFrame:
    extraction = extract_drives(
        _entries(spark, data_dir), drive_type, generate_temp_path(spark, "drives")
    )
    return extraction.chunks.select(
        "entry_id", "chunk_number", "source_id", *FILE_COLUMNS, "file_content"
    )


def extract_tree_drive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse all folder-tree drives and extract text chunks from their documents."""
    return _extract_all_drives(spark, data_dir, TreeDrives.drive_type)


def extract_flat_drive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract text chunks from the documents on all flat drives."""
    return _extract_all_drives(spark, data_dir, FlatDrives.drive_type)


def extract_paged_drive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve paths and extract text chunks for the owned documents on all paged drives."""
    return _extract_all_drives(spark, data_dir, PagedDrives.drive_type)


def sample_drive_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first five chunks of each flat-drive task."""
    entries = _entries(spark, data_dir)
    output_dir = generate_temp_path(spark, "drives")
    extraction = extract_drives(
        entries, FlatDrives.drive_type, output_dir, scope=SAMPLE, sample_size=5
    )
    return extraction.chunks.select(
        "entry_id", "chunk_number", "source_id", "task_no", "file_content"
    )


def run_drive_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stored drive extraction requests, each with its own job ID, scope and attributes."""
    requests = read_table(spark, data_dir, "extraction_jobs")
    output_dir = generate_temp_path(spark, "drive-requests")
    return (
        serve_drive_requests(requests, _entries(spark, data_dir), output_dir)
        .delivered.output("messages")
        .drop("status")
    )


def extract_file_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract plain text from each file, with a status giving the reason when there is none."""
    files = _entries(spark, data_dir).filter("NOT is_folder")
    return with_file_text(files).select("entry_id", "status", "file_text")


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each non-blank document on line boundaries into chunks of just over 5 KiB."""
    chunks_df = explode_chunks(
        read_table(spark, data_dir, "documents"), chunks(col("text")), "doc_id"
    )
    return chunks_df.selectExpr(
        "*", "bigint(octet_length(file_content)) AS chunk_bytes"
    )


_BLANK_PATTERN = r"[\x09-\x0D\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*"
DOCUMENT_CHUNKS_SQL = rf"""
    WITH RECURSIVE lines AS (
        SELECT *, sum(strlen(line) + 1) OVER (PARTITION BY doc_id ORDER BY line_no)::BIGINT AS through
        FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
              FROM (SELECT doc_id, regexp_split_to_array(regexp_replace(text, '(\r?\n)+$', ''), '\r?\n') AS parts
                    FROM documents WHERE NOT regexp_full_match(text, '{_BLANK_PATTERN}')))),
    starts AS (
        SELECT DISTINCT doc_id, 1 AS chunk_number, 0::BIGINT AS start FROM lines
        UNION ALL
        SELECT doc_id, chunk_number + 1, min(through) FROM starts JOIN lines USING (doc_id)
        WHERE through > start + {CHUNK_BYTES} GROUP BY doc_id, chunk_number)
    SELECT *, strlen(file_content) AS chunk_bytes
    FROM (SELECT lines.doc_id, chunk_number, string_agg(line || ' ', '' ORDER BY line_no) AS file_content
          FROM lines ASOF JOIN starts ON lines.doc_id = starts.doc_id AND through > start GROUP BY ALL)"""


def extract_html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the body text of each HTML page; ``solid_text`` is the same text with ASCII whitespace removed."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", body_text(col("html")).alias("body_text"))
    return texts.withColumn(
        "solid_text", regexp_replace(replace("body_text", lit(" ")), r"[\t-\r]", "")
    )


def drive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many files an extraction covers on each drive, and why the remaining files yield no text."""
    return discovery.summarize_coverage(_entries(spark, data_dir))


def scan_file_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SSNs and phone numbers per drive file, omitting files with no matches."""
    return discovery.count_identifiers(_entries(spark, data_dir))


def locate_employee_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the drive files that contain each employee's SSN."""
    return discovery.match_employees_to_files(
        read_table(spark, data_dir, "employees"), _entries(spark, data_dir)
    )
