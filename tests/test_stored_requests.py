"""Test stored requests for drives and record collections against brute-force reference models."""

from collections import defaultdict
from functools import cache
from zlib import crc32

import pytest
from gleanery.jobs.drive_requests import serve_drive_requests
from gleanery.queries import documents
from gleanery.sources.tables import read_table
from tests import models
from tests.support import assert_same_rows, create_dataframe, run_query_on_datasets

ATTRIBUTE_TO_FIELD = {
    "Path": "filePath",
    "Type": "fileType",
    "Size": "fileSize",
    "ChunkNumber": "chunkNumber",
    "Content": "fileContent",
}
COLLECTION_TO_TABLE = {
    "Employees": "employees",
    "Addresses": "addresses",
    "EmployeeToAddress": "employee_addresses",
    "PayChecks": "pay_checks",
}


def make_attribute(name, *func_names, children=None):
    return {
        "attr_name": name,
        "children": children,
        "transformations": [{"func_name": func_name} for func_name in func_names],
    }


def make_jobs(*requests):
    columns = ("source_id", "collection_name", "job_scope", "sample_size", "attrs")
    return [
        {"job_id": f"job{index}", **dict(zip(columns, request))}
        for index, request in enumerate(requests)
    ]


def expected_drive_messages(tables, requests):
    chunks_by_source = defaultdict(list)
    for drive_type in models.TASK_SQL:
        for (
            entry_id,
            chunk_number,
            source_id,
            _,
            *file_metadata,
            chunk,
        ) in models.expected_drive_chunks(tables, drive_type):
            chunks_by_source[source_id].append(
                (
                    entry_id,
                    chunk_number,
                    dict(
                        zip(ATTRIBUTE_TO_FIELD, (*file_metadata, chunk_number, chunk))
                    ),
                )
            )

    @cache
    def get_sampled_keys(sample_size):
        return {
            row[:2]
            for drive_type in models.TASK_SQL
            for row in models.expected_sampled_chunks(tables, drive_type, sample_size)
        }

    for job in requests:
        if (
            job["collection_name"] == "Files"
            and job["attrs"]
            and job["job_scope"] in ("all", "sample")
        ):
            attr_names = [
                attr["attr_name"]
                for attr in job["attrs"]
                if attr and attr["attr_name"] in ATTRIBUTE_TO_FIELD
            ]
            for entry_id, chunk_number, values in chunks_by_source[job["source_id"]]:
                if job["job_scope"] == "all" or (
                    entry_id,
                    chunk_number,
                ) in get_sampled_keys(max(job["sample_size"] or 0, 0)):
                    message = {
                        ATTRIBUTE_TO_FIELD[name]: values[name]
                        for name in attr_names
                        if values[name] is not None
                    }
                    yield job["job_id"], entry_id, chunk_number, models.compact(message)


def record_messages(tables, job):
    """Return the expected messages for a request on an HR source, or None if the request is rejected."""
    collection_key = (job["source_id"], job["collection_name"])
    attrs = [attr or make_attribute(None) for attr in job["attrs"] or []]
    is_relational = (
        collection_key[0] == "hr" and collection_key[1] in COLLECTION_TO_TABLE
    )
    if is_relational:
        records = sorted(
            tables[COLLECTION_TO_TABLE[collection_key[1]]],
            key=lambda row: [[] if v is None else [v] for v in row.values()],
        )
    elif collection_key == ("hr-nested", "Employees"):
        records = sorted(tables["employee_profiles"], key=lambda row: row["id"])
    elif collection_key in (("hr", "PhoneNumbers"), ("hr-nested", "Contacts")):
        queue = [
            (row["seq"], row["body"])
            for row in tables["record_messages"]
            if row["collection_name"] == collection_key[1]
        ]
        records = [
            body
            for _, text in sorted(queue)
            if isinstance(body := models.parse_json(text), dict)
        ]
    else:
        return None
    if not attrs or job["job_scope"] not in ("all", "sample"):
        return None
    if job["job_scope"] == "sample" and (job["sample_size"] or 0) > 0:
        records = records[: job["sample_size"]]
    first_attr_by_name = {
        attr["attr_name"]: next(a for a in attrs if a["attr_name"] == attr["attr_name"])
        for attr in attrs
    }
    if is_relational:
        if not all(
            models.is_supported_attribute(attr, COLLECTION_TO_TABLE[collection_key[1]])
            for attr in attrs
        ):
            return None
        records = [
            {
                name: models.apply_transformations(tables, row, attr)
                for name, attr in first_attr_by_name.items()
            }
            for row in records
        ]
    projection = {
        name: dict.fromkeys(attr["children"] or [], {})
        for name, attr in first_attr_by_name.items()
    }
    return [
        models.compact(models.prune_fields(record, projection)) for record in records
    ]


def expected_job_summaries(tables, requests):
    summary_cache = {}
    for job in (job for job in requests if job["source_id"] in ("hr", "hr-nested")):
        cache_key = str(
            [
                job[name]
                for name in (
                    "source_id",
                    "collection_name",
                    "job_scope",
                    "sample_size",
                    "attrs",
                )
            ]
        )
        if cache_key not in summary_cache:
            messages = record_messages(tables, job)
            encoded = [message.encode() for message in messages or []]
            state = "rejected" if messages is None else "succeeded"
            summary_cache[cache_key] = (
                state,
                len(encoded),
                sum(map(len, encoded)),
                sum(map(crc32, encoded)),
            )
        yield job["job_id"], *summary_cache[cache_key]


def test_stored_drive_requests_match_reference_model(spark, all_tables):
    for tables, actual in run_query_on_datasets(
        spark, documents.run_drive_requests, all_tables
    ):
        assert_same_rows(
            actual, expected_drive_messages(tables, tables["extraction_jobs"])
        )


def test_drive_requests_use_own_scope_and_attributes_and_are_idempotent(
    spark, awkward, folder
):
    edge_case_attrs = [
        make_attribute("Content", "Trim", children=["x"]),
        None,
        make_attribute("Name"),
        make_attribute("size"),
        make_attribute("Path"),
        make_attribute("Content"),
    ]
    requests = make_jobs(
        ("flat", "Files", "all", -1, edge_case_attrs),
        (
            "flat",
            "Files",
            "sample",
            2,
            [make_attribute("ChunkNumber"), make_attribute("Size")],
        ),
        (
            "tree",
            "Files",
            "sample",
            3,
            [make_attribute("Path"), make_attribute("Type")],
        ),
        ("paged", "Files", "all", None, [make_attribute("Owner")]),
        ("flat", "Files", "sample", -(2**31), edge_case_attrs),
        ("pictures", "Files", "all", None, edge_case_attrs),
        ("flat", "Files", "sample", None, edge_case_attrs),
        ("flat", "Files", "all", None, []),
        ("flat", None, "all", None, edge_case_attrs),
        ("hr", "Files", "all", None, edge_case_attrs),
    )
    inputs = create_dataframe(spark, requests, "extraction_jobs"), read_table(
        spark, awkward.folder, "drive_entries"
    )
    serve_drive_requests(*inputs, folder)
    result = serve_drive_requests(*inputs, folder)
    expected = list(expected_drive_messages(awkward, requests))
    assert_same_rows(result.delivered.output("messages").drop("status"), expected)
    succeeded = [
        (f"job{k}", "succeeded", sum(row[0] == f"job{k}" for row in expected), None)
        for k in range(6)
    ]
    error_codes = enumerate(
        ["invalidDataExtractionSpec", "invalidDataExtractionSpec", "unknownCollection"],
        6,
    )
    skipped = [
        (f"job{k}", "skipped", None, error_code) for k, error_code in error_codes
    ]
    assert_same_rows(
        result.jobs.rows.select("job_id", "state", "chunks", "problem"),
        succeeded + skipped,
    )
    assert {
        row.status for row in result.failures.filter("job_id = 'job0'").collect()
    } == {"missing", "unreadable"}
