"""Drive requests are planned from one materialized listing, which must represent even malformed entries correctly."""

from pyspark.sql.functions import udf

from gleanery.jobs.drive_requests import serve_drive_requests
from gleanery.operators.drives import FILES_PER_PAGE
from gleanery.sources.tables import read_table
from tests import models
from tests.support import assert_same_rows, create_dataframe


def make_drive_entry(entry_id, source_id, drive_type, **overrides):
    listing_fields = {
        "entry_id": entry_id,
        "source_id": source_id,
        "drive_type": drive_type,
        "list_pos": 1,
        "is_folder": False,
    }
    file_fields = {
        "entry_name": "a.txt",
        "mime_type": "text/plain",
        "is_owned": True,
        "download_link": "link",
    }
    return {**listing_fields, **file_fields, "content": b"text", **overrides}


def request(job_id, source_id, scope="all"):
    spec = {
        "collection_name": "Files",
        "job_scope": scope,
        "attrs": [{"attr_name": "Path"}],
    }
    return {"job_id": job_id, "source_id": source_id, **spec}


def test_entries_are_scanned_three_times(spark, awkward, folder):
    rows_read = spark.sparkContext.accumulator(0)

    def count_row():
        rows_read.add(1)
        return True

    requests_df, entries_df = (
        read_table(spark, awkward.folder, name)
        for name in ("extraction_jobs", "drive_entries")
    )
    serve_drive_requests(
        requests_df,
        entries_df.filter(udf(count_row, "boolean").asNondeterministic()()),
        folder,
    )
    assert rows_read.value / len(awkward["drive_entries"]) == 3


def test_handles_null_keys_duplicate_ids_and_unknown_drive_types(
    spark, folder, many_partitions
):
    # Synthetic entries with intentional data quality issues.
    drive_types = {"unknown": "a/b=c", "blank": "", "untyped": None, "foreign": "flat"}
    entries = [
        *(
            make_drive_entry(name, "mixed", drive_type, is_folder=True, entry_name=name)
            for name, drive_type in drive_types.items()
        ),
        *(
            make_drive_entry(f"in-{name}", "mixed", "paged", parent_id=name)
            for name in drive_types
        ),
        make_drive_entry("neither", "mixed", "paged", is_folder=None),
        make_drive_entry("first", "pages", "paged", list_pos=0),
        *(
            make_drive_entry(f"table{i}", "pages", "paged", mime_type="text/csv")
            for i in range(FILES_PER_PAGE)
        ),
        make_drive_entry("last", "pages", "paged", list_pos=2, content=None),
        *[make_drive_entry("twice", "repeats", "flat", path_display="/a.txt")] * 2,
        make_drive_entry(None, "repeats", "flat"),
        make_drive_entry("nowhere", None, "flat"),
        make_drive_entry("unlisted", "idle", "Flat"),
    ]
    requests = [
        request(f"on-{source}", source)
        for source in ("mixed", "pages", "repeats", "idle", "gone", None)
    ]
    requests += [request("faulty", "mixed", scope=None), request("on-pages", "pages")]
    result = serve_drive_requests(
        create_dataframe(spark, requests, "extraction_jobs"),
        create_dataframe(spark, entries, "drive_entries"),
        folder,
    )

    expected = [("on-mixed", f"in-{name}", f"My Drive/{name}") for name in drive_types]
    expected += [("on-pages", "first", "My Drive")] * 2
    # Join fan-out: each of the two rows with this ID joins to both chunk counts and then to both texts.
    expected += [("on-repeats", "twice", "/a.txt")] * 8
    assert_same_rows(
        result.delivered.output("messages").drop("status"),
        [
            (job_id, entry_id, 1, models.compact({"filePath": path}))
            for job_id, entry_id, path in expected
        ],
    )
    assert_same_rows(
        result.failures.select("job_id", "entry_id", "status"),
        [("on-pages", "last", "missing")] * 2,
    )
    assert_same_rows(
        result.jobs.rows.drop("source_id"),
        [
            ("on-mixed", "succeeded", 4, 1, 4, None),
            *[("on-pages", "succeeded", 2, 2, 2, None)] * 2,
            ("on-repeats", "succeeded", 4, 0, 8, None),
            ("on-idle", "succeeded", 0, 0, 0, None),
            ("faulty", "skipped", None, None, None, "invalidDataExtractionSpec"),
        ],
    )
