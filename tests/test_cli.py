import json

import pytest

from gleanery.cli import main
from gleanery.queries.tasks import UNFINISHED_TASKS_SQL
from tests.support import write_parquet


@pytest.fixture
def gleanery(spark, awkward, tmp_path, capsys):
    def run_cli(command, *args, data=awkward.folder):
        output_args = (
            []
            if command in ("transformations", "jobs", "add-key")
            else ["--output", f"{tmp_path}/{command}"]
        )
        exit_code = main([command, "--data", str(data), *output_args, *map(str, args)])
        captured = capsys.readouterr()
        return json.loads(captured.err if exit_code else captured.out)

    return run_cli


def test_extract(gleanery, tmp_path):
    request = {
        "dataSource": "hr",
        "collection": "Addresses",
        "attributes": [{"name": "id"}],
        "scope": "sample",
        "sampleSize": 3,
    }
    path = tmp_path / "request.json"
    path.write_text(json.dumps(request))
    assert (
        gleanery("extract", path).items()
        >= {"state": "succeeded", "objects_extracted": 3}.items()
    )
    path.write_text(json.dumps({**request, "collection": "Pets"}))
    assert gleanery("extract", path) == {
        "code": "unknownCollection",
        "message": "Unknown collection 'Pets'",
    }
    assert gleanery("jobs", data=tmp_path / "extract") == {"succeeded": 1}


def test_dispatched_tasks_are_processed_and_monitored(gleanery, tmp_path):
    dispatched = gleanery("dispatch")
    route_counts = gleanery(
        "work", "--queue", tmp_path / "dispatch/pending", "--retries", 1
    )
    assert route_counts == {"done": dispatched["tasks"] - 3, "retry": 3, "failed": 3}
    state_counts = gleanery(
        "monitor",
        "--queue",
        tmp_path / "work/reports/batch=*",
        "--jobs",
        tmp_path / "dispatch/jobs",
    )
    assert sum(state_counts.values()) == dispatched["jobs"] and set(state_counts) == {
        "succeeded",
        "failed",
    }


def test_rotate_reports_newly_encrypted_values_as_current(gleanery, awkward, tmp_path):
    ssns = [row["ssn"] for row in awkward["employees"]]
    assert gleanery("protect", f"{awkward.folder}/employees.parquet", "ssn") == {
        "rows": len(ssns)
    }
    expected = {"current": len(ssns) - ssns.count(None), "missing": ssns.count(None)}
    assert gleanery("rotate", tmp_path / "protect", "ssn_sealed") == expected


def test_stream_is_encrypted_with_newly_added_key(gleanery, awkward, tmp_path):
    write_parquet(
        tmp_path / "master.parquet",
        [(1, "a master key made up for the test")],
        "key_catalog",
    )
    key_store_args = "--key-store", tmp_path / "keys", tmp_path / "master.parquet"
    assert gleanery("add-key", *key_store_args) == {"key_version": 4}
    assert gleanery("seal-stream", *key_store_args) == {
        "key_version": 4,
        "rows": len(awkward["record_messages"]),
    }


def test_extract_folder(gleanery, tmp_path):
    (tmp_path / "tree").mkdir()
    (tmp_path / "tree" / "a.txt").write_text("text")
    assert gleanery("extract-folder", data=tmp_path / "tree") == {"files": 1}


def test_load_stream_compacts_to_parquet_snapshot(spark, gleanery):
    assert (
        spark.read.parquet(
            gleanery("load-stream", "PayChecks", "--compact")["snapshot"]
        ).count()
        == 2
    )


def test_remaining_commands_print_expected_output(gleanery, awkward):
    assert gleanery("resume") == {"tasks": len(awkward.sql(UNFINISHED_TASKS_SQL))}
    assert gleanery("extract-drives", "flat", "--drive", "pictures") == {
        "jobs": 1,
        "chunks": 0,
    }
    assert len(gleanery("load", "--minimal")["tables"]) == 4
    assert sum(gleanery("monitor").values()) == 7
    assert gleanery("serve-requests", "drives") == {"skipped": 6}
    assert gleanery("query", "verify_counts") == {"rows": 4}
    assert {"Trim", "UpperCase", "CountryCode"} <= set(gleanery("transformations"))
