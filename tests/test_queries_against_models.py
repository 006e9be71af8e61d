"""Test queries that SQL can't express using brute-force reference models, exact round trips and held-out accuracy."""

import base64
import hashlib
import json
from collections import Counter, defaultdict

import pytest
from gleanery.queries import documents, metadata, protection, quality, tasks
from tests import models
from tests.support import assert_same_rows, run_query_on_datasets


@pytest.fixture
def run(spark, all_tables):
    return lambda query: run_query_on_datasets(spark, query, all_tables)


def digest(text):
    return None if text is None else hashlib.sha256(text.encode()).hexdigest()


def drop_columns(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def assert_encrypted_with_latest_key(jce, tables, ciphertext_plaintext_pairs):
    ciphertexts = [
        ciphertext
        for ciphertext, _ in ciphertext_plaintext_pairs
        if ciphertext is not None
    ]
    assert len(set(ciphertexts)) == len(ciphertexts)
    assert all(
        (ciphertext is None) == (plaintext is None)
        for ciphertext, plaintext in ciphertext_plaintext_pairs
    )
    for ciphertext, plaintext in ciphertext_plaintext_pairs[:100]:
        assert ciphertext is None or models.opened(jce, tables, ciphertext) == (
            "ok",
            max(models.keys(tables)),
            plaintext,
        )


def test_extract_file_text(run):
    for tables, actual in run(documents.extract_file_text):
        assert_same_rows(
            actual,
            [
                (e["entry_id"], *models.file_text(e["content"]))
                for e in models.get_file_entries(tables)
            ],
        )


@pytest.mark.parametrize("drive_type", ["tree", "flat", "paged"])
def test_drive_extraction(run, drive_type):
    for tables, actual in run(getattr(documents, f"extract_{drive_type}_drive")):
        assert_same_rows(actual, models.expected_drive_chunks(tables, drive_type))


def test_sample_drive_chunks(run):
    for tables, actual in run(documents.sample_drive_chunks):
        assert_same_rows(actual, models.expected_sampled_chunks(tables, "flat", 5))


def test_drive_coverage(run):
    for tables, actual in run(documents.drive_coverage):
        assert_same_rows(actual, models.expected_coverage(tables))


def test_scan_file_identifiers(run):
    for tables, actual in run(documents.scan_file_identifiers):
        expected = []
        for entry in models.get_file_entries(tables):
            ssns, phones = models.extract_identifiers(entry)
            valid_count = sum(map(models.is_valid_ssn, ssns))
            if ssns or phones:
                expected.append(
                    (
                        entry["entry_id"],
                        entry["source_id"],
                        valid_count,
                        len(ssns) - valid_count,
                        len(phones),
                    )
                )
        assert_same_rows(actual, expected)


def test_locate_employee_files(run):
    for tables, actual in run(documents.locate_employee_files):
        expected = [
            (employee["id"], entry["entry_id"], entry["source_id"], count)
            for entry in models.get_file_entries(tables)
            for ssn, count in Counter(
                filter(models.is_valid_ssn, models.extract_identifiers(entry)[0])
            ).items()
            for employee in tables["employees"]
            if (employee["ssn"] or "").strip(models.CONTROL_AND_SPACE_CHARS) == ssn
        ]
        assert_same_rows(actual, expected)


def test_extract_html_text(run):
    for tables, actual in run(documents.extract_html_text):
        assert_same_rows(
            drop_columns(actual, "body_text"),
            [(p["page_id"], models.solid_text(p["html"])) for p in tables["pages"]],
        )


def test_describe_message_shapes(run):
    for tables, actual in run(metadata.describe_message_shapes):
        assert_same_rows(actual, models.expected_message_shapes(tables))


def test_describe_collections(run):
    for tables, actual in run(metadata.describe_collections):
        values_by_path = defaultdict(list)
        for table_name in {row["table_name"] for row in actual}:
            for row in tables[table_name]:
                for path, value in (
                    pair
                    for column in row.items()
                    for pair in models.walk_json_paths(*column)
                ):
                    values_by_path[table_name, path].append(value)
        assert len(actual) == 47 and set(values_by_path) <= {
            (row["table_name"], row["attr_path"]) for row in actual
        }
        for row in actual:
            values = values_by_path[row["table_name"], row["attr_path"]]
            assert (row["slots"], row["null_count"]) == (
                len(values),
                values.count(None),
            )
            expected_type = {
                "list": list,
                "object": dict,
                "integer": int,
                "string": str,
            }[row["data_type"] or row["kind"]]
            assert all(
                value is None or isinstance(value, expected_type) for value in values
            )


def test_approx_distinct_profile(run):
    for tables, actual in run(metadata.approx_distinct_profile):
        assert len(actual) == 23
        for row in actual:
            values = [
                record[row["attr_name"]]
                for record in tables[row["table_name"]]
                if record[row["attr_name"]] is not None
            ]
            assert row["filled"] == len(values)
            assert row["distinct_estimate"] == pytest.approx(len(set(values)), rel=0.03)


def test_metadata_documents(run):
    for tables, actual in run(metadata.metadata_documents):
        declared_collections = {
            (row["source_id"], row["collection_name"]): row
            for row in tables.sql(metadata.COLLECTION_METADATA_SQL)
        }
        assert len(actual) == len(declared_collections)
        for row in actual:
            collection = declared_collections[row["source_id"], row["collection_name"]]
            document = json.loads(row["document"])
            entry_type = document["type"]["entryType"]
            assert (document["name"], document["type"]["kind"]) == (
                row["collection_name"],
                "list",
            )
            attributes = [
                (a["name"], *map(a["type"].get, ("dataType", "size", "nullable")))
                for a in entry_type["attributes"]
            ]
            assert attributes == [
                tuple(attribute.values()) for attribute in collection["attrs"]
            ]
            keys = (
                [("primary-key", collection["primary_key"], None)]
                if collection["primary_key"]
                else []
            )
            keys += [
                ("foreign-key", [key["attr_name"]], key["target_collection"])
                for key in collection["foreign_keys"]
            ]
            assert [
                (key["kind"], key["attributes"], key.get("target"))
                for key in entry_type["constraints"]
            ] == keys


def test_learn_attribute_kind_on_held_out_source(run, sample):
    for tables, actual in run(metadata.learn_attribute_kind):
        assert all(row["predicted"] for row in actual)
        profiles = tables["employee_profiles"]
        records = profiles + [
            address
            for profile in profiles
            for address in profile["addresses"] or []
            if address
        ]
        kinds = ("ssn", "email", "dob", "last_name", "street", "postal_code")
        labeled_values = {
            (kind, record[kind])
            for record in records
            for kind in kinds
            if record.get(kind) is not None
        }
        assert_same_rows(
            [(row["attr_name"], row["attr_value"]) for row in actual], labeled_values
        )
        assert len({(row["attr_value"], row["predicted"]) for row in actual}) == len(
            {row["attr_value"] for row in actual}
        )
        if tables is sample:
            for kind in kinds:
                is_correct = [
                    row["predicted"] == kind
                    for row in actual
                    if row["attr_name"] == kind
                ]
                assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_estimate_quality_from_sample(run):
    for tables, actual in run(quality.estimate_quality_from_sample):
        employees = tables["employees"]
        pass_counts = {
            "ssn_valid": sum(models.is_valid_ssn(row["ssn"]) for row in employees),
            "nationality_known": sum(
                models.country_code(tables, row["nationality"] or "") is not None
                for row in employees
            ),
            "commission_present": sum(
                row["commission_pct"] is not None for row in employees
            ),
        }
        assert {row["measure"]: row["sampled"] for row in actual} == dict.fromkeys(
            pass_counts, min(500, len(employees))
        )
        for row in actual:
            pass_rate = (
                pass_counts[row["measure"]] / len(employees) if employees else None
            )
            assert row["estimated_share"] == pytest.approx(
                pass_rate, abs=0.1 if len(employees) > 500 else 1e-12
            )


def test_approx_task_duration_percentiles(run):
    for tables, actual in run(tasks.approx_task_durations):
        durations_by_source = defaultdict(list)
        for task in tables.sql(f"{tasks.TASK_DURATIONS_SQL} ORDER BY seconds"):
            durations_by_source[task["source_id"]].append(task["seconds"])
        assert {row["source_id"]: row["tasks"] for row in actual} == {
            k: len(v) for k, v in durations_by_source.items()
        }
        for row in actual:
            durations = durations_by_source[row["source_id"]]
            for percentile in (50, 90, 99):
                within_tolerance = [
                    s
                    for rank, s in enumerate(durations, 1)
                    if abs(rank - percentile / 100 * len(durations))
                    <= 0.01 * len(durations) + 1
                ]
                assert row[f"p{percentile}_seconds"] in within_tolerance


def test_decrypt_task_contexts(run, jce):
    for tables, actual in run(tasks.open_task_contexts):
        expected = []
        for message in models.pending(tables):
            scope, size, files = models.resolve_task_context(jce, tables, message) or (
                None,
                None,
                [],
            )
            for position, file in enumerate(files, 1):
                file_metadata = [
                    file.get(name)
                    for name in ("fileId", "fileName", "filePath", "fileType")
                ]
                file_size = int(file["fileSize"]) if file.get("fileSize") else None
                expected.append(
                    (
                        message["seq"],
                        position,
                        message["task_id"],
                        scope,
                        size,
                        *file_metadata,
                        file_size,
                    )
                )
        assert_same_rows(actual, expected)


def test_stream_route_failures(run, jce):
    for tables, actual in run(tasks.stream_route_failures):
        assert_same_rows(actual, models.routes(jce, tables))


def test_stream_task_worker(run, jce):
    for tables, actual in run(tasks.stream_task_worker):
        assert_same_rows(actual, models.expected_worker_chunks(jce, tables))


def test_drive_service_end_to_end(run):
    for tables, actual in run(tasks.run_drive_service):
        entries_by_id = models.index_entries_by_id(tables)
        tasks_by_drive = {
            (entry["source_id"], entry["drive_type"]): defaultdict(list)
            for entry in entries_by_id.values()
        }
        for drive_type, query in models.TASK_SQL.items():
            for row in tables.sql(query):
                tasks_by_drive[row["source_id"], drive_type][
                    row.get("page_no"), row["task_no"]
                ].append(entries_by_id[row["entry_id"]])
        expected = []
        for drive, planned in tasks_by_drive.items():
            succeeded = [
                task
                for task in planned.values()
                if all(entry["content"] is not None for entry in task)
            ]
            state = "succeeded" if len(succeeded) == len(planned) else "failed"
            chunk_count = sum(
                len(models.get_file_chunks(entry))
                for task in succeeded
                for entry in task
            )
            planned_counts = len(planned), sum(map(len, planned.values()))
            expected.append(
                (
                    *drive,
                    *planned_counts,
                    state,
                    len(succeeded),
                    len(planned) - len(succeeded),
                    0,
                    chunk_count,
                )
            )
        assert_same_rows(actual, expected)


def test_decrypt_values(run, jce):
    for tables, actual in run(protection.decrypt_values):
        decrypted = {
            row["seq"]: models.opened(jce, tables, row["sealed_context"])
            for row in models.pending(tables)
        }
        assert_same_rows(
            actual,
            [
                (seq, status, version, digest(plaintext))
                for seq, (status, version, plaintext) in decrypted.items()
            ],
        )


def test_rotate_keys(run, jce):
    for tables, actual in run(protection.rotate_keys):
        old_ciphertexts = {
            row["seq"]: row["sealed_context"] for row in models.pending(tables)
        }
        latest_version = max(models.keys(tables))
        assert sorted(row["seq"] for row in actual) == sorted(old_ciphertexts)
        for row in actual:
            status, version, plaintext = models.opened(
                jce, tables, old_ciphertexts[row["seq"]]
            )
            if status == "ok":
                expected = (
                    "rotated" if version < latest_version else "current",
                    version,
                    latest_version,
                    digest(plaintext),
                )
                assert models.opened(jce, tables, row["sealed_context"]) == (
                    "ok",
                    latest_version,
                    plaintext,
                )
            else:
                expected = (
                    "missing" if status == "missing" else "unreadable",
                    None,
                    None,
                    None,
                )
            assert (
                row["outcome"],
                row["old_version"],
                row["new_version"],
                row["plain_sha256"],
            ) == expected
            assert (row["sealed_context"] != old_ciphertexts[row["seq"]]) == (
                row["outcome"] == "rotated"
            )


def test_add_key_version(run, jce):
    for tables, actual in run(protection.add_key_version):
        key_usage = Counter(
            models.opened(jce, tables, row["sealed_context"])[:2]
            for row in models.pending(tables)
        )
        expected = [
            (version, False, key_usage["ok", version], not key_usage["ok", version])
            for version in models.keys(tables)
        ]
        assert_same_rows(
            actual, [*expected, (max(models.keys(tables)) + 1, True, 0, False)]
        )


def test_encrypt_columns(run, jce):
    for tables, actual in run(protection.encrypt_columns):
        expected = [
            (row["id"], max(models.keys(tables)), row["ssn"], row["email"])
            for row in tables["employees"]
        ]
        assert_same_rows(
            drop_columns(actual, "ssn_sealed", "email_sealed", "email_sealed_length"),
            expected,
        )
        assert all(
            row["email_sealed_length"]
            == (row["email_sealed"] and len(row["email_sealed"]))
            for row in actual
        )
        pairs = [
            (row[f"{name}_sealed"], row[f"{name}_opened"])
            for row in actual
            for name in ("ssn", "email")
        ]
        assert_encrypted_with_latest_key(jce, tables, pairs)


def test_encrypt_records(run, jce):
    columns = ("ssn", "dob", "salary", "phone_numbers", "addresses")
    for tables, actual in run(protection.seal_records):
        latest_version = max(models.keys(tables))
        assert_same_rows(
            drop_columns(actual, "sealed"),
            [
                (p["id"], latest_version, *map(p.get, columns))
                for p in tables["employee_profiles"]
            ],
        )
        for row in actual[:50]:
            assert (
                json.loads(models.opened(jce, tables, row["sealed"])[2]).get(
                    "phone_numbers"
                )
                == row["phone_numbers"]
            )


def test_extract_protected_encrypts_sensitive_fields(run, jce):
    projection = {
        "id": {},
        "ssn": {},
        "phone_numbers": {},
        "addresses": {"street": {}, "city": {}},
    }
    sensitive_paths = (".ssn", ".phone_numbers[]", ".addresses[].street")

    def trim_sensitive_values(path, value):
        if isinstance(value, dict):
            return {
                name: trim_sensitive_values(f"{path}.{name}", child)
                for name, child in value.items()
            }
        if isinstance(value, list):
            return [trim_sensitive_values(f"{path}[]", element) for element in value]
        return (
            value.strip(models.CONTROL_AND_SPACE_CHARS)
            if path in sensitive_paths
            else value
        )

    def get_sensitive_values(message):
        return [
            value
            for path, value in models.walk_json_paths("", json.loads(message))
            if path in sensitive_paths
        ]

    for tables, actual in run(protection.extract_protected):
        plaintexts = {
            p["id"]: models.compact(
                trim_sensitive_values("", models.prune_fields(p, projection))
            )
            for p in tables["employee_profiles"]
        }
        assert_same_rows(
            drop_columns(actual, "message"),
            [
                (key, len(get_sensitive_values(text)), text)
                for key, text in plaintexts.items()
            ],
        )
        pairs = [
            pair
            for row in actual
            for pair in zip(
                get_sensitive_values(row["message"]),
                get_sensitive_values(plaintexts[row["id"]]),
                strict=True,
            )
        ]
        assert_encrypted_with_latest_key(jce, tables, pairs)


def test_protect_document_chunks(run, jce):
    for tables, actual in run(protection.protect_document_chunks):
        expected = [
            (document["doc_id"], chunk_number, digest(chunk))
            for document in tables["documents"]
            for chunk_number, chunk in enumerate(models.chunks(document["text"]), 1)
        ]
        assert_same_rows(drop_columns(actual, "sealed", "sealed_length"), expected)
        assert len({row["sealed"] for row in actual}) == len(actual)
        latest_version, key = max(models.keys(tables).items())
        for row in actual[:50]:
            payload = base64.b64decode(
                row["sealed"].removeprefix(f"{latest_version}#"), validate=True
            )
            assert (
                digest(jce.decrypt(payload, key, iv_size=12).decode())
                == row["plain_sha256"]
            )
            assert row["sealed_length"] == len(row["sealed"])
