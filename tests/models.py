"""Brute-force Python reference implementations for results that can't be expressed in SQL."""

import base64
import io
import json
import re
import zipfile
from collections import Counter, defaultdict
from functools import cache
from html.parser import HTMLParser
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from gleanery.queries import documents
from gleanery.sources.tables import SCHEMAS

CONTROL_AND_SPACE_CHARS = "".join(map(chr, range(0x21)))
TASK_SQL = {
    "tree": documents.TREE_TASKS_SQL,
    "flat": documents.FLAT_TASKS_SQL,
    "paged": documents.PAGED_TASKS_SQL,
}


def is_blank(text):
    return all(
        character.isspace() and character not in "\x85\xa0  " for character in text
    )


def chunks(text, limit=5120):
    if text is None or is_blank(text):
        return []
    lines = re.split(r"\r?\n", text)
    while lines[-1] == "":
        lines.pop()
    completed, current = [], ""
    for line in lines:
        current += line + " "
        if len(current.encode()) > limit:
            completed.append(current)
            current = ""
    return completed + [current] if current else completed


def _extract_text(node):
    is_text = node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
    return node.data if is_text else "".join(map(_extract_text, node.childNodes))


def _extract_paragraph_text(node):
    return (
        _extract_text(node) + "\n"
        if node.localName == "p"
        else "".join(map(_extract_paragraph_text, node.childNodes))
    )


@cache
def file_text(content):
    """Return the extraction status and text of a file."""
    if content is None:
        return "missing", None
    try:
        if content.startswith(b"PK\x03\x04"):
            archive = zipfile.ZipFile(io.BytesIO(content))
            member = (
                "word/document.xml"
                if "word/document.xml" in archive.namelist()
                else "content.xml"
            )
            text = _extract_paragraph_text(minidom.parseString(archive.read(member)))
        else:
            text = content.decode("utf-8-sig")
    except (UnicodeDecodeError, zipfile.BadZipFile, KeyError, ExpatError):
        return "unreadable", None
    return "blank" if is_blank(text) else "ok", text


def get_file_entries(tables):
    return [entry for entry in tables["drive_entries"] if not entry["is_folder"]]


def index_entries_by_id(tables):
    return {entry["entry_id"]: entry for entry in tables["drive_entries"]}


def get_file_chunks(entry):
    return list(enumerate(chunks(file_text(entry["content"])[1]), 1))


def _build_paged_path(entry, entries_by_id):
    ancestors = []
    while (
        (folder := entries_by_id.get(entry["parent_id"]))
        and folder["is_folder"]
        and folder not in ancestors
    ):
        if folder["source_id"] != entry["source_id"]:
            break
        ancestors.append(entry := folder)
    return "/".join(
        ["My Drive", *(folder["entry_name"] or "" for folder in reversed(ancestors))]
    )


def expected_drive_chunks(tables, drive_type):
    entries_by_id = index_entries_by_id(tables)
    for task_row in tables.sql(TASK_SQL[drive_type]):
        entry = entries_by_id[task_row["entry_id"]]
        if drive_type == "paged":
            metadata = (
                _build_paged_path(entry, entries_by_id),
                entry["mime_type"],
                entry["size_bytes"] or 0,
            )
        else:
            metadata = task_row["file_path"], task_row["file_type"], entry["size_bytes"]
        for chunk_no, chunk in get_file_chunks(entry):
            yield entry["entry_id"], chunk_no, entry["source_id"], entry[
                "entry_name"
            ], *metadata, chunk


def expected_sampled_chunks(tables, drive_type, sample_size):
    entries_by_id = index_entries_by_id(tables)
    rows_by_task = defaultdict(list)
    for task_row in sorted(
        tables.sql(TASK_SQL[drive_type]), key=lambda task_row: task_row["slot"]
    ):
        rows_by_task[
            task_row["source_id"], task_row.get("page_no"), task_row["task_no"]
        ] += [
            (
                task_row["entry_id"],
                chunk_no,
                task_row["source_id"],
                task_row["task_no"],
                chunk,
            )
            for chunk_no, chunk in get_file_chunks(entries_by_id[task_row["entry_id"]])
        ]
    return [row for rows in rows_by_task.values() for row in rows[:sample_size]]


def expected_coverage(tables):
    planned_ids = {
        task_row["entry_id"]
        for query in TASK_SQL.values()
        for task_row in tables.sql(query)
    }
    groups = defaultdict(list)
    for entry in get_file_entries(tables):
        outcome = (
            file_text(entry["content"])[0]
            if entry["entry_id"] in planned_ids
            else "not_admitted"
        )
        chunk_count = len(get_file_chunks(entry)) if outcome == "ok" else 0
        groups[entry["source_id"], outcome].append(
            (1, entry["size_bytes"] or 0, chunk_count)
        )
    return [
        (*group_key, *map(sum, zip(*metrics))) for group_key, metrics in groups.items()
    ]


def is_valid_ssn(ssn):
    if not re.fullmatch(r"[0-9]{3}-[0-9]{2}-[0-9]{4}", ssn or ""):
        return False
    area, group, serial = map(int, ssn.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def extract_identifiers(entry):
    """Return the SSNs and phone numbers found in a file's text."""
    text = file_text(entry["content"])[1] or ""
    phone_pattern = r"(?:(?:\+?1-)?[1-9]\d\d-|\([1-9]\d\d\) )?[1-9]\d\d-\d{4}"
    return [
        re.findall(rf"(?<![\d-]){pattern}(?![\d-])", text, re.ASCII)
        for pattern in (r"\d{3}-\d\d-\d{4}", phone_pattern)
    ]


class _BodyTextParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.parts = []
        self.in_body = False
        self.in_head = False

    def handle_starttag(self, tag, attributes):
        if tag == "body" and not self.in_body:
            self.parts, self.in_body = [], True
        if tag not in ("title", "meta", "script", "style"):
            self.in_head = tag == "head" and not self.in_body

    def handle_endtag(self, tag):
        self.in_head &= tag != "head"

    def handle_data(self, data):
        if not self.in_head and self.cdata_elem not in ("script", "style"):
            self.parts.append(data)


def solid_text(html):
    if html is None:
        return None
    parser = _BodyTextParser()
    parser.feed(html + "<!---->")
    return re.sub(r"[ \t-\r]", "", "".join(parser.parts))


class RawJsonNumber(str):
    """A JSON number that preserves its original text representation."""


def parse_json(text):
    try:
        return json.loads(
            text, parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=int
        )
    except (TypeError, ValueError):
        return None


def compact(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{compact(name)}:{compact(child)}" for name, child in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, RawJsonNumber | int):
        return str(value)
    escapes = {code: f"\\u{code:04X}" for code in range(0x20)} | {
        ord(c): json.dumps(c)[1:-1] for c in '"\\\b\f\n\r\t'
    }
    return '"' + value.translate(escapes) + '"'


def prune_fields(value, fields):
    def should_keep(child):
        return child is not None and not isinstance(child, bool)

    if isinstance(value, list):
        return [prune_fields(item, fields) for item in value if should_keep(item)]
    if isinstance(value, dict):
        return {
            name: prune_fields(value[name], fields.get(name, {}))
            for name in fields or value
            if should_keep(value.get(name))
        }
    return value


def walk_json_paths(path, value):
    """Yield (path, value) pairs for a JSON value and all of its nested values."""
    yield path, value
    if isinstance(value, list):
        for item in value:
            yield from walk_json_paths(path + "[]", item)
    elif isinstance(value, dict):
        for name, child in value.items():
            yield from walk_json_paths(f"{path}.{name}", child)


def expected_message_shapes(tables):
    json_types = {
        dict: "object",
        list: "list",
        str: "string",
        RawJsonNumber: "number",
        bool: "boolean",
        type(None): "null",
    }
    counts = Counter(
        (message["collection_name"], path, json_types[type(value)])
        for message in tables["record_messages"]
        if isinstance(body := parse_json(message["body"]), dict)
        for field in body.items()
        for path, value in walk_json_paths(*field)
    )
    distinct_type_counts = Counter(key[:2] for key in counts if key[2] != "null")
    return [
        (*key, count, distinct_type_counts[key[:2]] > 1)
        for key, count in counts.items()
    ]


@cache
def country_code(tables, text):
    normalized = text.lower().removeprefix("the ").replace(" the ", " ")
    matches = [
        (row["line_no"], row["alpha2"])
        for row in tables["country_codes"]
        if normalized
        in (row["country_name"].lower(), row["alpha2"].lower(), row["alpha3"].lower())
    ]
    return max(matches)[1] if matches else None


def is_supported_attribute(attr, table):
    column_types = dict(column.split() for column in SCHEMAS[table].split(", "))
    if not attr or attr["attr_name"] not in column_types or attr["children"]:
        return False
    supported_functions = (
        ("Trim", "UpperCase", "CountryCode")
        if column_types[attr["attr_name"]] == "string"
        else ()
    )
    return all(
        step and step["func_name"] in supported_functions
        for step in attr["transformations"] or []
    )


def apply_transformations(tables, row, attr):
    functions = {
        "Trim": lambda text: text.strip(CONTROL_AND_SPACE_CHARS),
        "UpperCase": str.upper,
        "CountryCode": lambda text: country_code(tables, text),
    }
    result = row[attr["attr_name"]]
    for step in attr["transformations"] or []:
        result = None if result is None else functions[step["func_name"]](result)
    return result


def expected_served_requests(tables):
    for job in tables["extraction_jobs"]:
        is_sample = (
            job["source_id"] == "hr"
            and job["job_scope"] == "sample"
            and (job["sample_size"] or 0) > 0
        )
        if (
            is_sample
            and job["collection_name"] in ("Employees", "Addresses")
            and job["attrs"]
        ):
            for row in sorted(
                tables[job["collection_name"].lower()], key=lambda row: row["id"]
            )[: job["sample_size"]]:
                if all(
                    is_supported_attribute(attr, job["collection_name"].lower())
                    for attr in job["attrs"]
                ):
                    fields = {}
                    for attr in job["attrs"]:
                        fields.setdefault(
                            attr["attr_name"], apply_transformations(tables, row, attr)
                        )
                    yield job["job_id"], row["id"], compact(prune_fields(fields, {}))


def keys(tables):
    return {key["key_version"]: key["key_text"] for key in tables["key_catalog"]}


@cache
def opened(jce, tables, sealed):
    """Decrypt a value and return its status, key version and plaintext."""
    if sealed is None:
        return "missing", None, None
    version, _, text = sealed.partition("#")
    if not text or not re.fullmatch("[0-9]{1,18}", version):
        return "bad_format", None, None
    if int(version) not in keys(tables):
        return "unknown_key", int(version), None
    try:
        payload = base64.b64decode(
            text if "=" in text else text + "=" * (-len(text) % 4), validate=True
        )
        plaintext = (
            jce.decrypt(payload, keys(tables)[int(version)])
            if len(payload) >= 32
            else None
        )
        return (
            ("bad_cipher", int(version), None)
            if plaintext is None
            else ("ok", int(version), plaintext.decode())
        )
    except ValueError:
        return "bad_cipher", int(version), None


def pending(tables):
    return [
        message
        for message in tables["task_messages"]
        if message["queue_name"] == "pending"
    ]


def resolve_task_context(jce, tables, message):
    """Return a pending message's scope, sample size and files, or None if its context is invalid."""

    def parse_object_array(text):
        value = parse_json(text)
        return (
            value
            if isinstance(value, list) and all(isinstance(item, dict) for item in value)
            else None
        )

    parts = parse_object_array(opened(jce, tables, message["sealed_context"])[2]) or []
    parameters = {name: value for part in parts for name, value in part.items()}
    if any(type(value) is not str for part in parts for value in part.values()):
        return None
    files = parse_object_array(parameters.get("FILES_INFO"))
    sample_size = parameters.get("SAMPLESIZE", "")
    sample_size = (
        int(sample_size)
        if re.fullmatch("-?[0-9]+", sample_size) and abs(int(sample_size)) < 2**31
        else None
    )
    return None if files is None else (parameters.get("SCOPE"), sample_size, files)


def _get_entries_with_content(files, entries_by_id):
    entries = [entries_by_id.get(file.get("fileId")) for file in files]
    return [entry for entry in entries if entry and entry["content"] is not None]


def routes(jce, tables):
    entries_by_id = index_entries_by_id(tables)
    for message in pending(tables):
        context = resolve_task_context(jce, tables, message)
        attempts = message["failed_attempts"] or 0
        missing_count = context and len(context[2]) - len(
            _get_entries_with_content(context[2], entries_by_id)
        )
        route = (
            "rejected"
            if not context
            else "done" if not missing_count else "failed" if attempts >= 5 else "retry"
        )
        yield message["seq"], message["task_id"], message["job_id"], route, attempts + (
            route == "retry"
        ), missing_count


def expected_worker_chunks(jce, tables):
    entries_by_id = index_entries_by_id(tables)
    expected_rows = set()
    for message in pending(tables):
        scope, sample_size, files = resolve_task_context(jce, tables, message) or (
            None,
            None,
            [],
        )
        if len(entries := _get_entries_with_content(files, entries_by_id)) == len(
            files
        ):
            task_key = message["job_id"], message["task_id"]
            rows = [
                (*task_key, entry["entry_id"], *chunk)
                for entry in entries
                for chunk in get_file_chunks(entry)
            ]
            expected_rows.update(
                rows[: max(sample_size or 0, 0)] if scope == "SAMPLE" else rows
            )
    return expected_rows
