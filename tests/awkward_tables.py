"""Small edge-case tables. All names, numbers, tokens, keys and corrupt files in them are synthetic test data."""

import io
import json
import zipfile
from datetime import UTC, datetime, timedelta

from gleanery.operators.drives import DOCUMENT_MEDIA_TYPES

KEYS = {1: "made-up key one", 3: "made-up key three, with ü"}
TOKEN = "made-up-access-token"
START = datetime(2025, 1, 1, tzinfo=UTC)
MAX_LONG = 2**63 - 1

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\x00\x01 a\tb \r\n",
    "\xa0x\xa0",
    'say "hi", \\ / \x1f\x7f',
    "straße Ωμέγα я 😀",
    "a\r\nb\rc\nd",
    "null",
    "\\N",
    "#1",
    "007",
    "a b\x85",
    '{"x":1}',
    ":colon",
    "l'ora-ven  MILLS ",
    "x" * 300,
]
SSNS = [
    "123-45-6789",
    " 123-45-6789\n",
    "123-45-6789",
    "000-12-3456",
    "666-12-3456",
    "901-00-0000",
    "123-00-0000",
    "123-45-0000",
    "123-45-6789\n",
    "１23-45-6789",
    "",
    "",
    None,
    None,
    "321-54-9876",
    "100-10-0001",
    "12-345-6789",
]
COUNTRIES = [
    "Atlantis",
    "ATLANTIS",
    "the atlantis",
    "The The Atlantis",
    " Atlantis",
    "at",
    "ATL",
    "Isle of the Mist",
    "isle of mist",
    "Land of the Fog",
    "Land of the the Fog",
    "Clash",
    "Île Verte",
    "île verte",
    "nowhere",
    "",
    None,
]
DATE_STRINGS = [
    "2024-02-29",
    "2023-02-29",
    "2024-2-09",
    " 2024-02-09",
    "2024-02-09\n",
    "",
    None,
    "1582-10-10",
    "0001-01-01",
]


def build_zip_archive(**members):
    """Return a ZIP archive as bytes. In member names, '__' is replaced with '/' and '.xml' is appended."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name.replace("__", "/") + ".xml", text)
    return buffer.getvalue()


WORD_FILE = build_zip_archive(
    content="<a><p>not this one</p></a>",
    word__document='<w:d xmlns:w="urn:x">skip<w:p>A &amp; <w:r>B<w:p>inner</w:p></w:r></w:p>tail<w:p/></w:d>',
)
LONG_TEXT = "".join(
    f"line {line_number} with é and 😀\r\n" for line_number in range(1500)
)
TEXTS = [
    None,
    "",
    " \t\n \x1c",
    "\xa0",
    "one line",
    "a\n\nb\n\n\n",
    "a\r\r\n\r\n",
    "\n\nx",
    "a\rb",
    "x" * 5119 + "\ny",
    "x" * 5120 + "\ny",
    "x" * 5120,
    "é" * 2560 + "\n\n \nz",
    "x" * 20000 + "\n" + "y" * 6000 + "\n",
    "\x85",
    LONG_TEXT,
]
PII_TEXT = (
    "123-45-6789, again 123-45-6789; 000-12-3456 1123-45-6789 123-45-6789- 321-54-9876 (212) 555-0100 +1-212-555-0100 "
    "1-212-555-0100 212-555-0100 555-0100 055-0100 5(212) 555-0100 -+1-212-555-0100 012-555-0100"
)
CONTENTS = [
    b"plain",
    b"\xef\xbb\xbf\xef\xbb\xbftwo marks",
    b"\xef\xbb\xbf",
    b"",
    b" \n",
    b"\xff\xfe",
    b"\xed\xa0\x80",
    None,
    WORD_FILE,
    WORD_FILE[:60],
    b"PK\x03\x04",
    build_zip_archive(content="<a><p>open</a>"),
    build_zip_archive(other="<p>x</p>"),
    build_zip_archive(content="<a/>"),
    build_zip_archive(content="<p>root <![CDATA[<raw>]]><!-- no --></p>"),
    LONG_TEXT.encode(),
    PII_TEXT.encode(),
    b"{\\rtf1 rich}",
]


def _build_employees():
    manager_ids = [None, 1, 2, 4, 6, 7, 5, 7, 999, 9, None, 3, 12, 13, 14, 15, 16]
    edge_case_rows = [
        {
            "id": i + 1,
            "first_name": text,
            "last_name": EDGE_CASE_TEXTS[-i],
            "ssn": SSNS[i],
            "email": text,
            "hire_date": DATE_STRINGS[i % 9],
            "dob": DATE_STRINGS[-i % 9],
            "nationality": COUNTRIES[i],
            "salary": [None, -5, MAX_LONG][i % 3],
            "commission_pct": i or None,
            "manager_id": manager_ids[i],
        }
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return edge_case_rows + [
        {"id": -level, "manager_id": -level - 1} for level in range(1, 41)
    ]


def _build_addresses():
    streets = [
        " 11 11 112 3  4th 20\t1 13\n ",
        "7",
        "1 2\n",
        "5 ２ 21",
    ] + EDGE_CASE_TEXTS[4:]
    return [
        (i - 3, streets[i], text, text, text, COUNTRIES[i])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]


def _build_pay_checks():
    generated_rows = [
        (100 + i % 25, 2, DATE_STRINGS[i % 9], [None, i][i % 4 > 0]) for i in range(40)
    ]
    return generated_rows + [
        (1, 1, "2024-01-01", 10),
        (1, 1, "2024-01-01", 10),
        (2, 17, "2024-01-01", 10),
        (2, 17, "2024-01-01", 11),
        (3, None, None, None),
        (3, None, None, None),
        (4, 999, "never", 5),
        (4, 999, "2024-01-02", MAX_LONG),
        (5, 8, "2024-01-01", -1),
        (6, -1, "2024-01-01", 0),
    ]


def _build_profiles():
    address = {
        "street": " 1 Elm ",
        "city": " ßx ",
        "region": "",
        "postal_code": None,
        "country": " the Atlantis ",
    }
    phones = [
        "212-555-0100",
        "212-555-0100",
        "(212) 555-0100",
        "1-212-555-0100",
        "+1-212-555-0100",
        "555-0100",
        "555-0100\n",
        " 555-0100",
        "",
        None,
    ]
    checks = [
        {"payment_date": "2024.02.29", "amount": 5},
        None,
        {},
        {"payment_date": "2024-02-29"},
        {"payment_date": "2023.02.29", "amount": MAX_LONG},
    ]
    array_cases = [
        (None, None, None),
        ([], [], []),
        ([None], [None], [None]),
        ([None, address, {}, address], phones, checks),
        ([address], ["x" * 200], checks * 2),
    ]
    employees = _build_employees()
    profiles = [
        employees[0],
        employees[1],
        {**employees[2], "salary": 1, "ssn": None},
        {**employees[6], "email": "other"},
        {"id": 500},
    ]
    return [
        {
            **profile,
            "addresses": addresses,
            "phone_numbers": phone_numbers,
            "pay_checks": pay_checks,
        }
        for profile, (addresses, phone_numbers, pay_checks) in zip(
            profiles, array_cases
        )
    ]


INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "5",
    '"text"',
    "[1,2]",
    '[{"id":70}]',
    '{"id":71',
    '{"id":72} x',
    '{"id":73}{"id":74}',
    '{"id":75},{"id":76}',
    "{'id':77}",
    '{"id":78}]',
    '{"id":79}],"x":[1',
    '{"id":80}],"end":[]}}',
    '{"id":081}',
    '{"id":82,5:1}',
    '{"id":83,"a":tru}',
    '{"id":84,"ssn":"\\x"}',
    '{"id":85,"a":"line\nbreak"}',
    '{"id":86,"a":{"b"}}',
    '{"id":87,"ssn":"open}',
    '{"id":88,"ssn":[1 2]}',
]
MESSAGE_BODIES = {
    "Employees": INVALID_JSON_OBJECTS
    + [
        '{"id":1,"last_name":"first"}',
        '{"last_name":"later","id":"1","salary":"12.50"}',
        '{"id":1,"dob":"bad"}',
        ' {"id" : 2, "email":"", "last_name":"'
        + "😀" * 60
        + '", "origin":{"id":[null]}}\n',
        '{"id":-1,"manager_id":-2}',
        '{"id":3,"last_name":"' + "x" * 61 + '"}',
        '{"id":null}',
        "{}",
        '{"ID":4}',
        '{"id":12.5}',
        '{"id":" 5"}',
        f'{{"id":{MAX_LONG},"salary":99999999999999999999}}',
        f'{{"id":{MAX_LONG + 1}}}',
        '{"id":true}',
        '{"id":6,"salary":100000000000000000000}',
        '{"id":7,"ssn":123456789,"first_name":true,"email":null}',
        '{"id":8,"ssn":{"a":1}}',
        '{"id":9,"ssn":"{\\"a\\":1}","first_name":"[]"}',
        '{"id":10,"ssn":[]}',
        '{"id":11,"hire_date":""}',
        '{"id":30,"hire_date":"2024-02-29","first_name":"\\u00e9\\n\\\\","ssn":""}',
        '{"id":31,"salary":"0.0000000000000000001"}',
        '{"id":32,"salary":"12345678901234567890.123456789012345678"}',
    ],
    "PayChecks": [
        '{"id":1,"amount":"x"}',
        '{"id":1,"amount":2,"employee_id":404}',
        '{"id":1,"amount":3}',
        '{"id":2}',
    ],
    "PhoneNumbers": [
        '{"employee_id":1,"number":"a"}',
        '{"employee_id":1,"number":"A"}',
        '{"employee_id":1}',
    ],
    "EmployeeToAddress": [
        '{"employee_id":404,"address_id":404}',
        '{"employee_id":1,"address_id":1}',
    ],
    "Contacts": INVALID_JSON_OBJECTS
    + [
        "{}",
        '{"id":NaN}',
        '{"id":1,}',
        '{"active":1.50,"id":1e2,"tags":[true,null,-0,[false,{"a":null,"b":""}]]}',
        '{"id":1,"id":2,"name":{"last":"x","last":null},"Name":5}',
        '{"name":"plain \\u001f \\\\u001f \\/ \\u00e9"}',
        '{"places":[[{"geo":{"y":1,"x":[true]},"zip":1,"city":"a"}],"text",{"zip":2}],"name":[{"last":[1]}]}',
        '{"a.b":1,"a":{"b":"2","":{}},"tags":{"deep":' + "[" * 40 + "]" * 40 + "}}",
    ],
}


def _build_record_messages():
    messages = [
        (name, body) for name, bodies in MESSAGE_BODIES.items() for body in bodies
    ]
    return [
        (3 * seq - 9, f"job-{name}", name, START, body)
        for seq, (name, body) in enumerate(messages + messages[:30:3])
    ]


def _build_drive_entries():
    entries = []

    def add_entry(entry_id, drive, parent=None, name="a.txt", **overrides):
        defaults = {
            "source_id": drive,
            "drive_type": drive,
            "list_pos": len(entries) % 7 - 2,
            "is_folder": False,
        }
        entries.append(
            {
                **defaults,
                "entry_id": entry_id,
                "parent_id": parent,
                "entry_name": name,
                **overrides,
            }
        )

    owned_file_fields = {
        "mime_type": "text/plain",
        "is_owned": True,
        "download_link": "link",
    }
    for drive in ("tree", "paged"):
        parents = {
            "root": None,
            "root2": None,
            "a": "root",
            "b": "root",
            "c": "a",
            "lost": "gone",
            "self": "self",
            "ring1": "ring2",
            "ring2": "ring1",
            "tail": "ring1",
            "on-file": "file0",
            "deep0": "b",
        }
        parents |= {f"deep{level + 1}": f"deep{level}" for level in range(40)}
        for i, (name, parent) in enumerate(parents.items()):
            add_entry(
                f"{drive}-{name}",
                drive,
                parent and f"{drive}-{parent}",
                {"a": None, "b": "x/y"}.get(name, name),
                is_folder=True,
            )
            add_entry(
                f"{drive}-file{i}",
                drive,
                f"{drive}-{name}",
                content=CONTENTS[0],
                size_bytes=i or None,
                **owned_file_fields,
            )
        add_entry(
            f"{drive}-top", drive, None, None, content=b"no parent", **owned_file_fields
        )
        add_entry(
            f"{drive}-foreign",
            drive,
            "flat-folder",
            content=b"parent in another drive",
            **owned_file_fields,
        )
    add_entry("flat-folder", "flat", name="folder.txt", is_folder=True)
    add_entry(
        "mixed-folder", "flat", "paged-root", "mixed", is_folder=True, source_id="paged"
    )
    add_entry(
        "mixed-file",
        "paged",
        "mixed-folder",
        content=b"below a folder of another type",
        **owned_file_fields,
    )
    for drive in ("flat", "tree", "paged"):
        for i, content in enumerate(CONTENTS):
            add_entry(
                f"{drive}-c{i}",
                drive,
                f"{drive}-a",
                f"{i}.docx",
                content=content,
                size_bytes=2**40,
                **owned_file_fields,
            )
        for i, name in enumerate(
            [
                "txt",
                "a.TXT",
                "a.txt ",
                "a.",
                ".pdf",
                None,
                "managed_users.xls",
                "a.txt.gz",
            ]
        ):
            add_entry(
                f"{drive}-n{i}",
                drive,
                f"{drive}-c",
                name,
                content=b"named",
                path_display=name,
            )
    media_types = [
        None,
        "image/png",
        "TEXT/PLAIN",
        "x-photo/y",
        *DOCUMENT_MEDIA_TYPES.values(),
    ]
    for i in range(1300):
        overrides = {
            **owned_file_fields,
            "mime_type": media_types[i % 16],
            "is_owned": i % 50 > 0 or None,
        }
        add_entry(
            f"many{i}",
            "paged",
            source_id="many",
            content=b"x" if i % 100 == 4 else b"",
            **overrides,
        )
    add_entry("other", "tape", content=PII_TEXT.encode())
    add_entry("picture", "flat", name="a.jpg", source_id="pictures")
    return entries


def build_task_context(*file_ids, scope="ALL", size="null"):
    files = [
        {"fileId": file_id, "fileName": "a.txt", "fileSize": 2**40}
        for file_id in file_ids
    ]
    parameters = {
        "ACCESS_TOKEN": TOKEN,
        "SCOPE": scope,
        "SAMPLESIZE": size,
        "FILES_INFO": json.dumps(files),
    }
    return json.dumps([{name: value} for name, value in parameters.items()])


def _build_task_messages(jce):
    long_file_id = f"flat-c{CONTENTS.index(LONG_TEXT.encode())}"
    plaintexts = [
        build_task_context("flat-c0", long_file_id, "flat-c5", "flat-c0"),
        build_task_context("flat-c0", long_file_id, scope="SAMPLE", size="3"),
        build_task_context(long_file_id, "flat-c0", scope="SAMPLE", size="4"),
        build_task_context("flat-c0", scope="SAMPLE"),
        build_task_context("flat-c0", scope="SAMPLE", size="-1"),
        build_task_context("flat-c0", scope="sample", size="2147483648"),
        build_task_context(),
        build_task_context("flat-c0", "flat-c7", "gone", "gone", None),
        build_task_context("gone"),
        build_task_context("gone"),
        "",
        "[]",
        "not json",
        '{"FILES_INFO":"[]"}',
        '[{"FILES_INFO":"[]"}] x',
        '[{"FILES_INFO":"[]","N":1}]',
        '[{"FILES_INFO":"[]","N":null}]',
        '[{"FILES_INFO":"[]"},null]',
        '[{"FILES_INFO":[]}]',
        '[{"FILES_INFO":"{}"}]',
        '[{"FILES_INFO":"[null]"}]',
        '[{"FILES_INFO":"[1]"}]',
        '[{"FILES_INFO":"[\\"\\"]"}]',
        '[{"FILES_INFO":""}]',
        '[{"SCOPE":"SAMPLE","FILES_INFO":"x"},{},{"FILES_INFO":"[{}]","SCOPE":"A","SCOPE":"B"}]',
        b"\xff",
    ]
    ciphertexts = [
        jce.seal(text, version, KEYS[version])
        for text, version in zip(plaintexts, [1, 3] * len(plaintexts))
    ]
    valid = jce.seal(build_task_context("flat-c1"), 1, KEYS[1])
    ciphertexts += [
        None,
        "",
        "1",
        "1#",
        "#x",
        "v1#x",
        "1" * 19 + valid[1:],
        "2" + valid[1:],
        "3" + valid[1:],
        "001" + valid[1:],
        valid.rstrip("="),
        valid + "\n",
        valid[:30] + " " + valid[30:],
        valid[:-24],
        "1#AAAA",
        "1##",
        "1#====",
        valid,
    ]
    failed_attempts = {7: 4, 8: 5, 9: 9, 2: 1}
    rows = [
        {
            "queue_name": "pending",
            "task_id": f"task{max(i, 2)}" if i else "task0",
            "job_id": "a",
            "failed_attempts": failed_attempts.get(i),
            "drive_type": "flat",
            "sealed_context": ciphertext,
        }
        for i, ciphertext in enumerate(ciphertexts)
    ]
    rows.append(dict(rows[0]))

    def add_report(
        job_id, task_id, start_seconds=None, end_seconds=None, objects=0, failure=None
    ):
        times = [
            None if seconds is None else START + timedelta(seconds=seconds)
            for seconds in (start_seconds, end_seconds)
        ]
        rows.append(
            {
                "queue_name": "status",
                "job_id": job_id,
                "task_id": task_id,
                "time_started": times[0],
                "time_completed": times[1],
                "objects_extracted": objects,
                "last_failure": failure,
            }
        )

    add_report("a", "task0", 0, 2.5, objects=4)
    add_report("a", "task0", 0)
    add_report("a", "task2", 1)
    add_report("a", "task3", failure="given up")
    add_report("a", "task4", None, 1)
    add_report("b", "b1", 0)
    add_report("b", "b2", 1, 9.000001, objects=None)
    add_report("c", "c1", 0, 1, objects=7, failure="")
    add_report("c", "c2", 9, 3)
    add_report("d", "moved", 0, 4, objects=1)
    add_report("e", "moved", 0, 6, objects=2)
    add_report("deleted", "x", 0, 1)
    rows.append(
        {
            "queue_name": "other",
            "job_id": "a",
            "task_id": "task5",
            "time_completed": START,
        }
    )
    return [
        {**row, "seq": 2 * seq - 4, "posted_at": START} for seq, row in enumerate(rows)
    ]


def _build_attribute(name, *func_names, children=None):
    transformations = [
        {"func_name": func_name, "params": ["ignored"]} for func_name in func_names
    ]
    return {
        "attr_name": name,
        "children": children,
        "transformations": transformations or None,
    }


def _build_extraction_jobs():
    attribute_cases = [
        None,
        [],
        [None],
        [_build_attribute("ID")],
        [_build_attribute("id"), _build_attribute("ssn", children=[None])],
        [_build_attribute("id", "Trim")],
        [_build_attribute("id", "Trim", "trim")],
        [_build_attribute("ssn", None)],
        [
            _build_attribute("salary", children=[]),
            _build_attribute("email", "UpperCase", "Trim"),
            _build_attribute("email"),
        ],
        [
            _build_attribute("nationality", "Trim", "CountryCode", "Trim"),
            _build_attribute("id"),
        ],
        [_build_attribute("manager_id")],
    ]
    request = {
        "source_id": "hr",
        "collection_name": "Employees",
        "job_scope": "sample",
        "sample_size": 50,
    }
    base_job = {**request, "attrs": [_build_attribute("id")]}
    jobs = [{**request, "attrs": attrs} for attrs in attribute_cases] + [
        {**base_job, "sample_size": 0},
        {**base_job, "sample_size": None},
        {**base_job, "job_scope": None},
        {**base_job, "source_id": None},
        {**base_job, "collection_name": None},
        {**base_job, "collection_name": "employees"},
        {
            **request,
            "collection_name": "Addresses",
            "sample_size": 2**31 - 1,
            "attrs": [_build_attribute("street")],
        },
        {
            **request,
            "source_id": "nested",
            "attrs": [_build_attribute("anything", "Unknown")],
        },
    ]
    jobs = [{**job, "job_id": f"request{i}"} for i, job in enumerate(jobs)]
    jobs += [
        {
            "job_id": job_id,
            "source_id": None if job_id == "b" else "flat",
            "tasks_count": count,
            "object_count": 1,
        }
        for job_id, count in {
            "a": 4,
            "b": 2,
            "c": 1,
            "d": 1,
            "e": 1,
            "none": 0,
            "quiet": 3,
        }.items()
    ]
    jobs += [
        {"job_id": f"job-{name}", "object_count": count}
        for name, count in {
            "PayChecks": 4,
            "PhoneNumbers": 9,
            "Employees": 1,
            "silent": 0,
        }.items()
    ]
    return [{**job, "submitted_at": START} for job in jobs]


def _build_source_columns():
    column_types = {
        "id": "BIGINT",
        "ssn": "VARCHAR",
        "salary": "MONEY",
        "email": "varchar",
        "nationality": "String",
        "É": None,
    }
    rows = [
        (
            "hr",
            "relational",
            "Employees",
            name,
            i // 2,
            data_type,
            None,
            None,
            i < 2 or None,
            None,
            None,
        )
        for i, (name, data_type) in enumerate(column_types.items())
    ]
    dependencies = {
        "base": ["base", "absent"],
        "one": ["base", "base"],
        "two": ["one", "base", "Employees"],
        "ring1": ["ring2"],
        "ring2": ["ring1", "base"],
        "blocked": ["two", "ring1"],
    }
    rows += [
        (
            "db",
            "relational",
            name,
            f"key{i}",
            1,
            "INT ",
            4,
            True,
            False,
            target,
            [None, "id"][i % 2],
        )
        for name, targets in dependencies.items()
        for i, target in enumerate(targets)
    ]
    return rows + [
        (
            "nested",
            "hierarchical",
            "Employees",
            "id",
            1,
            "TIME",
            None,
            None,
            None,
            None,
            None,
        )
    ]


def build_edge_case_tables(jce):
    pages = [
        None,
        "",
        "just text",
        "<head><title>T</title></head>outside",
        "<HEAD><title>T</title><p>cut <b>he</b>ad",
        '<title>T</title><!-- <body> --><script>"<body>"</script><BODY class="a>b">1 < 2 &amp;lt; &#233;<p>x<li>y',
        "<body>a<style>p{}</STYLE >b<!-- open",
        "<body>&am<b>p;</b> &copy; a<br/>b</body>after",
    ]
    countries = [
        ("Atlantis", "AT", "ATL", 5),
        ("Isle of Mist", "IM", "IMI", None),
        ("Land of the Fog", "LF", "LFO", 0),
        ("Clash", "c1", "CLA", None),
        ("CLASH", "c2", "CLB", None),
        ("Île Verte", "IV", "ILV", None),
        ("Sunken Isle", "AT", "ATL", 2),
        ("Unvisited", "UV", "UNV", 3),
    ]
    return {
        "employees": _build_employees(),
        "addresses": _build_addresses(),
        "employee_addresses": [
            (1, 1),
            (1, 1),
            (1, -3),
            (2, 1),
            (None, 1),
            (None, 1),
            (1, None),
            (None, None),
            (404, 404),
            (2, 404),
        ],
        "pay_checks": _build_pay_checks(),
        "employee_profiles": _build_profiles(),
        "record_messages": _build_record_messages(),
        "drive_entries": _build_drive_entries(),
        "extraction_jobs": _build_extraction_jobs(),
        "task_messages": _build_task_messages(jce),
        "source_columns": _build_source_columns(),
        "country_codes": [
            (line, *names, None, weight)
            for line, (*names, weight) in enumerate(countries)
        ],
        "key_catalog": list(KEYS.items()),
        "documents": [
            (i - 2, text, ["en", "fr", "es", None][i % 5 % 4], "s")
            for i, text in enumerate(TEXTS)
        ],
        "pages": [(i, None, html) for i, html in enumerate(pages)],
    }
