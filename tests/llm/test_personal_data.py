"""All addresses, numbers and credentials in this module are synthetic test data."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm.personal_data import PiiScanner, find_personal_data, redact
from tests.llm.corpora import (
    create_documents_df,
    build_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_as_dicts

SCANNER = PiiScanner()


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
    return 14 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0


PII_DEFINITIONS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_DEFINITIONS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [
    *"@+.- ()a_é😀\n٣01",
    "25",
    "256",
    "007",
    "1.2.",
    "a@b.c",
    "4111 1111",
    "41111111",
    "+1 555",
    "0000000",
]


@settings(deadline=None, max_examples=1_500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_base_spans_equal_valid_leftmost_regex_matches(text):
    assert [
        span for span in SCANNER.spans(text) if span.kind in PII_DEFINITIONS
    ] == find_base_spans(text)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("😀 jo.doe@mail.example.com.", "😀 <EMAIL>."),
        ("1.2.3.4.5.6.7.8 and 999.1.2.3.4", "<IP>.<IP> and 999.1.2.3.4"),
        ("4111-1111-1111-1111, 4111-1111-1111-1112", "<CARD>, 4111-1111-1111-1112"),
        ("+1 (454) 555-0113 or +1 555", "<PHONE> or +1 555"),
        ("root@10.0.0.1!", "<EMAIL>!"),
        ("ask jo [AT] example (dot) org", "ask <SPELT_EMAIL>"),
        (
            "ftp://jo:pw@host/x http://[2001:db8::1]:80",
            "ftp://<LOGIN>@host/x http://[<IPV6>]:80",
        ),
        ("Tel: (454) 555-0113; hotel 1234567", "Tel: <LOCAL_PHONE>; hotel 1234567"),
        ("IBAN GB82 WEST 1234 5698 7654 32.", "IBAN <IBAN>."),
        ("IBAN BE68 5390 0754 7034 BIC ABCDBEBB", "IBAN <IBAN> BIC ABCDBEBB"),
        ("+1 (454) 555-0113 10.20.30.40", "<ADJOINED_PHONE> <IP>"),
        (
            "Ring +44 20 7946 0958. 2025 was good",
            "Ring <ADJOINED_PHONE>. 2025 was good",
        ),
        ("4111 1111 1111 1111 12/27", "<ADJOINED_CARD> 12/27"),
        (
            "10.0.0.17 4111111111111111 3782-822463-10005",
            "<IP> <ADJOINED_CARD> <ADJOINED_CARD>",
        ),
        (
            "Account no. 12-345678, SSN: 123-45-6789",
            "Account no. <ACCOUNT>, SSN: <SSN>",
        ),
        (
            'DB_PASSWORD=e3b3ed3cc8 token = "0641917ea4"',
            'DB_PASSWORD=<SECRET> token = "<SECRET>"',
        ),
        ("lives at 12 North Elm Street now", "lives at <ADDRESS> now"),
    ],
)
def test_redacts_exact_pii_spans(text, redacted):
    assert SCANNER.redacted(text) == redacted


def test_no_false_positives_on_text_resembling_pii():
    text = (
        "Meet @ noon, see https://example.com:8080/a, version 1.2.3 costs 1,299.00. The account 42 has a password: "
        "forgotten. token = next_token; IBAN GB00 WEST 1234 5698 7654 32, SSN 000-12-3456, address the issue. "
        "Years 2001 2002 2003 2004 2005 2006 2007 2008 2009, 4111 1111 1111 1112 12/27, +12345678901234567890 units."
    )
    assert SCANNER.spans(text) == []


@pytest.mark.parametrize(
    "unit", ["1", "1.", "4", "4 ", "a@", "a", "+1 ", "+(", "://a:", "token=", "(at)a"]
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    SCANNER.spans(unit * 100_000 + "@")
    assert time.process_time() - start_time < 5


def test_scans_phone_followed_by_long_digit_run_in_linear_time():
    start_time = time.process_time()
    assert SCANNER.spans("+1 454 555 0113 " + "77777 " * 20_000) == [
        ("adjoined_phone", 0, 15)
    ]
    assert time.process_time() - start_time < 5


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    rows = [
        (doc_id, text and f"{text} a@b.example")
        for doc_id, text in build_edge_case_rows()
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    assert_same_rows(
        find_personal_data(docs),
        [(doc_id, find_base_spans(text)) for doc_id, text in rows],
    )
    expected = [
        row | {"text": row["text"] and row["text"].replace("a@b.example", "<EMAIL>")}
        for row in collect_as_dicts(docs)
    ]
    assert_same_rows(redact(docs), expected)


def test_empty_input(spark):
    assert (
        collect_as_dicts(find_personal_data(create_documents_df(spark, [])))
        == collect_as_dicts(redact(create_documents_df(spark, [])))
        == []
    )
