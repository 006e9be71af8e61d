"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at signs, plus signs, digits, URL schemes and keywords such as
"IBAN" or "password". At each anchor, a small deterministic parser finds the boundaries of a value and validates it. No
parser reads a character more than a few times, so the runtime is linear in the text length. No shuffle is required.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, isnotnull, when

from gleanery.llm import arrays
from gleanery.llm.corpus import doc_id, valid_utf8_text

# Base kinds are detected by format alone. Adjacent kinds are next to other digits that invalidate the full sequence,
# such as a card number followed by its expiry date. Contextual kinds require a neighbouring URL scheme or keyword.
BASE_KINDS = ("email", "ip", "card", "phone")
ADJACENT_KINDS = ("adjoined_card", "adjoined_phone")
CONTEXTUAL_KINDS = (
    "spelt_email",
    "login",
    "ipv6",
    "local_phone",
    "iban",
    "account",
    "ssn",
    "secret",
    "address",
)
PII_KINDS = (*BASE_KINDS, *ADJACENT_KINDS, *CONTEXTUAL_KINDS)

_EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]++)++"
)
_DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
# Matches the prefixes and printed digit groupings of the major card networks.
_FORMATTED_CARD_NUMBER = re.compile(
    r"(?<![0-9])(?=[3-6]|2[2-7])[0-9]{4}(?:[0-9]{10,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9])"
)
_NEXT_TO_DIGITS = re.compile(r"(?<=[0-9][ -])|(?=[ -][0-9])")
_PHONE_NUMBER = re.compile(r"[0-9][ ().0-9-]+[0-9]")
_PHONE_NUMBER_BEFORE_SPACE = re.compile(r"[0-9](?:[ ().-]*+[0-9]){9,14}(?=[).]* )")
_URL_AUTHORITY = re.compile(
    r"(?P<login>[^\s/:@\[]++:[^\s/@]++)(?=@)|\[(?P<ipv6>[0-9A-Fa-f:.]{2,45})\]"
)
_STREET_TYPE = "(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Way|Boulevard)"
# Separators allowed between a keyword and its value, as in 'account no.: 1' and '"token": "a"'.
_LABEL_END = r"(?i:[ _]?(?:number|no\.?))?(?: ?[:=#] ?| )"
_ASSIGNMENT = r"""["']? ?[:=] ?["']?"""
_IBAN = re.compile(
    _LABEL_END
    + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])"
)


class Span(NamedTuple):
    """A code point range ``[start, end)``. ``kind`` is None if a parser consumed the range but validation failed."""

    kind: str | None
    start: int
    end: int


# A parser takes the text, the anchor's start and end offsets, and the offset it has already consumed up to (floor).
Parser = Callable[[str, int, int, int], Span | None]


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _make_email_parser(
    kind: str, domain_pattern: re.Pattern[str], spaced: bool = False
) -> Parser:
    def parse(text: str, start: int, end: int, floor: int) -> Span | None:
        if not (domain_match := domain_pattern.match(text, end)):
            return None
        local_start = local_end = start - (spaced and text[start - 1 : start] == " ")
        while local_start > floor and text[local_start - 1] in _EMAIL_LOCAL_PART_CHARS:
            local_start -= 1
        return (
            Span(kind, local_start, domain_match.end())
            if local_start < local_end
            else None
        )

    return parse


def _parse_ip(text: str, start: int, end: int, floor: int) -> Span:
    match = _DOTTED_NUMBERS.match(text, start)
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    is_valid = len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )
    return Span("ip" if is_valid else None, *match.span())


def _parse_card(text: str, start: int, end: int, floor: int) -> Span:
    match = _GROUPED_DIGITS.match(text, start)
    digits = _extract_digits(match[0])
    return Span(
        "card" if 14 <= len(digits) <= 19 and _passes_luhn(digits) else None,
        *match.span(),
    )


def _parse_adjacent_card(text: str, start: int, end: int, floor: int) -> Span | None:
    match = _FORMATTED_CARD_NUMBER.match(text, start)
    is_adjacent = match and any(
        _NEXT_TO_DIGITS.match(text, boundary) for boundary in match.span()
    )
    return (
        Span("adjoined_card", *match.span())
        if is_adjacent and _passes_luhn(_extract_digits(match[0]))
        else None
    )


def _parse_phone(text: str, start: int, end: int, floor: int) -> Span | None:
    match = _PHONE_NUMBER.match(text, end)
    return match and Span(
        "phone" if 10 <= len(_extract_digits(match[0])) <= 15 else None,
        start,
        match.end(),
    )


def _parse_adjacent_phone(text: str, start: int, end: int, floor: int) -> Span | None:
    match = _PHONE_NUMBER_BEFORE_SPACE.match(text, end)
    has_extra_digits = (
        match and len(_extract_digits(_PHONE_NUMBER.match(text, end)[0])) > 15
    )
    return Span("adjoined_phone", start, match.end()) if has_extra_digits else None


def _parse_iban(text: str, start: int, end: int, floor: int) -> Span | None:
    """Parse an IBAN. A word like BIC can match as a group, so drop trailing groups until the checksum passes."""
    if text[start - 1 : start].isalpha() or not (match := _IBAN.match(text, end)):
        return None
    value = match[1]
    while value and not _is_iban(value):
        value = value.rpartition(" ")[0]
    return Span("iban" if value else None, match.start(1), match.start(1) + len(value))


def _parse_url_authority(text: str, start: int, end: int, floor: int) -> Span | None:
    match = _URL_AUTHORITY.match(text, end)
    is_valid = match and (match["login"] or _is_ipv6(match["ipv6"]))
    return Span(match.lastgroup, *match.span(match.lastgroup)) if is_valid else None


def _make_contextual_parser(
    kind: str, separator: str, value: str, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for a value that follows a keyword. The keyword must not be preceded by a letter."""
    pattern = re.compile(f"{separator}({value})(?![A-Za-z0-9])")

    def parse(text: str, start: int, end: int, floor: int) -> Span | None:
        match = not text[start - 1 : start].isalpha() and pattern.match(text, end)
        return (
            Span(kind if is_valid(match[1]) else None, *match.span(1))
            if match
            else None
        )

    return parse


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_loopback
    except ValueError:
        return False


def _is_secret(value: str) -> bool:
    """Check for both digits and letters, to distinguish credentials from ordinary words and variable names."""
    return any(map(str.isdigit, value)) and any(map(str.isalpha, value))


# Anchors and their parsers. Keywords are matched in lower, upper and title case.
_PARSERS: tuple[tuple[tuple[str, ...], Parser], ...] = (
    (("@",), _make_email_parser("email", _DOMAIN)),
    (tuple(string.digits), _parse_ip),
    (tuple(string.digits), _parse_card),
    (tuple("23456"), _parse_adjacent_card),
    (("+",), _parse_phone),
    (("+",), _parse_adjacent_phone),
    (
        ("[at]", "(at)"),
        _make_email_parser("spelt_email", _OBFUSCATED_DOMAIN, spaced=True),
    ),
    (("://",), _parse_url_authority),
    (
        ("tel", "phone", "telephone", "mobile", "fax"),
        _make_contextual_parser(
            "local_phone",
            _LABEL_END,
            r"\(?[0-9][ ().0-9-]{5,20}[0-9]",
            lambda value: len(_extract_digits(value)) >= 7,
        ),
    ),
    (("iban",), _parse_iban),
    (
        ("account", "acct"),
        _make_contextual_parser("account", _LABEL_END, r"[0-9](?:-?[0-9]){5,19}"),
    ),
    (
        ("ssn", "social security"),
        _make_contextual_parser(
            "ssn", _LABEL_END, r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"
        ),
    ),
    (
        (
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "apikey",
            "access_key",
            "secret_key",
        ),
        _make_contextual_parser(
            "secret", _ASSIGNMENT, r"""[^\s"',;]{8,}+""", _is_secret
        ),
    ),
    (
        ("address", "lives at"),
        _make_contextual_parser(
            "address",
            _LABEL_END,
            r"[0-9]{1,6}(?: [A-Z0-9][A-Za-z0-9'.]{0,30}){1,4} " + _STREET_TYPE,
        ),
    ),
)


class PiiScanner:
    """Scans text for PII using an Aho-Corasick automaton built from all anchors."""

    def __init__(self) -> None:
        parsers_by_anchor = defaultdict(list)
        for anchors, parser in _PARSERS:
            for variant in {
                cased
                for anchor in anchors
                for cased in (anchor, anchor.upper(), anchor.title())
            }:
                parsers_by_anchor[variant].append(parser)
        self._automaton = ahocorasick.Automaton()
        for anchor, parsers in parsers_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), parsers))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return PII spans sorted by start, then by ``PII_KINDS`` order. Only spans of different kinds can overlap."""
        pii_spans, parser_offsets = [], {}
        for last_index, (length, parsers) in self._automaton.iter(text):
            start = last_index + 1 - length
            for parser in parsers:
                floor = parser_offsets.get(parser, 0)
                if start >= floor and (
                    span := parser(text, start, last_index + 1, floor)
                ):
                    parser_offsets[parser] = span.end
                    if span.kind:
                        pii_spans.append(span)
        return sorted(
            pii_spans, key=lambda span: (span.start, PII_KINDS.index(span.kind))
        )

    def redacted(self, text: str) -> str:
        """Replace each PII span with a tag such as <EMAIL>. Overlapping spans are merged under the first one's tag."""
        parts, cursor = [], 0
        for kind, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def _apply_scanner(
    method: Callable[[PiiScanner, str], object],
    spark_type: str,
    arrow_type: pa.DataType,
) -> Column:
    @arrow_udf(spark_type)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner()
        for batch in arrays.slice_batches(
            (pa.record_batch({"text": texts}) for texts in batches), "text"
        ):
            yield pa.array(
                [method(scanner, text) for text in batch["text"].to_pylist()],
                arrow_type,
            )

    return scan(valid_utf8_text())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return doc_id and spans (kind, start, end) per row, in ``PiiScanner.spans`` order. Null text has no spans."""
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    spans = _apply_scanner(
        PiiScanner.spans,
        "array<struct<kind: string, start: int, end: int>>",
        pa.list_(span_type),
    )
    return docs.select(doc_id(), spans.alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with tags, preserving all rows and columns. Null text stays null."""
    return docs.withColumn(
        "text",
        when(
            isnotnull("text"),
            _apply_scanner(PiiScanner.redacted, "string", pa.string()),
        ),
    )
