"""Validate and extract US Social Security numbers (SSNs) and phone numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, regexp_extract_all, rlike, when

SSN_PATTERN = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"

# Well-formed SSNs that are never issued, keyed by the invalid component.
INVALID_SSN_PATTERNS = {
    "bad_area": r"\A(?:000|666|9)",
    "bad_group": r"-00-",
    "bad_serial": r"-0000",
}

# The five supported phone number formats. Area codes and exchanges don't start with 0.
PHONE_PATTERNS = {
    "dashed": r"[1-9][0-9]{2}-[1-9][0-9]{2}-[0-9]{4}",
    "parenthesized": r"\([1-9][0-9]{2}\) [1-9][0-9]{2}-[0-9]{4}",
    "one_prefix": r"1-[1-9][0-9]{2}-[1-9][0-9]{2}-[0-9]{4}",
    "plus_prefix": r"\+1-[1-9][0-9]{2}-[1-9][0-9]{2}-[0-9]{4}",
    "local": r"[1-9][0-9]{2}-[0-9]{4}",
}

# The lookahead rejects ordinary letters with a single check instead of one per format.
_IDENTIFIER_PATTERN = rf"(?=[0123456789(+])(?<![0-9-])(?:{'|'.join([SSN_PATTERN, *PHONE_PATTERNS.values()])})(?![0-9-])"


def _matches_pattern(value: Column, pattern: str) -> Column:
    return rlike(value, lit(rf"\A{pattern}\z"))


def ssn_verdict(ssn: Column) -> Column:
    """Return 'valid' or the first failed check: 'missing', 'bad_shape', 'bad_area', 'bad_group' or 'bad_serial'."""
    status = when(isnull(ssn), "missing").when(
        ~_matches_pattern(ssn, SSN_PATTERN), "bad_shape"
    )
    for error_code, pattern in INVALID_SSN_PATTERNS.items():
        status = status.when(rlike(ssn, lit(pattern)), error_code)
    return status.otherwise("valid")


def phone_shape(number: Column) -> Column:
    """Return the name of the format that matches the entire value, 'other' if none does, or 'missing' for null."""
    phone_format = when(isnull(number), "missing")
    for name, pattern in PHONE_PATTERNS.items():
        phone_format = phone_format.when(_matches_pattern(number, pattern), name)
    return phone_format.otherwise("other")


def extract_identifiers(text: Column) -> Column:
    """Extract all SSN and phone number matches that are not adjacent to a digit or hyphen."""
    return regexp_extract_all(text, lit(_IDENTIFIER_PATTERN), 0)
