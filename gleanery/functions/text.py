"""Text cleaning functions. All of them preserve nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    greatest,
    length,
    lit,
    lower,
    regexp_replace,
    repeat,
    right,
    rlike,
    split,
    substr,
    substring,
    substring_index,
    transform,
    upper,
)

# Leading or trailing characters from U+0000 to U+0020. The lookbehind keeps matching linear on long interior runs.
_TRIM_PATTERN = r"\A[\x00-\x20]++|[\x00-\x20](?<![\x00-\x20]{2})[\x00-\x20]*+\z"

# Ordinal suffixes, keyed by the last digit of a number.
_ORDINAL_SUFFIXES = {"1": "st", "2": "nd", "3": "rd", "04-9": "th"}


def trim(text: Column) -> Column:
    """Strip spaces, tabs, line breaks and all other characters up to U+0020 from both ends."""
    return regexp_replace(text, _TRIM_PATTERN, "")


def title_case(text: Column) -> Column:
    """Uppercase the first character of each word and lowercase the rest. Only spaces separate words."""
    words = transform(
        split(text, " "),
        lambda word: concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2)))),
    )
    return array_join(words, " ")


def street_ordinals(street: Column) -> Column:
    """Trim a street address and append an ordinal suffix to each all-digit word after the house number.

    The suffix depends only on the last digit, so 11 becomes '11st', as in the address data this has to match.
    """
    street = trim(street)
    for digits, suffix in _ORDINAL_SUFFIXES.items():
        street = regexp_replace(
            street, rf" [0-9]++(?<=[{digits}])(?![^ ])", f"$0{suffix}"
        )
    return street


def mask(text: Column, visible_count: int, mask_char: str) -> Column:
    """Replace all but the last ``visible_count`` code points with ``mask_char``."""
    if visible_count < 0 or len(mask_char) != 1:
        raise ValueError("a mask takes a count of at least 0 and one character")
    masked_count = greatest(length(text) - visible_count, lit(0))
    return concat(repeat(lit(mask_char), masked_count), right(text, lit(visible_count)))


def has_text(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character. Non-breaking spaces count as text."""
    return rlike(text, lit(r"\P{javaWhitespace}"))


def extension(file_name: Column) -> Column:
    """Return the text after the last dot in a file name, or the whole name if it has no dot."""
    return substring_index(file_name, ".", -1)
