"""Extract plain text from HTML documents."""

from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, regexp_replace, trim

from gleanery.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Inline elements that can appear within a word, and elements that belong in the document head.
_INLINE_TAG_NAMES = "abbr|b|bdi|big|cite|code|del|em|font|i|ins|kbd|mark|s|samp|small|span|strong|sub|sup|tt|u|var|wbr"
_HEAD_TAG_NAMES = "base|link|meta|noscript|template|title"

# These patterns match the text after a '<'. Unterminated markup extends to the end of the document.
_TAG_NAME_END = r"(?![^\s/>])"
_REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>?"""
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))|(?:[!?]|/(?![a-z]|\z))[^>]*+>?"
_SCRIPT_OR_STYLE = "|".join(
    rf"{name}{_TAG_NAME_END}{_REST_OF_TAG}.*?(?:</{name}{_TAG_NAME_END}[^>]*+>?|\z)"
    for name in ("script", "style")
)
_MARKUP = rf"(?>{_COMMENT}|{_SCRIPT_OR_STYLE}|/?[a-z]{_REST_OF_TAG})"
_INLINE_TAG = rf"""/?(?:{_INLINE_TAG_NAMES}){_TAG_NAME_END}(?:[^<>"']++|"[^<>"]*+"|'[^<>']*+')*+>"""


def _pattern_until_tag(tag_name: str) -> str:
    return rf"(?:[^<]++|<(?!{tag_name}{_TAG_NAME_END}){_MARKUP}?+)*+"


_HEAD_CONTENT = rf"(?:[^<]++|<(?>{_COMMENT}|{_SCRIPT_OR_STYLE}|/?(?:{_HEAD_TAG_NAMES}){_TAG_NAME_END}{_REST_OF_TAG}|(?![/a-z])))*+"
# Matches everything before the body tag, or the head if there is no body tag. Group 1 captures what precedes that head.
_NOT_BODY = rf"(?is)\A(?:{_pattern_until_tag('body')}(?=<)|({_pattern_until_tag('head')})<head{_REST_OF_TAG}{_HEAD_CONTENT})"
# An inline tag is a separator only if removing it would create a character reference, as in '&am<b>p;'.
_SEPARATOR = rf"<(?!(?={_INLINE_TAG})(?<!&[#a-z0-9]{{0,32}}<)){_MARKUP}"
_SEPARATORS = rf"(?is){_SEPARATOR}(?:{_SEPARATOR})*+"


def _unescape_entities(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and unescape(text) for text in texts.to_pylist()], pa.string()
    )


def body_text(html: Column) -> Column:
    """Extract the text of the document body, inserting a space where markup separates blocks or list items.

    Tags, comments, scripts and styles are stripped in the JVM, and malformed markup is tolerated. Character references
    are decoded once, as the last step, using the HTML5 table in Python's standard library.
    """
    body = regexp_replace(html, _NOT_BODY, "$1 ")
    text = regexp_replace(
        regexp_replace(body, _SEPARATORS, " "), f"(?i)<{_INLINE_TAG}", ""
    )
    return arrow_udf(_unescape_entities, "string")(trim(text))
