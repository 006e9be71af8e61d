import random
from datetime import date

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from gleanery.functions import countries
from gleanery.functions.chunking import chunks
from gleanery.functions.countries import CountryCodes
from gleanery.functions.html import body_text
from gleanery.functions.identifiers import phone_shape
from gleanery.functions.text import (
    extension,
    has_text,
    mask,
    street_ordinals,
    title_case,
    trim,
)
from gleanery.functions.type_names import canonical_type
from gleanery.plans.projection import project
from gleanery.plans.spec import Attribute
from gleanery.plans.transformations import build_standard_registry
from tests import models
from tests.support import apply_column_function, assert_same_rows, create_dataframe


def assert_maps(spark, function, expected):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected)))
        == expected
    )


def test_trim(spark):
    expected = dict.fromkeys(
        ["   abc", "abc   ", "   abc   ", "abc", "\x00\x1fabc\r\n"], "abc"
    )
    expected |= {
        "  abc  def  ": "abc  def",
        " \xa0a\xa0 ": "\xa0a\xa0",
        " \t": "",
        " ": "",
        "a ": "a",
        None: None,
    }
    assert_maps(spark, trim, expected)


def test_trim_runs_in_linear_time_on_long_internal_whitespace(spark):
    text = "a" + " " * 2_000_000 + "b"
    assert apply_column_function(spark, trim, [text + " "]) == [text]


def test_title_case(spark):
    expected = {
        "L'ORA-VEN MILLS": "L'ora-ven Mills",
        " a  b\tc ": " A  B\tc ",
        "ßA ÉÉ 1X": "SSa Éé 1x",
        "": "",
        None: None,
    }
    assert_maps(spark, title_case, expected)


def test_street_ordinals_uses_last_digit_and_is_idempotent(spark):
    expected = {
        "1 1 St": "1 1st St",
        " 5  11 112 23 40 ": "5  11st 112nd 23rd 40th",
        "5 4th 7a": "5 4th 7a",
        "9": "9",
    }
    assert_maps(spark, street_ordinals, expected)
    assert_maps(
        spark, lambda street: street_ordinals(street_ordinals(street)), expected
    )


def test_mask_counts_code_points(spark):
    assert_maps(
        spark,
        lambda text: mask(text, 2, "*"),
        {"a😀b😀": "**b😀", "ab": "ab", "": "", None: None},
    )
    assert_maps(spark, lambda text: mask(text, 0, "*"), {"ab": "**"})


def test_extension(spark):
    assert_maps(
        spark,
        extension,
        {"a.b.txt": "txt", "txt": "txt", "a.": "", ".pdf": "pdf", None: None},
    )


def test_has_text_treats_whitespace_as_blank_except_non_breaking_spaces(spark):
    characters = [chr(code_point) for code_point in range(0x3100)]
    assert apply_column_function(spark, has_text, characters) == [
        not models.is_blank(character) for character in characters
    ]


@pytest.mark.parametrize("limit", [1, 8, 25])
def test_chunks_match_line_by_line_reference_model(spark, limit):
    rng = random.Random(limit)
    texts = [
        "".join(rng.choices("ab é😀\r\n\n\x85 ", k=rng.randrange(60)))
        for _ in range(2000)
    ]
    actual = apply_column_function(spark, lambda text: chunks(text, limit), texts)
    assert [text_chunks or [] for text_chunks in actual] == [
        models.chunks(text, limit) for text in texts
    ]


def test_large_text_is_chunked_without_data_loss(spark):
    lines = [f"línea {number}" for number in range(1_000_000)]
    (actual,) = apply_column_function(spark, chunks, ["\n".join(lines)])
    assert "".join(actual) == " ".join(lines) + " "
    assert all(5120 < len(chunk.encode()) < 5140 for chunk in actual[:-1])


COUNTRY_ROWS = [
    (1, "United States of America", "US", "USA"),
    (2, "South Korea", "KR", "KOR"),
    (3, "Republic of Korea", "KR", "KOR"),
    (4, "South Georgia and South Sandwich Islands", "GS", "SGS"),
    (6, "Twice", "T2", "TWO"),
    (5, "twice", "T1", "ONE"),
]
COUNTRY_CODES = {
    **dict.fromkeys(
        ["UNITED STATES OF aMeRiCa", "The United States of America", "USA", "us"], "US"
    ),
    **dict.fromkeys(["SOUTH kOrEa", "Republic of Korea", "KOR", "KR"], "KR"),
    "South Georgia and the South Sandwich Islands": "GS",
    "twice": "T2",
    **dict.fromkeys(["abcdefg", " US", "the the US", "", None]),
}


def test_country_code_lookup_as_expression_and_join(spark):
    lookup = CountryCodes(create_dataframe(spark, COUNTRY_ROWS, "country_codes"))
    assert_maps(spark, lookup.code, COUNTRY_CODES)
    input_df = create_dataframe(
        spark, [(country,) for country in COUNTRY_CODES], "country string"
    )
    assert_same_rows(
        lookup.join(input_df, col("country"), "code"), COUNTRY_CODES.items()
    )


def test_builtin_country_lookup_resolves_common_short_and_formal_names(spark):
    expected = COUNTRY_CODES | {
        "twice": None,
        "the united states": "US",
        "Russian Federation": "RU",
        "Bosnia and Herzegovina": "BA",
        "South Georgia and South Sandwich Islands": "GS",
        "Saint Vincent and the Grenadines": "VC",
        "Kingdom of the Netherlands": "NL",
        "Iran, Islamic Republic of": "IR",
        "The Democratic Republic of the Congo": "CD",
        "Côte d'Ivoire": "CI",
    }
    assert_maps(spark, CountryCodes().code, expected)


def test_country_table_too_large_to_inline_is_joined_at_any_nesting_depth(
    spark, monkeypatch
):
    monkeypatch.setattr(countries, "MAX_INLINE_SPELLINGS", 5)
    rows = [
        (name, [{"country": f" {name}"}, None, {"country": "kor"}])
        for name in ("USA", "twice", "x", None)
    ]
    people_df = create_dataframe(
        spark, [*rows, ("us", None)], "born string, homes array<struct<country string>>"
    )
    attributes = [
        Attribute("born", transformations=["CountryCode", "CountryCode"]),
        Attribute(
            "homes", [Attribute("country", transformations=["Trim", "CountryCode"])]
        ),
    ]
    actual_df = project(
        people_df,
        attributes,
        build_standard_registry(create_dataframe(spark, COUNTRY_ROWS, "country_codes")),
    )
    assert_same_rows(
        actual_df,
        [
            *((code, [(code,), None, ("KR",)]) for code in ("US", "T2", None, None)),
            ("US", None),
        ],
    )


def test_canonical_type_normalizes_source_type_names(spark):
    aliases_by_type = {
        "string": """VARCHAR, VARCHAR2, NVARCHAR, LONGVARCHAR, CHAR, NCHAR, CHARACTER, CHARACTER VARYING, TEXT, NTEXT,
            TEXTAREA, LONGTEXTAREA, PICKLIST, REFERENCE, PHONE, URL, ID, UNIQUEIDENTIFIER, BIT, VARBIT, BIT VARYING,
            STRING, String""",
        "binary": "BINARY, VARBINARY, LONGVARBINARY",
        "boolean": "BOOLEAN, BOOL",
        "integer": """INT, INTEGER, NUMBER, BIGINT, MEDIUMINT, SMALLINT, TINYINT, INT UNSIGNED, SMALLSERIAL, SERIAL,
            BIGSERIAL, INT32""",
        "currency": "MONEY, CURRENCY",
        "decimal": "DECIMAL, FIXED_LEN_BYTE_ARRAY",
        "float": "FLOAT, DOUBLE, NUMERIC, LONG, REAL",
        "date": """DATE, DATETIME, DATETIME2, DATETIMEOFFSET, SMALLDATETIME, TIMESTAMP, TIMESTAMP WITHOUT TIME ZONE,
            TIMESTAMP WITH TIME ZONE, YEAR""",
        "time": "TIME, TIME WITHOUT TIME ZONE, TIME WITH TIME ZONE",
        None: "varchar, VARCHAR(10), BLOB, string",
    }
    assert_maps(
        spark,
        canonical_type,
        {
            alias.strip(): data_type
            for data_type in aliases_by_type
            for alias in aliases_by_type[data_type].split(",")
        },
    )


def test_phone_shape_classifies_number_formats(spark):
    # These phone numbers are synthetic.
    unrecognized = ["012-555-0100", "212-055-0100", "(212)555-0100", "+2-212-555-0100"]
    unrecognized += ["555-0100\n", "555-010", "５55-0100", ""]
    recognized = {
        "212-555-0100": "dashed",
        "(212) 555-0100": "parenthesized",
        "1-212-555-0100": "one_prefix",
    }
    recognized |= {
        "+1-212-555-0100": "plus_prefix",
        "555-0100": "local",
        None: "missing",
    }
    assert_maps(spark, phone_shape, recognized | dict.fromkeys(unrecognized, "other"))


def test_body_text_preserves_words_and_separates_block_elements(spark):
    expected = {
        "<body><p>un<b>broken</b></p><p>next<li>one<li>two<br>three": [
            "unbroken",
            "next",
            "one",
            "two",
            "three",
        ],
        "<body>a <!-- <script> --> b <script>'<!--'</script> c": ["a", "b", "c"],
        "<body><header>&amp;amp; &#x41;&nbsp;</header>1<2 <a href='x>y'>link": [
            "&amp;",
            "A",
            "1<2",
            "link",
        ],
        "<?xml?><!DOCTYPE html><bodyguard>kept <p class=": ["kept"],
    }
    assert [
        text.split() for text in apply_column_function(spark, body_text, expected)
    ] == list(expected.values())


def test_body_text_matches_standard_html_parser_on_random_markup(spark):
    rng = random.Random(1)
    tags = [
        "<p>",
        "</p>",
        "<B>",
        "</b>",
        "<br/>",
        '<a href="x>y">',
        "<span class=a>",
        "<BODY x=1>",
        "</body>",
    ]
    hidden_markup = [
        "<!-- c <p> -->",
        '<script>a<b;"</p>"</script>',
        "<STYLE>p{}</style>",
        "<!DOCTYPE html>",
    ]
    texts = [
        "&amp;",
        "&amp",
        "&lt;b&gt;",
        "&#233;",
        "word",
        " ",
        "\n",
        "é",
        "1 < 2",
        ">",
        "&",
        "am",
        "p;",
    ]
    pages = [
        rng.choice(["", "<head><title>t</title></head>"])
        + "".join(rng.choices(tags + hidden_markup + texts, k=i % 12))
        for i in range(10_000)
    ]
    assert [
        "".join(text.split()) for text in apply_column_function(spark, body_text, pages)
    ] == list(map(models.solid_text, pages))
