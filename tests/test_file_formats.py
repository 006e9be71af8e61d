"""Tests for reading zipped office documents. All files are synthetic, and some simulate malicious input."""

import tracemalloc

import pytest

from gleanery.functions import office_xml
from gleanery.functions.office_xml import document_text
from gleanery.operators.file_text import with_file_text
from tests.awkward_tables import build_zip_archive
from tests.support import assert_same_rows, create_dataframe

NESTED_XML_ENTITIES = "".join(
    f'<!ENTITY e{level + 1} "{10 * ("&e%d;" % level)}">' for level in range(10)
)
FILE_CASES = {
    "odt": (
        build_zip_archive(
            content="<d><p>first</p>between<p>é &amp; <b>more</b></p></d>"
        ),
        "ok",
        "first\né & more\n",
    ),
    "no paragraphs": (build_zip_archive(word__document="<d/>"), "blank", ""),
    "cut XML": (build_zip_archive(content="<d><p>cut</p>"), "unreadable", None),
    "unbound prefix": (
        build_zip_archive(content="<w:p>text</w:p>"),
        "unreadable",
        None,
    ),
    "other archive": (
        build_zip_archive(xl__workbook="<p>text</p>"),
        "unreadable",
        None,
    ),
    "entity bomb": (
        build_zip_archive(
            content=f'<!DOCTYPE p [<!ENTITY e0 "x">{NESTED_XML_ENTITIES}]><p>&e10;</p>'
        ),
        "unreadable",
        None,
    ),
}


def test_extracts_text_and_flags_blank_or_unreadable_files(spark):
    files_df = create_dataframe(
        spark,
        [(name, content) for name, (content, *_) in FILE_CASES.items()],
        "name string, content binary",
    )
    expected = [(name, status, text) for name, (_, status, text) in FILE_CASES.items()]
    assert_same_rows(
        with_file_text(files_df).select("name", "status", "file_text"), expected
    )


def test_highly_compressed_archive_is_read_with_bounded_memory():
    content = build_zip_archive(
        content="<d><p>before</p>"
        + f"<filler>{' ' * 200}</filler>" * 200_000
        + "<p>after</p></d>"
    )
    tracemalloc.start()
    text = document_text(content)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert text == "before\nafter\n" and peak_bytes < 10 * 2**20


@pytest.mark.parametrize(
    "hoard", ["<p>" + "x" * 2**22, "<a>" * 2**20, '<a b="' + "x" * 2**22], ids=len
)
def test_rejects_text_nesting_and_tags_exceeding_memory_limit(monkeypatch, hoard):
    monkeypatch.setattr(office_xml, "MAX_HELD_BYTES", 2**21)
    with pytest.raises(ValueError, match="too large"):
        document_text(build_zip_archive(content=hoard))


def test_custom_reader_overrides_format_and_its_errors_do_not_fail_job(spark):
    files_df = create_dataframe(
        spark, [(b"%PDF-\xff",), (b"text",), (b"{\\rtf",)], "content binary"
    )
    result_df = with_file_text(
        files_df,
        {"pdf": lambda content: f"{len(content)} bytes", "rtf": lambda _: " " * 2**60},
    )
    assert_same_rows(
        result_df, [("6 bytes", "ok"), ("text", "ok"), (None, "unreadable")]
    )
