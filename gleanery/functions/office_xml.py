"""Extract text from docx and OpenDocument archives, streaming the XML so that only its text is kept in memory."""

import io
import zipfile
from xml.parsers import expat

from gleanery.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Per-file memory limit, covering extracted text, open elements and one incomplete tag. Spark can't fit much more
# text in a row along with its chunks, so a file over the limit is reported as unreadable instead of failing the job.
MAX_HELD_BYTES = 2**28

_READ_BUFFER_BYTES = 2**20
_BYTES_PER_OPEN_ELEMENT = 128


class _ParagraphCollector:
    """Collects the text of the outermost ``p`` elements in any namespace, one per line."""

    def __init__(self) -> None:
        self.text = bytearray()
        self.open_bytes = self._open_paragraphs = 0

    def start(self, name: str, attributes: object) -> None:
        self.open_bytes += _BYTES_PER_OPEN_ELEMENT + len(name)
        self._open_paragraphs += name.rpartition(" ")[2] == "p"

    def end(self, name: str) -> None:
        self.open_bytes -= _BYTES_PER_OPEN_ELEMENT + len(name)
        if name.rpartition(" ")[2] == "p":
            self._open_paragraphs -= 1
            self.text += b"" if self._open_paragraphs else b"\n"

    def data(self, characters: str) -> None:
        if self._open_paragraphs:
            self.text += characters.encode()


def document_text(content: bytes) -> str | None:
    """The paragraphs of a docx or OpenDocument file, one on each line; None for any other archive."""
    collector = _ParagraphCollector()
    parser = expat.ParserCreate(namespace_separator=" ", intern=None)
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = (
        collector.start,
        collector.end,
    )
    parser.CharacterDataHandler = collector.data
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        members = [
            name
            for name in ("word/document.xml", "content.xml")
            if name in archive.namelist()
        ]
        if not members:
            return None
        with archive.open(members[0]) as member:
            while chunk := member.read(_READ_BUFFER_BYTES):
                parser.Parse(chunk)
                unparsed_bytes = member.tell() - parser.CurrentByteIndex
                if (
                    len(collector.text) + collector.open_bytes + unparsed_bytes
                    > MAX_HELD_BYTES
                ):
                    raise ValueError("The document is too large to hold")
    parser.Parse(b"", True)
    return collector.text.decode()
