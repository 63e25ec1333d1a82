"""XML parsing that runs in Python tasks: validating a file or byte range and extracting its records.

Spark's XML source is unsuitable for this step. It accepts some malformed files, silently drops unknown elements and
loses the order of siblings with different tags. All interpretation of the records happens downstream in Spark.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from io import SEEK_END
from itertools import islice, pairwise
from typing import Any, BinaryIO, NamedTuple
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers.expat import ErrorString, ExpatError, ParserCreate, XMLParserType

from aidloom.functions.lexical import XML_WHITESPACE
from aidloom.functions.names import TEXT_KEY

HEAD_BYTES = 512
SEARCH_BYTES = 64 << 10
CHUNK_BYTES = 1 << 20
# Records from a file up to this size can be buffered in memory until the whole file has parsed successfully.
HELD_BYTES = 16 << 20
END_OF_FILE = 1 << 62

# The version assumed when a file declares none, and the prefix of versions that need upgrading.
DEFAULT_VERSION = "1.01"
LEGACY_VERSIONS = "1"

Shape = dict[str, "Shape"]


class RecordSpan(NamedTuple):
    """A well-formed byte range and its record count. Each bound is the start of a record or a file boundary."""

    start: int
    end: int
    records: int


class _RecordReached(Exception):
    """Raised to stop the parser at a record's offset."""


class XmlFile:
    """One XML dataset. The constructor reads only as far as the root start tag, which is enough for routing.

    ``problem`` is the (status, reason) of the most recent read if it failed, otherwise None. A mid-file span is parsed
    with the file's header prepended, so the file's encoding, entities and default attributes still apply.
    """

    def __init__(
        self,
        open_file: Callable[[], BinaryIO],
        encoding: str | None,
        aliases: Mapping[str, str],
    ):
        self._open = open_file
        self._encoding = encoding
        self._aliases = aliases
        self._size = self._damaged_at = 0
        self.problem: tuple[str, str] | None = None
        start_tags: list[tuple[str, dict[str, str]]] = []
        parser = ParserCreate(encoding)
        parser.StartElementHandler = lambda *element: start_tags.append(element)
        for _ in self._feed(parser, HEAD_BYTES):
            if start_tags:
                break
        self._written_root, self.attributes = (
            start_tags[0] if start_tags else (None, {})
        )
        self.root = aliases.get(self._written_root, self._written_root)
        self.version = self.attributes.get("version", DEFAULT_VERSION)
        self.legacy = self.version.startswith(LEGACY_VERSIONS)

    def first_child(self) -> str | None:
        """Return the tag of the root's first child, or None if none starts within `SEARCH_BYTES`."""
        names: list[str] = []
        parser = ParserCreate(self._encoding)
        parser.StartElementHandler = lambda name, _: names.append(name)
        for _ in islice(self._feed(parser, HEAD_BYTES), SEARCH_BYTES // HEAD_BYTES):
            if len(names) > 1:
                return self._aliases.get(names[1], names[1])
        return None

    def scan(
        self,
        tag: str | None,
        start: int = 0,
        limit: int = END_OF_FILE,
        max_gap_bytes: int = END_OF_FILE,
        offsets: list[int] | None = None,
    ) -> RecordSpan | None:
        """Validate and count the root's ``tag`` children, from ``start`` up to the first one at or after ``limit``.

        No elements are built, but each record's start offset is appended to ``offsets`` if given. Return None if the
        scanned bytes are malformed, or if no element starts for ``max_gap_bytes`` bytes.
        """
        depth = record_count = gap_bytes = 0
        offset_shift = self._shift(start)

        def on_start_element(name: str, _: list[str]) -> None:
            nonlocal depth, record_count, gap_bytes
            depth, gap_bytes = depth + 1, 0
            if depth == 2 and self._aliases.get(name, name) == tag:
                if (offset := parser.CurrentByteIndex + offset_shift) >= limit:
                    raise _RecordReached(offset)
                record_count += 1
                if offsets is not None:
                    offsets.append(offset)

        def on_end_element(_: str) -> None:
            nonlocal depth
            depth -= 1

        parser = ParserCreate(self._encoding)
        parser.ordered_attributes = True
        parser.StartElementHandler, parser.EndElementHandler = (
            on_start_element,
            on_end_element,
        )
        try:
            for has_ended in self._feed(parser, CHUNK_BYTES, start):
                if has_ended:
                    return RecordSpan(start, END_OF_FILE, record_count)
                if (gap_bytes := gap_bytes + CHUNK_BYTES) > max_gap_bytes:
                    break
        except _RecordReached as exc:
            return RecordSpan(start, *exc.args, record_count)
        return None

    def guess(self, tag: str, low: int, high: int) -> RecordSpan | None:
        """Return the span up to ``high`` from the first candidate start tag at or after ``low`` where `scan` succeeds.

        The candidate may still be inside a comment or similar construct, which only the preceding span can reveal.
        Such a false start could make the rest of the file parse as one token, so the scan aborts to bound memory use.
        """
        low = max(low, len(self._head))
        while (start := self._find_start_tag(tag, low, high)) is not None:
            if span := self.scan(tag, start, high, HELD_BYTES):
                return span
            low = max(start + 1, self._damaged_at) if self.problem else high
        return None

    def single_spans(
        self, tag: str, start: int = 0, end: int = END_OF_FILE
    ) -> list[RecordSpan]:
        """Return a span per record, ending at the next. Only records expanded from the same entity share a span."""
        offsets: list[int] = []
        counts = Counter(offsets if self.scan(tag, start, end, offsets=offsets) else ())
        return [
            RecordSpan(low, high, counts[low])
            for low, high in pairwise([*counts, min(end, self._size)])
        ]

    def records(
        self,
        tag: str | None,
        convert: Callable[[Element], Any] = lambda record: record,
        span: RecordSpan | None = None,
    ) -> Iterator[Any]:
        """Yield the converted ``tag`` children of a validated span, or of the whole file if it is fully well-formed.

        A file of up to `HELD_BYTES` is parsed once and buffered. A larger one needs a validation pass first.
        """
        if span is None and self._size <= HELD_BYTES:
            buffered = list(map(convert, self._children(tag)))
            yield from () if self.problem else buffered
        elif span := span or self.scan(tag):
            num_read = 0
            for num_read, child in enumerate(
                self._children(tag, span.start, span.end), 1
            ):
                yield convert(child)
            if self.problem or num_read != span.records:
                raise RuntimeError(
                    f"A file changed while it was read: {span.records} records became {num_read}"
                )

    def _children(
        self, tag: str | None, start: int = 0, end: int = END_OF_FILE
    ) -> Iterator[Element]:
        """Yield the root's ``tag`` children, keeping only one chunk's worth of elements in memory at a time."""
        builder = TreeBuilder()
        document = builder.start("document", {})
        parser = ParserCreate(self._encoding)
        parser.buffer_text = True
        parser.StartElementHandler = builder.start
        parser.EndElementHandler = builder.end
        parser.CharacterDataHandler = builder.data
        for has_ended in self._feed(parser, CHUNK_BYTES, start, end):
            for root in document:
                completed = slice(None if has_ended else -1)
                for child in root[completed]:
                    for element in (child, *child) if self._aliases else ():
                        element.tag = self._aliases.get(element.tag, element.tag)
                    if child.tag == tag:
                        yield child
                del root[completed]

    def _feed(
        self,
        parser: XMLParserType,
        chunk_bytes: int,
        start: int = 0,
        end: int = END_OF_FILE,
    ) -> Iterator[bool]:
        """Parse a byte range as a document, yielding False after each chunk and True at the end.

        A missing or malformed file sets ``problem`` and stops the iteration.
        """
        offset_shift, self.problem = self._shift(start), None
        try:
            with self._open() as stream:
                self._size = stream.seek(0, SEEK_END)
                parser.Parse(self._head if start else b"", False)
                stream.seek(min(start, self._size))
                for offset in range(start, min(end, self._size), chunk_bytes):
                    parser.Parse(
                        stream.read(
                            min(chunk_bytes, end - offset, self._size - offset)
                        ),
                        False,
                    )
                    yield False
            parser.Parse(
                self._encoded(f"</{self._written_root}>") if end < self._size else b"",
                True,
            )
            yield True
        except FileNotFoundError:
            self.problem = "missing", "the file was not downloaded"
        except ExpatError as error:
            self._damaged_at = max(0, parser.ErrorByteIndex + offset_shift)
            self.problem = (
                "malformed",
                f"{ErrorString(error.code)} at byte {self._damaged_at}",
            )
        except (LookupError, ValueError) as error:
            self.problem = "malformed", str(error)

    def _shift(self, start: int) -> int:
        """Return the delta that converts parser offsets to file offsets when parsing begins at ``start``."""
        return start - len(self._head) if start else 0

    @cached_property
    def _head(self) -> bytes:
        """The file header: all bytes up to the end of the root start tag."""
        offsets: list[int] = []

        def on_root_start(*_: Any) -> None:
            parser.StartElementHandler = None
            parser.DefaultHandler = lambda _: offsets.append(parser.CurrentByteIndex)

        parser = ParserCreate(self._encoding)
        parser.StartElementHandler = on_root_start
        for _ in self._feed(parser, HEAD_BYTES):
            if offsets:
                break
        with self._open() as stream:
            return stream.read(offsets[0] if offsets else 0)

    def _encoded(self, markup: str) -> bytes:
        """Encode markup to match the file. Only UTF-16 differs, and it is detected from the header's final ``>``."""
        utf16_codecs = (
            codec
            for codec in ("utf-16-le", "utf-16-be")
            if self._head.endswith(">".encode(codec))
        )
        return markup.encode(next(utf16_codecs, "utf-8"))

    def _find_start_tag(self, tag: str, low: int, high: int) -> int | None:
        names = [
            tag,
            *(alias for alias, canonical in self._aliases.items() if canonical == tag),
        ]
        start_tags = [
            self._encoded(f"<{name}{delimiter}")
            for name in names
            for delimiter in f"{XML_WHITESPACE}/>"
        ]
        pattern = re.compile(b"|".join(map(re.escape, start_tags)))
        overlap = max(map(len, start_tags))
        with self._open() as stream:
            for offset in range(low, min(high, self._size), SEARCH_BYTES):
                stream.seek(offset)
                if match := pattern.search(stream.read(SEARCH_BYTES + overlap)):
                    return (
                        offset + match.start()
                        if offset + match.start() < high
                        else None
                    )
        return None


def get_direct_text(element: Element) -> str | None:
    """Return an element's direct text content, untrimmed, or None if it is empty or only whitespace."""
    text = element.text or ""
    if len(element):
        text += "".join([child.tail for child in element if child.tail])
    return text if text.strip(XML_WHITESPACE) else None


def to_document(record: Element, shape: Shape) -> tuple[str, list[str]]:
    """Return a record's fields that are in ``shape`` as JSON, along with the locators of those that are not."""
    unknown_locators: list[str] = []

    def to_dict(element: Element, element_shape: Shape, locator: str) -> dict:
        fields: dict = {TEXT_KEY: text} if (text := get_direct_text(element)) else {}
        for name, value in element.items():
            if (key := "@" + name) in element_shape:
                fields[key] = value
            else:
                unknown_locators.append(locator + key)
        for child in element:
            if (tag := child.tag) in element_shape:
                siblings = fields.setdefault(tag, [])
                siblings.append(
                    to_dict(
                        child, element_shape[tag], f"{locator}{tag}[{len(siblings)}]/"
                    )
                )
            else:
                unknown_locators.append(locator + tag)
        return fields

    return (
        json.dumps(
            to_dict(record, shape, ""), ensure_ascii=False, check_circular=False
        ),
        unknown_locators,
    )


def to_elements(record: Element) -> list[tuple]:
    """Flatten a record to (node, locator, lineage, attributes, direct text, head, tail) tuples in document order."""
    elements: list[tuple] = []
    stack = [(record, record.tag, "", [])]
    while stack:
        element, node, locator, ancestors = stack.pop()
        lineage = [*ancestors, len(elements)]
        tail = element.tail if ancestors else None
        elements.append(
            (
                node,
                locator,
                lineage,
                element.items(),
                get_direct_text(element),
                element.text,
                tail,
            )
        )
        tag_counts: Counter[str] = Counter()
        children = []
        for child in element:
            children.append(
                (
                    child,
                    f"{node}/{child.tag}",
                    f"{locator}{child.tag}[{tag_counts[child.tag]}]/",
                    lineage,
                )
            )
            tag_counts[child.tag] += 1
        stack += reversed(children)
    return elements
