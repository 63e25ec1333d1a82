"""Input splits for reading a dump: ordinary files are read whole, and large ones through an index of record offsets.

The index is built without any task reading a whole file. The file is split into equal byte ranges. Each range's task
guesses the offset of its first record, then validates and counts records up to the first record of a later range. A
guess is confirmed when the previous range ended at exactly that offset. The few ranges with a wrong guess, such as one
inside a commented-out record, are rescanned from the correct offset.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Mapping
from functools import cache, partial
from itertools import accumulate, islice
from typing import Any, BinaryIO, NamedTuple
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aidloom.functions.sql import struct_of
from aidloom.kinds import KINDS
from aidloom.runtime.files import open_folder, safe_join_path
from aidloom.runtime.scratch import steps
from aidloom.sources.xml_reader import END_OF_FILE, Shape, RecordSpan, XmlFile

# Columns that specify where and how to read a part. They are dropped from the output rows.
READER_INPUT_COLUMNS = ("content", "location", "encoding", "bytes", "indexed")
ROWS_PER_BATCH = 256

_ROOT_TAGS = {kind.name: kind.root_tag for kind in KINDS}
_RECORD_TAGS = {kind.root_tag: kind.record_tag for kind in KINDS}
_SCAN_SCHEMA = "start BIGINT, end BIGINT, records BIGINT, problem ARRAY<STRING>"
_NO_OFFSET = -1

# Record shapes, keyed by (filetype, legacy flag).
Shapes = Mapping[tuple[str | None, bool], Shape]


class FilePart(NamedTuple):
    """An opened file, its input ``row`` and the row's ``index`` in the batch. ``row["indexed"]`` may select a range."""

    index: int
    row: dict[str, Any]
    file: XmlFile

    @property
    def is_first(self) -> bool:
        """Whether this is the file's first or only part, which reports file-level results."""
        return not self.row.get("indexed") or self.row["indexed"]["start"] == 0

    def shape(self, shapes: Shapes) -> Shape | None:
        """Return the record shape, or None if there is none or the root tag doesn't match the filetype."""
        filetype = self.row["filetype"]
        return (
            shapes.get((filetype, self.file.legacy))
            if self.file.root == _ROOT_TAGS.get(filetype)
            else None
        )

    def records(
        self, shapes: Shapes, convert: Callable[[Element, Shape], Any]
    ) -> Iterator[tuple[int, Any]]:
        """Iterate over (position in file, converted record) pairs, if the file is readable and has a shape."""
        shape = self.shape(shapes)
        indexed = self.row.get("indexed")
        if indexed and not indexed["problem"] and self.file.problem:
            raise RuntimeError(
                f"A file changed while it was read: {self.row['path']} is now {self.file.problem[0]}"
            )
        if shape is None or (indexed and indexed["problem"]):
            return iter(())
        span = (
            RecordSpan(*(indexed[name] for name in RecordSpan._fields))
            if indexed
            else None
        )
        records = self.file.records(
            _RECORD_TAGS[self.file.root], lambda record: convert(record, shape), span
        )
        return enumerate(records, indexed["first_pos"] if indexed else 0)

    def single_spans(self) -> Iterator[tuple[int, RecordSpan]]:
        """Yield (position in file, span) for each record, if the file is readable."""
        indexed = self.row.get("indexed") or {
            "start": 0,
            "end": END_OF_FILE,
            "first_pos": 0,
            "problem": None,
        }
        if (
            self.file.root
            and self.file.root == _ROOT_TAGS.get(self.row["filetype"])
            and not indexed["problem"]
        ):
            spans = self.file.single_spans(
                _RECORD_TAGS[self.file.root], indexed["start"], indexed["end"]
            )
            yield from zip(
                accumulate(
                    (span.records for span in spans), initial=indexed["first_pos"]
                ),
                spans,
            )

    def verdict(self, record_count: int | None = None) -> tuple:
        """Return (status, reason, root, version, legacy, record count), scanning the file if the count is unknown."""
        file, filetype = self.file, self.row["filetype"]
        if indexed := self.row.get("indexed"):
            record_count = indexed["file_records"]
        elif record_count is None and (span := file.scan(_RECORD_TAGS.get(file.root))):
            record_count = span.records
        if problem := indexed["problem"] if indexed else file.problem:
            return *problem, None, None, None, 0
        if file.root != _ROOT_TAGS.get(filetype):
            return (
                "wrong_root",
                f"root <{file.root}> does not fit filetype {filetype}",
                file.root,
                None,
                None,
                0,
            )
        return "ok", None, file.root, file.version, file.legacy, record_count


def read_parts(
    parts: DataFrame,
    aliases: Mapping[str, str],
    to_rows: Callable[[Iterator[FilePart]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Open each batch of parts, apply ``to_rows`` and return the passthrough columns plus those in ``schema``.

    Each row from ``to_rows`` must start with a `FilePart.index`, which identifies its input row. A part's bytes come
    from ``content`` or from its ``location``: a ``folder`` URI and a ``path`` relative to it.
    """
    passthrough_schema = StructType(
        [field for field in parts.schema if field.name not in READER_INPUT_COLUMNS]
    )
    added_schema = StructType.fromDDL(schema)
    passthrough_names = passthrough_schema.names
    arrow_schema = to_arrow_schema(added_schema)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = to_rows(_open_parts(batch, aliases))
            while chunk := list(islice(rows, ROWS_PER_BATCH)):
                indexes, *columns = zip(*chunk)
                arrays = batch.select(passthrough_names).take(list(indexes)).columns
                arrays += [
                    pa.array(values, field.type)
                    for values, field in zip(columns, arrow_schema)
                ]
                yield from pa.table(
                    arrays, names=passthrough_names + arrow_schema.names
                ).to_batches()

    return parts.mapInArrow(
        read_batches, StructType([*passthrough_schema, *added_schema]).toNullable()
    )


def index_records(
    files: DataFrame, aliases: Mapping[str, str], range_bytes: int, num_tasks: int
) -> DataFrame:
    """Split files with a ``location`` into record-aligned ranges, as rows of ``path``, ``bytes`` and ``indexed``.

    ``indexed`` holds the `RecordSpan` fields, the position of the range's first record (``first_pos``), and the
    file-level ``file_records`` and ``problem``. A file with a problem produces a single row. The last range extends to
    the actual end of the file, regardless of the input ``bytes``.
    """
    pending = files.selectExpr(
        "*", f"explode(sequence(0L, bytes - 1, {range_bytes}L)) AS low"
    ).selectExpr(
        "path",
        "struct(location, encoding) AS file",
        "bytes AS file_bytes",
        "low",
        f"IF(low + {range_bytes} < bytes, low + {range_bytes}, {END_OF_FILE}) AS high",
        "IF(low = 0, 0L, NULL) AS due",
    )
    window_prefix = (
        "PARTITION BY path ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    over_preceding = f"OVER ({window_prefix} 1 PRECEDING)"
    over_file = f"OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    # A range can't be verified yet if it follows a malformed range or one that is waiting to be rescanned.
    needs_rescan = "(due >= low AND NOT start <=> IF(due < high, due, NULL)) <=> true"
    with steps(files.sparkSession, "index") as stages:
        ranges, num_pending = None, num_tasks
        while num_pending:
            repartitioned = pending.repartition(min(num_tasks, num_pending)).select(
                "*", "file.*"
            )
            scanned = read_parts(
                repartitioned, aliases, lambda parts: map(_scan, parts), _SCAN_SCHEMA
            )
            combined = (
                scanned
                if ranges is None
                else scanned.unionByName(ranges.where(f"NOT {needs_rescan}"))
            )
            with_expected_start = combined.selectExpr(
                "* EXCEPT (due)", f"max(end) {over_preceding} AS due"
            )
            ranges, num_pending = stages.measure(
                with_expected_start, f"count_if({needs_rescan})", replacing=ranges
            )
            pending = ranges.where(needs_rescan).select(pending.columns)

    index_fields = {name: name for name in RecordSpan._fields} | {
        "first_pos": f"coalesce(sum(records) {over_preceding}, 0)",
        "file_records": f"sum(records) {over_file}",
        "problem": f"first(problem, true) {over_file}",
    }
    size_expr = "greatest(least(end, file_bytes) - start, 0) AS bytes"
    index_df = ranges.where("start IS NOT NULL").selectExpr(
        "path", size_expr, f"{struct_of(index_fields)} AS indexed"
    )
    return index_df.where("indexed.start = 0 OR indexed.problem IS NULL")


def _scan(part: FilePart) -> tuple:
    """Scan the span that starts in a range, from the expected offset (``due``) if known, or else from a guessed one.

    A file with an unknown root has no records but must still be validated, so it is split on its first child's tag.
    """
    file, (low, high, expected_start) = part.file, (
        part.row[name] for name in ("low", "high", "due")
    )
    tag = _RECORD_TAGS.get(file.root) or file.first_child()
    if expected_start is not None and expected_start < high:
        return (
            part.index,
            *(file.scan(tag, expected_start, high) or (expected_start, _NO_OFFSET, 0)),
            file.problem,
        )
    guessed_span = (
        file.guess(tag, low, high)
        if expected_start is None and tag and not file.problem
        else None
    )
    return part.index, *(guessed_span or (None, None, 0)), None


def _open_content(content: bytes | None) -> BinaryIO:
    if content is None:
        raise FileNotFoundError
    return io.BytesIO(content)


def _open_parts(
    batch: pa.RecordBatch, aliases: Mapping[str, str]
) -> Iterator[FilePart]:
    open_folder_cached = cache(open_folder)
    for index in range(len(batch)):
        (row,) = batch.slice(index, 1).to_pylist()
        if location := row.get("location"):
            filesystem, root = open_folder_cached(location["folder"])
            open_file = partial(
                filesystem.open_input_file, safe_join_path(root, location["path"])
            )
        else:
            open_file = partial(_open_content, row["content"])
        yield FilePart(index, row, XmlFile(open_file, row.get("encoding"), aliases))
