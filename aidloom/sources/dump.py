"""Reader for the XML dump, which has one file per dataset and one folder per publisher.

Reads are driven by the *registry*, a table with one row per file, and each task opens the files listed in its own
partition. Sampling and skipping processed files are therefore small joins on the registry that never shuffle file
content. The selected files are then partitioned by size, with large files split into byte ranges.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from aidloom.functions import lineage
from aidloom.functions.sql import (
    NULL_STRING,
    literal,
    literal_list,
    struct_of,
    translate,
)
from aidloom.kinds import KINDS, TAG_STEM, RecordKind, tag_aliases
from aidloom.operators import skew
from aidloom.operators.grouping import measure
from aidloom.runtime.files import (
    exists,
    qualify_path,
    qualify_uri,
    list_files,
    with_file_status,
    write_files,
)
from aidloom.runtime.scratch import new_scratch_path, stage, stage_and_observe
from aidloom.runtime.sizing import ensure_min_parallelism, compute_task_count
from aidloom.sources.parts import FilePart, Shapes, index_records, read_parts
from aidloom.sources.standard import Node
from aidloom.sources.xml_reader import HELD_BYTES, Shape, to_document, to_elements

REGISTRY_SCHEMA = "path STRING, filetype STRING, encoding STRING, bytes BIGINT"
ATTRIBUTES_TYPE = "ARRAY<STRUCT<name: STRING, value: STRING>>"
ELEMENT_TYPE = f"""STRUCT<
    node: STRING, locator: STRING, lineage: ARRAY<INT>, attributes: {ATTRIBUTES_TYPE},
    text: STRING, head: STRING, tail: STRING>"""

LEAST_XML_BYTES_PER_TASK = 1 << 20
MOST_XML_BYTES_PER_TASK = 512 << 20
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
OPENING_BYTES = 1 << 10

_PARSE_STATUS_SCHEMA = "status STRING, reason STRING, root STRING, version STRING, legacy BOOLEAN, records BIGINT"

NodeTrees = Mapping[RecordKind, Node]


@dataclass(frozen=True)
class Dump:
    """A collection of XML datasets to read.

    ``files`` lists each file's ``path`` and ``filetype``. If ``folder`` is set, the XML is stored under it and
    ``files`` follows `REGISTRY_SCHEMA`; otherwise the XML is inline in a ``content`` column. Extra columns are passed
    through to the rows read from each file. ``tag_stem`` is the prefix of the root, record and identifier tags. Inline
    content that must be staged as files is written under ``scratch``, which defaults to the session's scratch space.
    If ``chosen`` is set, only the byte ranges of those records are read.
    """

    files: DataFrame
    folder: str | None = None
    tag_stem: str = TAG_STEM
    scratch: str | None = None
    chosen: DataFrame | None = None

    @classmethod
    def open(cls, spark: SparkSession, folder: str, tag_stem: str = TAG_STEM) -> Dump:
        """Open the files at ``folder/data/<publisher>/<file>`` listed in the Parquet table ``folder/registry``.

        If there is no registry, list the files and infer each filetype from the root element.
        """
        if exists(spark, f"{folder}/registry"):
            return cls(
                spark.read.schema(REGISTRY_SCHEMA).parquet(f"{folder}/registry"),
                folder,
                tag_stem,
            )
        listing_df = list_files(spark, f"{folder}/data").selectExpr(
            "concat('data/', path) AS path", "bytes AS size"
        )
        staged_df, num_files = stage_and_observe(listing_df, "listing", "count(*)")
        locations_df = _with_location(staged_df, folder).repartition(
            _task_count(spark, num_files * OPENING_BYTES)
        )
        roots_df = read_parts(
            locations_df, tag_aliases(tag_stem), _extract_root_rows, "root STRING"
        )
        filetype_expr = translate("root", {kind.root_tag: kind.name for kind in KINDS})
        registry_df = roots_df.selectExpr(
            "path",
            f"{filetype_expr} AS filetype",
            f"{NULL_STRING} AS encoding",
            "size AS bytes",
        )
        return cls(stage(registry_df, "registry"), folder, tag_stem)

    @classmethod
    def unpack(cls, files: DataFrame, folder: str, tag_stem: str = TAG_STEM) -> Dump:
        """Write a table of downloaded files (``path``, ``filetype``, ``content``) to a new folder and open it."""
        return cls(
            write_files(
                _encode_content(files).drop("bytes"), folder, f"{folder}/registry"
            ),
            folder,
            tag_stem,
        )

    def through_hadoop(self) -> Dump:
        """Read the folder with Spark's ``binaryFile`` source, for storage or credentials only available to Hadoop.

        This lists all files and shuffles their content. Spark skips empty files and those whose names start with
        ``_`` or ``.``, so they are reported as missing.
        """
        spark = self.files.sparkSession
        root = qualify_path(spark, self.folder)
        binary_df = spark.read.load(
            f"{root}/data", "binaryFile", recursiveFileLookup=True
        )
        contents_df = binary_df.selectExpr(
            f"substring(path, {len(root) + 2}) AS path", "content"
        )
        return replace(
            self, files=contents_df.join(self.files, "path", "right"), folder=None
        )

    def with_files(self, files: DataFrame) -> Dump:
        """Return a copy with ``files`` replaced, for example by a subset or a version with extra columns."""
        return replace(self, files=files)

    def where(self, condition: str) -> Dump:
        """Filter the files by a SQL condition."""
        return self.with_files(self.files.where(condition))

    def sample(self, size: int | None) -> Dump:
        """Select the first ``size`` files by path, including unreadable ones, or all files if ``size`` is ``None``."""
        if size is None:
            return self
        return self.joined(
            self.files.select("path").orderBy("path").limit(size), size, "left_semi"
        )

    def joined(self, rows: DataFrame, count: int, how: str = "inner") -> Dump:
        """Join the files on ``path`` to a DataFrame of at most ``count`` rows, without shuffling file content.

        A small DataFrame is broadcast. For a larger one, any inline content is first unpacked to files, so that only
        the registry is joined.
        """
        if count <= skew.MAX_BATCH_KEYS:
            return self.with_files(self.files.join(broadcast(rows), "path", how))
        dump = self if self.folder else self._unpacked(self.files)
        return dump.with_files(dump.files.join(rows, "path", how))

    def is_within(self, max_bytes: int) -> bool:
        """Return whether all file sizes are known and the total read cost is at most ``max_bytes``."""
        xml_bytes, _, _, num_missing_sizes = self._sizes
        return xml_bytes <= max_bytes and not num_missing_sizes

    def identity(self) -> DataFrame:
        """Return rows for change detection. A folder uses file size and modification time, so no file is opened."""
        return with_file_status(self.files, self.folder) if self.folder else self.files

    def inspect(self) -> DataFrame:
        """Return one row per file with ``status``, ``reason``, ``root``, ``version``, ``legacy`` and ``records``.

        The status is ``missing``, ``malformed``, ``wrong_root`` or ``ok``. Only ``ok`` files have records.
        """

        def extract_status_rows(parts: Iterator[FilePart]) -> Iterator[tuple]:
            return ((part.index, *part.verdict()) for part in parts if part.is_first)

        return self._read(extract_status_rows, _PARSE_STATUS_SCHEMA)

    def record_index(self) -> DataFrame:
        """Index the records of readable files by ``path``, ``pos``, ``start`` and ``bytes`` up to the next record.

        ``records`` is 1 unless an XML entity expands to several. Persist the index to fetch records with `only`.
        """

        def extract_index_rows(parts: Iterator[FilePart]) -> Iterator[tuple]:
            for part in parts:
                for pos, (start, end, num_records) in part.single_spans():
                    yield part.index, pos, start, end - start, num_records

        index_df = self._read(
            extract_index_rows, "pos INT, start BIGINT, bytes BIGINT, records INT"
        )
        return index_df.select("path", "pos", "start", "bytes", "records")

    def only(self, entries: DataFrame) -> Dump:
        """Restrict a folder to the given `record_index` entries, which `documents` and `elements` read by range."""
        if not self.folder:
            raise ValueError("Only files can be read by range; unpack the table first")
        return replace(self, chosen=entries)

    def documents(
        self, current: NodeTrees, legacy: NodeTrees, list_unread: bool = False
    ) -> DataFrame:
        """Return one row per record in readable files: ``version``, ``legacy``, ``pos``, ``document`` and ``unread``.

        Each file is parsed with the schema tree for its kind and version, and skipped if there is none. ``document``
        holds the raw values of the fields in that tree. With ``list_unread``, ``unread`` lists the locations of any
        content outside the tree, for non-legacy records only.
        """
        shapes = _build_shapes(current, legacy)

        def extract_document_rows(parts: Iterator[FilePart]) -> Iterator[tuple]:
            for part in parts:
                version = part.file.version
                is_legacy = part.file.legacy
                for pos, (document, unread) in part.records(shapes, to_document):
                    yield part.index, version, is_legacy, pos, document, (
                        unread if list_unread and not is_legacy else []
                    )

        return self._read(
            extract_document_rows,
            "version STRING, legacy BOOLEAN, pos INT, document STRING, unread ARRAY<STRING>",
            shapes,
        )

    def elements(
        self, current: NodeTrees, legacy: NodeTrees, only_with_unread: bool = False
    ) -> DataFrame:
        """Like `documents`, but return ``legacy``, ``root_attributes``, ``pos`` and a flat array of all ``elements``.

        Elements are in document order, starting with the record element. ``lineage`` holds the array positions of an
        element's ancestors and itself; ``head`` and ``tail`` are the text before its first child and after its end tag.
        ``only_with_unread`` skips records that have no content outside their schema tree.
        """
        shapes = _build_shapes(current, legacy)

        def convert_record(record: Element, shape: Shape) -> list[tuple] | None:
            return (
                to_elements(record)
                if not only_with_unread or to_document(record, shape)[1]
                else None
            )

        def extract_element_rows(parts: Iterator[FilePart]) -> Iterator[tuple]:
            for part in parts:
                for pos, elements in part.records(shapes, convert_record):
                    if elements:
                        yield part.index, part.file.legacy, list(
                            part.file.attributes.items()
                        ), pos, elements

        schema = f"legacy BOOLEAN, root_attributes {ATTRIBUTES_TYPE}, pos INT, elements ARRAY<{ELEMENT_TYPE}>"
        return self._read(extract_element_rows, schema, shapes)

    def parse(
        self, current: NodeTrees, legacy: NodeTrees, with_elements: bool = False
    ) -> DataFrame:
        """Return the rows of both `inspect` and `documents` in a single pass. Only file-level rows have a ``status``.

        ``with_elements`` adds the `elements` of records with unread content. Record ids can be assigned without a
        shuffle: ``after_lead`` is a record's offset from the first record of the file ``lead``. Tasks read a folder in
        id order, so there is roughly one lead file per task. With inline content, every file is its own lead, so a
        table with too many files to broadcast is unpacked first.
        """
        if not self.folder and self._sizes.files > skew.MAX_BATCH_KEYS:
            return self._unpacked(self.files).parse(current, legacy, with_elements)
        shapes = _build_shapes(current, legacy)
        is_sorted = bool(self.folder)

        def convert_record(record: Element, shape: Shape) -> tuple:
            document, unread = to_document(record, shape)
            return (
                document,
                unread,
                to_elements(record) if with_elements and unread else None,
            )

        def extract_rows(parts: Iterator[FilePart]) -> Iterator[tuple]:
            previous_group_key = None
            lead_path = None
            lead_offset = 0
            for part in parts:
                file = part.file
                num_records = None if part.shape(shapes) is None else 0
                group_key = part.row["filetype"] if is_sorted else part.index
                for pos, (document, unread, elements) in part.records(
                    shapes, convert_record
                ):
                    is_lead = group_key != previous_group_key
                    previous_group_key = group_key
                    num_records = num_records + 1
                    lead_path, lead_offset = (
                        (part.row["path"], pos)
                        if is_lead
                        else (lead_path, lead_offset + 1)
                    )
                    record_fields = document, [] if file.legacy else unread, elements
                    file_fields = None, None, None, file.version, file.legacy, None
                    yield part.index, *file_fields, pos, is_lead, lead_path, lead_offset, *record_fields
                if part.is_first:
                    yield part.index, *part.verdict(num_records), *[None] * 7

        schema = f"""
            {_PARSE_STATUS_SCHEMA}, pos INT, is_lead BOOLEAN, lead STRING, after_lead BIGINT,
            document STRING, unread ARRAY<STRING>, elements ARRAY<{ELEMENT_TYPE}>"""
        return self._read(extract_rows, schema)

    @cached_property
    def parts(self) -> DataFrame:
        """The input splits, partitioned across tasks: one row per small file and per byte range of a large file."""
        if self.chosen is not None:
            return self._chosen_parts()
        xml_bytes, max_file_bytes, _, num_missing_sizes = self._sizes
        if num_missing_sizes:
            return self.with_files(
                stage(
                    with_file_status(self.files, self.folder).drop("modified"), "sizes"
                )
            ).parts
        num_tasks = _task_count(self.files.sparkSession, xml_bytes)
        range_bytes = min(
            HELD_BYTES, max(LEAST_XML_BYTES_PER_TASK, xml_bytes // (2 * num_tasks))
        )
        if not self.folder:
            return self._parts_of_table(
                f"length(content) > {range_bytes}"
                if max_file_bytes > range_bytes
                else None
            )

        parts_df = _with_location(self.files, self.folder)
        if max_file_bytes > range_bytes:
            large_files_df = parts_df.where(f"bytes > {range_bytes}")
            ranges_df = large_files_df.drop("bytes").join(
                index_records(large_files_df, self._aliases, range_bytes, num_tasks),
                "path",
            )
            parts_df = parts_df.where(f"bytes <= {range_bytes}").unionByName(
                ranges_df, allowMissingColumns=True
            )
        start_expr = (
            "coalesce(indexed.start, 0)" if max_file_bytes > range_bytes else "0"
        )
        sort_key_expr = f"struct(filetype, {', '.join(lineage.RECORD_SORT_KEYS)}, {start_expr}) AS _place"
        size_expr = f"(bytes + IF({start_expr} = 0, {OPENING_BYTES}, 0))"
        offsets_df = skew.with_running_totals(
            parts_df.selectExpr("*", "0 AS _all", sort_key_expr),
            ["_all"],
            ["_place"],
            {"_end": size_expr},
        )
        partition_id = expr(
            f"int(least((_end - {size_expr} / 2) / {xml_bytes} * {num_tasks}, {num_tasks - 1}))"
        )
        return (
            offsets_df.repartitionById(num_tasks, partition_id)
            .sortWithinPartitions("_end")
            .drop("_all", "_place", "_end")
        )

    def _chosen_parts(self) -> DataFrame:
        range_fields = {
            "start": "start",
            "end": "start + bytes",
            "records": "records",
            "first_pos": "pos",
            "problem": NULL_STRING,
        }
        entries_df = self.chosen.selectExpr(
            "path", f"{struct_of(range_fields)} AS indexed"
        )
        parts_df = skew.join_lookup(
            entries_df, _with_location(self.files, self.folder), "path", "indexed.start"
        )
        (xml_bytes,) = measure(
            self.chosen, [f"coalesce(sum(bytes + {OPENING_BYTES}), 0)"]
        )
        return parts_df.where("location IS NOT NULL").repartition(
            _task_count(parts_df.sparkSession, xml_bytes)
        )

    def _parts_of_table(self, large_file_condition: str | None) -> DataFrame:
        """Split inline content, staging large values as files so they can be read by range. Paths may be duplicated."""
        if not large_file_condition:
            return _encode_content(ensure_min_parallelism(self.files))
        files_df = _encode_content(self.files)
        large_files_df = files_df.where(large_file_condition).selectExpr(
            "* EXCEPT (path)", "path AS _given_path", "uuid() AS path"
        )
        ranges_df = (
            self._unpacked(large_files_df)
            .parts.drop("path")
            .withColumnRenamed("_given_path", "path")
        )
        return ensure_min_parallelism(
            files_df.where(f"NOT ({large_file_condition}) <=> true")
        ).unionByName(ranges_df, allowMissingColumns=True)

    @cached_property
    def _sizes(self) -> Row:
        if self.files.isStreaming:
            return Row(xml_bytes=1, largest=0, files=0, unsized=0)
        size_expr = "bytes" if self.folder else "coalesce(octet_length(content), 0L)"
        agg_exprs = (
            f"coalesce(sum({size_expr} + {OPENING_BYTES}), 1)",
            f"coalesce(max({size_expr}), 0)",
        )
        return measure(
            self.files,
            [*agg_exprs, "count(*) AS files", f"count_if({size_expr} IS NULL)"],
        )

    @property
    def _aliases(self) -> dict[str, str]:
        return tag_aliases(self.tag_stem)

    def _unpacked(self, files: DataFrame) -> Dump:
        staging_dir = (
            f"{self.scratch}/dump-{uuid.uuid4().hex}"
            if self.scratch
            else new_scratch_path(files.sparkSession, "dump")
        )
        return self.unpack(files, staging_dir, self.tag_stem)

    def _read(
        self,
        extract_rows: Callable[[Iterator[FilePart]], Iterator[tuple]],
        schema: str,
        shapes: Shapes | None = None,
    ) -> DataFrame:
        """Read all parts or, if ``shapes`` is given, only those whose filetype has a shape."""
        filetype_filter = (
            "true"
            if shapes is None
            else f"filetype IN ({literal_list([None, *(name for name, _ in shapes)])})"
        )
        return read_parts(
            self.parts.where(filetype_filter), self._aliases, extract_rows, schema
        )


def _task_count(spark: SparkSession, xml_bytes: int) -> int:
    return compute_task_count(
        spark, xml_bytes, LEAST_XML_BYTES_PER_TASK, MOST_XML_BYTES_PER_TASK
    )


def _with_location(files: DataFrame, folder: str) -> DataFrame:
    location_fields = {
        "folder": literal(qualify_uri(files.sparkSession, folder)),
        "path": "path",
    }
    return files.selectExpr("*", f"{struct_of(location_fields)} AS location")


def _encode_content(files: DataFrame) -> DataFrame:
    """Ensure ``content`` is binary. Decoded text is marked as UTF-8, since its declared encoding no longer applies."""
    if dict(files.dtypes)["content"] != "binary":
        return files.withColumns(
            {"content": col("content").cast("binary"), "encoding": lit("utf-8")}
        )
    return (
        files
        if "encoding" in files.columns
        else files.selectExpr("*", f"{NULL_STRING} AS encoding")
    )


def _extract_root_rows(parts: Iterator[FilePart]) -> Iterator[tuple]:
    return ((part.index, part.file.root) for part in parts)


def _build_shapes(current: NodeTrees, legacy: NodeTrees) -> Shapes:
    """Convert each schema tree to nested dicts of node names, keyed by ``(filetype, is_legacy)``."""

    def build_shape(node: Node) -> Shape:
        return {child.name: build_shape(child) for child in node.children}

    trees_by_version = {False: current, True: legacy}
    return {
        (kind.name, is_legacy): build_shape(tree)
        for is_legacy, trees in trees_by_version.items()
        for kind, tree in trees.items()
    }
