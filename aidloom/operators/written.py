"""Raw records: every element is an array and every value a string, so no data is lost before validation.

An element is a struct of its text (``$``), its attributes (``@name``) and an array for each child tag. Missing values
are null. Upgrading, validation and type casting are expressions over this form, generated from the standard's tree,
so records are processed in the task that read them, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from aidloom.functions.names import TEXT_KEY
from aidloom.functions.sql import (
    array_of,
    bind_variable,
    field,
    flat_map,
    joined,
    literal,
    quote,
    struct_of,
)
from aidloom.kinds import ACTIVITY, RecordKind
from aidloom.sources.dump import Dump
from aidloom.sources.standard import Node, outline


def raw_element_type(node: Node) -> str:
    """Return the DDL type of a single raw element."""
    fields = [
        f"{quote(TEXT_KEY)}: STRING",
        *(f"{quote(child.name)}: {field_type(child)}" for child in node.children),
    ]
    return f"STRUCT<{', '.join(fields)}>"


def field_type(node: Node) -> str:
    """Return the DDL type of a node's field in its parent struct."""
    return "STRING" if node.is_attribute else f"ARRAY<{raw_element_type(node)}>"


def parse_document(tree: Node) -> str:
    """Return SQL that parses the ``document`` column of `Dump.documents` into a raw record."""
    return f"from_json(document, {literal(raw_element_type(tree))}, map('mode', 'FAILFAST'))"


def scan_records(
    dump: Dump,
    kind: RecordKind,
    tree: Node,
    legacy: bool = False,
    list_unread: bool = False,
) -> DataFrame:
    """The records of one kind from its current files, or from its legacy ones, as a ``record`` column."""
    current_trees, legacy_trees = ({}, {kind: tree}) if legacy else ({kind: tree}, {})
    documents = dump.documents(current_trees, legacy_trees, list_unread)
    return documents.selectExpr(
        "* EXCEPT (document)", f"{parse_document(tree)} AS record"
    )


def first_text(element: str, tag: str) -> str:
    """Return SQL for the text of an element's first child with the given tag."""
    return field(f"{field(element, tag)}[0]", TEXT_KEY)


def scan_activity_headers(dump: Dump, legacy_only: bool = False) -> DataFrame:
    """Read the ``identifier``, ``updated`` time and ``transactions`` count of each activity that has an identifier.

    These fields have the same format in all versions, so nothing else is read and no upgrade is needed.
    """
    tree = outline(
        ACTIVITY.record_tag,
        [ACTIVITY.identifier_tag, "@last-updated-datetime", "transaction"],
    )
    documents = dump.documents(
        {} if legacy_only else {ACTIVITY: tree}, {ACTIVITY: tree}
    )
    header_fields = {
        "identifier": first_text("record", ACTIVITY.identifier_tag),
        "updated": field("record", "@last-updated-datetime"),
        "transactions": "coalesce(array_size(record.transaction), 0)",
    }
    header_expr = f"inline(array({bind_variable('record', parse_document(tree), struct_of(header_fields))}))"
    return documents.selectExpr("* EXCEPT (document, unread)", header_expr).where(
        "identifier IS NOT NULL"
    )


@dataclass(frozen=True)
class ElementRef:
    """An element's node and the SQL that references it within the nested lambdas that traverse a record."""

    node: Node
    element: str
    steps: str = ""
    indexes: tuple[str, ...] = ()

    def get(self, name: str) -> str:
        """Return SQL for the element's text, an attribute or a child array."""
        return field(self.element, name)

    def enter(self, child: Node) -> ElementRef:
        """Return a reference to an item of a child array."""
        steps = f"{self.steps}/{child.name}[%d]".lstrip("/")
        return ElementRef(
            child, f"e{child.depth}", steps, (*self.indexes, f"i{child.depth}")
        )

    def locator(self, name: str = "", template: str = "{}") -> str:
        """Return SQL for the path of the element or one of its fields, e.g. ``transaction[2]/value[0]/@currency``."""
        pattern = literal(template.format(f"{self.steps}/{name}".strip("/")))
        return (
            f"format_string({', '.join([pattern, *self.indexes])})"
            if self.indexes
            else pattern
        )

    def values(self) -> Iterator[tuple[Node, str, str]]:
        """Yield the node, locator name and SQL for the element's text, if it allows text, and for each attribute."""
        if self.node.holds_text:
            yield self.node, "", self.get(TEXT_KEY)
        for child in self.node.children:
            if child.is_attribute:
                yield child, child.name, self.get(child.name)

    def inner_places(self) -> Iterator[tuple[str, ElementRef]]:
        """Yield the SQL for each child array and a reference to its items."""
        for child in self.node.children:
            if not child.is_attribute:
                yield self.get(child.name), self.enter(child)


def flat_map_elements(
    record: str, tree: Node, build_rows: Callable[[ElementRef], list[str]]
) -> str | None:
    """Return SQL for an array of the structs ``build_rows`` produces for each element, or ``None`` if there are none."""

    def visit(ref: ElementRef) -> str | None:
        arrays = [array_of(rows)] if (rows := build_rows(ref)) else []
        for items, child_ref in ref.inner_places():
            if child_rows := visit(child_ref):
                arrays.append(
                    flat_map(
                        items, child_ref.element, child_ref.indexes[-1], child_rows
                    )
                )
        return joined(arrays) if arrays else None

    return visit(ElementRef(tree, record))


def extract_node_values(
    record: str, tree: Node, predicate: Callable[[Node], bool] = lambda node: True
) -> str:
    """Return SQL for an array of ``node``, ``locator`` and ``value`` for each element's matching text and attributes."""

    def build_rows(ref: ElementRef) -> list[str]:
        return [
            struct_of(
                {
                    "node": literal(node.path),
                    "locator": ref.locator(name),
                    "value": value,
                }
            )
            for node, name, value in ref.values()
            if predicate(node)
        ]

    return flat_map_elements(record, tree, build_rows) or array_of(
        [], "STRUCT<node: STRING, locator: STRING, value: STRING>"
    )
