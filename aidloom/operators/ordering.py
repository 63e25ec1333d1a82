"""Sort the elements of XML records into the order defined by the standard."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from aidloom.functions.sql import (
    array_of,
    bind_variable,
    literal,
    struct_of,
    translate,
    when,
)
from aidloom.kinds import KINDS
from aidloom.sinks.large_files import write_ordered_files
from aidloom.sources.dump import Dump
from aidloom.sources.standard import Standard

_MAX_RANK = 2**31 - 1
_TAG = "substring_index(e.node, '/', -1)"

# XML escapes. Whitespace is escaped where a parser would otherwise normalise it.
_TEXT_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_ATTRIBUTE_ESCAPES = {**_TEXT_ESCAPES, '"': "&quot;", "\t": "&#9;", "\n": "&#10;"}


def _escape_xml(text: str, escapes: Mapping[str, str]) -> str:
    for character, entity in escapes.items():
        text = f"replace({text}, {literal(character)}, {literal(entity)})"
    return text


def _start_tag(tag: str, attributes: str) -> str:
    attribute = f"""concat(' ', a.name, '="', {_escape_xml('a.value', _ATTRIBUTE_ESCAPES)}, '"')"""
    return f"concat_ws('', '<', {tag}, transform({attributes}, a -> {attribute}), '>')"


def _build_markup_tokens(rank_expr: str) -> str:
    """Build SQL for the start and end ``markup`` tokens of all ``elements``.

    Siblings are sorted by ``rank_expr``, evaluated for each element ``e``, and then by source order.
    """
    sort_key = "transform(e.lineage, step -> steps[step])"
    start_markup = f"concat_ws('', {_start_tag(_TAG, 'e.attributes')}, {_escape_xml('e.head', _TEXT_ESCAPES)})"
    end_markup = (
        f"concat_ws('', '</', {_TAG}, '>', {_escape_xml('e.tail', _TEXT_ESCAPES)})"
    )
    start_token = struct_of(
        {
            "key": sort_key,
            "tag": f"IF(size(e.lineage) > 1, {_TAG}, NULL)",
            "markup": start_markup,
        }
    )
    end_token = struct_of(
        {
            "key": f"array_append({sort_key}, {_MAX_RANK << 32})",
            "tag": "string(NULL)",
            "markup": end_markup,
        }
    )
    return bind_variable(
        "steps",
        f"transform(elements, (e, position) -> shiftleft({rank_expr}, 32) + position)",
        f"sort_array(flatten(transform(elements, e -> array({start_token}, {end_token}))))",
    )


def xml_in_source_order() -> str:
    """Build SQL that serialises a record's ``elements`` to XML in source order, without comments."""
    return f"array_join({_build_markup_tokens('0L')}.markup, '')"


def sort_records(dump: Dump, standard: Standard) -> DataFrame:
    """The records of the current files with their sorted ``xml``, its ``outline`` of tags, and whether it ``changed``.

    Same-named elements keep their order. Unknown ones go last, in their own order and with their insides untouched.
    Text between elements moves with the element before it. Each element sorts by the rank and original position of its
    ancestors and itself, so one array sort per record orders every depth at once.
    """
    ranks = {node.path: node.seq for node in standard.nodes() if not node.is_attribute}
    tokens = _build_markup_tokens(
        f"bigint(coalesce({translate('e.node', ranks)}, {_MAX_RANK - 1}))"
    )
    original_tags = f"transform(slice(elements, 2, size(elements)), e -> {_TAG})"
    return (
        dump.elements({kind: standard.record(kind) for kind in KINDS}, legacy={})
        .selectExpr(
            "* EXCEPT (legacy, elements)",
            f"{tokens} AS tokens",
            f"array_join({original_tags}, ' ') AS original",
        )
        .selectExpr(
            "* EXCEPT (tokens, original)",
            "array_join(tokens.markup, '') AS xml",
            "array_join(tokens.tag, ' ') AS outline",
            "outline != original AS changed",
        )
    )


def write_sorted_dump(records: DataFrame, folder: str) -> int:
    """Write the materialised output of `sort_records` as a new dump, with one XML file per dataset that has records.

    Records are shuffled and written individually, so no file is ever held in memory. The root start and end tags are
    emitted with each file's first record. Returns the number of ranges used to write the large files; see
    `write_ordered_files`.
    """
    root_tag = translate("filetype", {kind.name: kind.root_tag for kind in KINDS})
    fragments = {
        "-1": when("pos = 0", _start_tag(root_tag, "root_attributes")),
        "pos": "xml",
        str(_MAX_RANK): when("pos = 0", f"concat('</', {root_tag}, '>')"),
    }
    lines_expr = array_of(
        struct_of({"place": position, "content": f"concat({text}, '\\n')"})
        for position, text in fragments.items()
    )
    lines = records.selectExpr("path", "filetype", f"inline({lines_expr})").where(
        "content IS NOT NULL"
    )
    return write_ordered_files(lines, folder, index=f"{folder}/registry")
