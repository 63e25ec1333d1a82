"""Queries that upgrade legacy records and return one row per resulting value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidloom.functions.lists import LANGUAGE, NARRATIVE
from aidloom.functions.names import TEXT_KEY
from aidloom.functions.sql import bind_variable, literal, struct_of
from aidloom.kinds import ACTIVITY, KINDS, ORGANISATION, RecordKind
from aidloom.operators.upgrade import LEGACY_CODES, RecordUpgrade, remap_code
from aidloom.operators.written import (
    ElementRef,
    flat_map_elements,
    scan_records,
    extract_node_values,
)
from aidloom.queries.inputs import Inputs
from aidloom.runtime.session import map_concurrently
from aidloom.sources.dump import Dump
from aidloom.sources.standard import Node, outline

# Parents of the rewritten elements, followed by all text and attribute paths that the activity rewrites produce.
_REWRITE_PARENTS = ("location", "document-link", "crs-add")
_REWRITTEN_TEXTS = (
    "other-identifier/owner-org/narrative",
    "location/point/pos",
    "document-link/title/narrative",
)
_REWRITTEN_ATTRIBUTES = (
    "other-identifier/@ref",
    "other-identifier/@type",
    "other-identifier/owner-org/@ref",
    "location/administrative/@code",
    "location/administrative/@vocabulary",
    "location/administrative/@level",
    "location/point/@srsName",
    "document-link/@url",
    "document-link/@format",
    "document-link/title/narrative/@xml:lang",
    "document-link/category/@code",
    "crs-add/other-flags/@code",
    "crs-add/other-flags/@significance",
)


def _explode_upgraded_records(
    dump: Dump, kind: RecordKind, upgrade: RecordUpgrade, array_expr: str
) -> DataFrame:
    """Explode ``array_expr`` for each upgraded record, bound as ``new``, keeping the record's path and position."""
    records = upgrade.scan(dump, kind).selectExpr(
        "path", "pos", f"{bind_variable('old', 'record', upgrade.apply('old'))} AS up"
    )
    return records.selectExpr(
        "path", "pos", f"inline({bind_variable('new', 'up', array_expr)})"
    )


def _extract_upgraded_values(dump: Dump, kind: RecordKind, tree: Node) -> DataFrame:
    return (
        _explode_upgraded_records(
            dump, kind, RecordUpgrade(tree), extract_node_values("new", tree)
        )
        .where("value IS NOT NULL")
        .drop("node")
    )


def wrap_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the narratives created by wrapping the plain text of legacy elements."""
    inputs = Inputs(spark, data_dir)
    dump = inputs.dump()
    standard = inputs.standard()

    def build_narrative_structs(element: ElementRef) -> list[str]:
        if element.node.name != NARRATIVE:
            return []
        return [
            struct_of(
                {
                    "locator": element.locator(),
                    "lang": element.get(LANGUAGE),
                    "text": element.get(TEXT_KEY),
                }
            )
        ]

    def extract_narratives(kind: RecordKind) -> DataFrame:
        tree = standard.record(kind).pruned(
            lambda node: node.path.endswith(f"/{NARRATIVE}/{LANGUAGE}")
        )
        return _explode_upgraded_records(
            dump,
            kind,
            RecordUpgrade(tree, rewrites={}),
            flat_map_elements("new", tree, build_narrative_structs),
        )

    return DataFrame.union(*map_concurrently(spark, extract_narratives, KINDS))


def remap_legacy_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each text code in the legacy activities to the numeric code that replaces it."""
    tree = outline(
        ACTIVITY.record_tag, (Node(path).inner_path for path in LEGACY_CODES)
    )
    records = scan_records(Inputs(spark, data_dir).dump(), ACTIVITY, tree, legacy=True)
    codes = records.selectExpr(
        "path",
        "pos",
        f"inline({bind_variable('old', 'record', extract_node_values('old', tree))})",
    )
    when_clauses = " ".join(
        f"WHEN {literal(path)} THEN {remap_code(path, 'value')}"
        for path in LEGACY_CODES
    )
    return codes.where("value IS NOT NULL").selectExpr(
        "path",
        "pos",
        "locator",
        "value AS old_code",
        f"CASE node {when_clauses} END AS new_code",
    )


def reshape_legacy_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade legacy activities and return only the values produced by the structural rewrites."""
    tag = ACTIVITY.record_tag
    parent_nodes = [Node(f"{tag}/{path}", legacy="all") for path in _REWRITE_PARENTS]
    text_nodes = [
        Node(f"{tag}/{path}", value_type="string") for path in _REWRITTEN_TEXTS
    ]
    tree = outline(tag, _REWRITTEN_ATTRIBUTES, [*parent_nodes, *text_nodes])
    return _extract_upgraded_values(Inputs(spark, data_dir).dump(), ACTIVITY, tree)


def upgrade_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value of the upgraded legacy activities with the corresponding value from the lossy upgrade."""
    inputs = Inputs(spark, data_dir)
    upgrade = RecordUpgrade(inputs.standard().record(ACTIVITY))
    versions_expr = bind_variable(
        "old",
        "record",
        f"transform(array(false, true), lossy -> {upgrade.apply('old', 'lossy')})",
    )
    records = upgrade.scan(inputs.dump(), ACTIVITY).selectExpr(
        "path", "pos", f"{versions_expr} AS versions"
    )
    # Both upgrades produce the same elements, so their values can be zipped by position.
    pair_struct = struct_of(
        {"locator": "kept.locator", "value": "kept.value", "lossy_value": "lost.value"}
    )
    values_expr = (
        f"transform(versions, new -> {extract_node_values('new', upgrade.tree)})"
    )
    pairs_expr = bind_variable(
        "lists",
        values_expr,
        f"zip_with(lists[0], lists[1], (kept, lost) -> {pair_struct})",
    )
    return records.selectExpr("path", "pos", f"inline({pairs_expr})").where(
        "value IS NOT NULL"
    )


def upgrade_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value of the upgraded legacy organisations."""
    inputs = Inputs(spark, data_dir)
    return _extract_upgraded_values(
        inputs.dump(), ORGANISATION, inputs.standard().record(ORGANISATION)
    )
