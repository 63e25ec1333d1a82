"""Upgrade records from legacy versions of the standard to the current version.

Most of the upgrade is driven by each node's ``legacy`` mode:

- ``all``: keep every occurrence.
- ``first``: collapse same-named siblings into one element, using the first sibling's text and children and the
  first non-null value of each attribute.
- ``merge``: like ``first``, but convert every sibling's text to a narrative.

In addition, five attributes are mapped from text codes to numeric codes (`LEGACY_CODES`), and a few elements are
rebuilt from legacy elements with a different structure (`REWRITES`). Everything else is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field as default

from pyspark.sql import DataFrame

from aidloom.functions.lexical import trim_whitespace
from aidloom.functions.lists import LANGUAGE, NARRATIVE
from aidloom.functions.names import TEXT_KEY
from aidloom.functions.sql import (
    NULL_STRING,
    field,
    literal,
    struct_of,
    translate,
    when,
)
from aidloom.kinds import KINDS, RecordKind
from aidloom.operators.written import field_type, scan_records
from aidloom.sources.dump import Dump, NodeTrees
from aidloom.sources.standard import Node, Standard, outline

CARRY_OVER_MODES = ("all", "first", "merge")

# Mapping from legacy text codes to current numeric codes, by attribute path.
LEGACY_CODES = {
    "aid-activity/participating-org/@role": {
        "Funding": "1",
        "Accountable": "2",
        "Extending": "3",
        "Implementing": "4",
    },
    "aid-activity/activity-date/@type": {
        "start-planned": "1",
        "start-actual": "2",
        "end-planned": "3",
        "end-actual": "4",
    },
    "aid-activity/sector/@vocabulary": {
        "DAC": "1",
        "DAC-3": "2",
        "COFOG": "3",
        "NACE": "4",
        "NTEE": "5",
        "ADT": "6",
        "RO2": "98",
        "RO": "99",
    },
    "aid-activity/policy-marker/@vocabulary": {"DAC": "1", "RO": "99"},
    "aid-activity/transaction/transaction-type/@code": {
        "IF": "1",
        "C": "2",
        "D": "3",
        "E": "4",
        "IR": "5",
        "LR": "6",
        "R": "7",
        "QP": "8",
        "QS": "9",
        "CG": "10",
    },
}

# Constant values assigned to rewritten elements.
OTHER_IDENTIFIER_TYPE = "A9"
COORDINATE_SYSTEM = "http://www.opengis.net/def/crs/EPSG/0/4326"
WEBSITE_FORMAT = "text/html"
WEBSITE_CATEGORY = "A12"
WEBSITE_TITLE = "Activity website"
WEBSITE_TITLE_LANGUAGE = "en"

# Paths whose values are dropped by a lossy upgrade.
LOSSY_UPGRADE_DROPPED_PATHS = (
    "aid-activity/@default-currency",
    "aid-activity/country-budget-items/budget-item/@percentage",
    "aid-activity/fss/forecast",
)


def remap_code(node_path: str, code: str) -> str:
    """Return SQL mapping a legacy code to its current code. Matching is exact, and unmapped codes become null."""
    return (
        translate(code, LEGACY_CODES[node_path]) if node_path in LEGACY_CODES else code
    )


def has_narratives(node: Node) -> bool:
    """Return whether the upgrade moves an element's legacy text into narrative children."""
    return node.legacy in CARRY_OVER_MODES and any(
        child.name == NARRATIVE for child in node.children
    )


def _first_non_null(siblings: str, name: str) -> str:
    return f"get(filter({field(siblings, name)}, given -> given IS NOT NULL), 0)"


def _last_non_null(siblings: str, name: str) -> str:
    return _first_non_null(f"reverse({siblings})", name)


def _null_if_blank(value: str) -> str:
    return when(f"{trim_whitespace(value)} != ''", value)


def _build_element(node: Node, values: Mapping) -> str:
    """Build a raw element struct. Each value is SQL, a mapping for a single child, or a function of the child node."""
    fields = {TEXT_KEY: values.get(TEXT_KEY, NULL_STRING)}
    for child in node.children:
        value = values.get(child.name) or f"CAST(NULL AS {field_type(child)})"
        if isinstance(value, Mapping):
            value = f"array({_build_element(child, value)})"
        fields[child.name] = value(child) if callable(value) else value
    return struct_of(fields)


def _singleton_if_present(siblings: str, node: Node, values: Mapping) -> str:
    """Return SQL for a single-element array, or for null if ``siblings`` is null."""
    return when(f"{siblings} IS NOT NULL", f"array({_build_element(node, values)})")


@dataclass(frozen=True)
class RewriteContext:
    """Inputs to a rewrite: the target node, the legacy parent, and the array carried over without the rewrite."""

    node: Node
    parent: str
    carried: str
    lossy: str


def _rewrite_other_identifier(site: RewriteContext) -> str:
    source = field(site.parent, "other-identifier")
    owner = {
        "@ref": _first_non_null(source, "@owner-ref"),
        NARRATIVE: {TEXT_KEY: _null_if_blank(_first_non_null(source, "@owner-name"))},
    }
    ref = f"coalesce({_first_non_null(source, TEXT_KEY)}, '')"
    return _singleton_if_present(
        source,
        site.node,
        {"@ref": ref, "@type": literal(OTHER_IDENTIFIER_TYPE), "owner-org": owner},
    )


def _rewrite_administrative(site: RewriteContext) -> str:
    source = field(site.parent, "administrative")
    values = {
        name: _last_non_null(source, name)
        for name in ("@code", "@vocabulary", "@level")
    }
    return _singleton_if_present(values["@code"], site.node, values)


def _rewrite_point(site: RewriteContext) -> str:
    source = field(site.parent, "coordinates")
    text = _null_if_blank(
        f"concat_ws(IF({site.lossy}, '', ' '), pair.`@latitude`, pair.`@longitude`)"
    )
    values = {
        "@srsName": literal(COORDINATE_SYSTEM),
        "pos": lambda pos_node: f"transform({source}, pair -> {_build_element(pos_node, {TEXT_KEY: text})})",
    }
    return f"IF({field(site.parent, 'point')} IS NULL, {_singleton_if_present(source, site.node, values)}, {site.carried})"


def _rewrite_website_link(site: RewriteContext) -> str:
    source = field(site.parent, "activity-website")
    values = {
        "@url": f"coalesce({_first_non_null(source, TEXT_KEY)}, '')",
        "@format": literal(WEBSITE_FORMAT),
        "title": {
            NARRATIVE: {
                TEXT_KEY: literal(WEBSITE_TITLE),
                LANGUAGE: literal(WEBSITE_TITLE_LANGUAGE),
            }
        },
        "category": {"@code": literal(WEBSITE_CATEGORY)},
    }
    link = f"array({_build_element(site.node, values)})"
    return f"IF({source} IS NULL, {site.carried}, concat(coalesce({site.carried}, array()), {link}))"


def _rewrite_other_flags(site: RewriteContext) -> str:
    flag = _build_element(
        site.node, {name: field("flag", name) for name in ("@code", "@significance")}
    )
    return f"transform({field(site.parent, 'aidtype-flag')}, flag -> {flag})"


def _rewrite_organisation_identifier(site: RewriteContext) -> str:
    source = field(site.parent, "aid-identifier")
    return _singleton_if_present(
        source, site.node, {TEXT_KEY: field(f"{source}[0]", TEXT_KEY)}
    )


@dataclass(frozen=True)
class Rewrite:
    """A rule that builds a current element from its legacy sibling ``source``, reading the listed ``attributes``."""

    build: Callable[[RewriteContext], str]
    source: str
    attributes: tuple[str, ...] = ()


REWRITES = {
    "aid-activity/other-identifier": Rewrite(
        _rewrite_other_identifier, "other-identifier", ("@owner-ref", "@owner-name")
    ),
    "aid-activity/location/administrative": Rewrite(
        _rewrite_administrative, "administrative", ("@code", "@vocabulary", "@level")
    ),
    "aid-activity/location/point": Rewrite(
        _rewrite_point, "coordinates", ("@latitude", "@longitude")
    ),
    "aid-activity/document-link": Rewrite(_rewrite_website_link, "activity-website"),
    "aid-activity/crs-add/other-flags": Rewrite(
        _rewrite_other_flags, "aidtype-flag", ("@code", "@significance")
    ),
    "aid-organisation/organisation-identifier": Rewrite(
        _rewrite_organisation_identifier, "aid-identifier"
    ),
}


@dataclass(frozen=True)
class RecordUpgrade:
    """Upgrades one kind of record to the current schema ``tree``."""

    tree: Node
    rewrites: Mapping[str, Rewrite] = default(default_factory=REWRITES.copy)

    def legacy_tree(self) -> Node:
        """Return the tree of legacy nodes that the upgrade reads."""
        return outline(self.tree.path, self._legacy_paths(self.tree, ""))

    def scan(self, dump: Dump, kind: RecordKind) -> DataFrame:
        """Read a dump's legacy records in the raw form that `apply` expects."""
        return scan_records(dump, kind, self.legacy_tree(), legacy=True)

    def apply(self, legacy_record: str, lossy: str = "false") -> str:
        """Return SQL that converts a raw legacy record to a raw current record.

        Where the SQL condition ``lossy`` is true, `LOSSY_UPGRADE_DROPPED_PATHS` are dropped and coordinates are
        concatenated without a space, which keeps results comparable with tables that were converted that way.
        """
        return _build_element(
            self.tree, self._values(self.tree, legacy_record, None, lossy)
        )

    def _legacy_paths(self, node: Node, prefix: str) -> Iterator[str]:
        if has_narratives(node):
            yield prefix + LANGUAGE
        for child in node.children:
            if rewrite := self.rewrites.get(child.path):
                yield from (prefix + child.name, prefix + rewrite.source)
                yield from (
                    f"{prefix}{rewrite.source}/{name}" for name in rewrite.attributes
                )
            if child.legacy in CARRY_OVER_MODES:
                yield prefix + child.name
                yield from self._legacy_paths(child, f"{prefix}{child.name}/")

    def _values(
        self, node: Node, element: str, siblings: str | None, lossy: str
    ) -> dict:
        """Return the fields of an upgraded element; ``siblings`` is the array being collapsed into it, if any."""

        def get_attribute(name: str) -> str:
            return _first_non_null(siblings, name) if siblings else field(element, name)

        def null_if_dropped(path: str, value: str) -> str:
            return (
                when(f"NOT {lossy}", value)
                if path in LOSSY_UPGRADE_DROPPED_PATHS
                else value
            )

        values: dict = (
            {TEXT_KEY: null_if_dropped(node.path, field(element, TEXT_KEY))}
            if node.value_type
            else {}
        )
        for child in node.children:
            if child.is_attribute:
                if child.legacy in CARRY_OVER_MODES:
                    values[child.name] = null_if_dropped(
                        child.path, remap_code(child.path, get_attribute(child.name))
                    )
            elif child.name != NARRATIVE or child.legacy in CARRY_OVER_MODES:
                values[child.name] = self._list(child, element, lossy)
            elif node.legacy == "merge":
                translation = _build_element(
                    child,
                    {name: field("sibling", name) for name in (TEXT_KEY, LANGUAGE)},
                )
                values[NARRATIVE] = f"transform({siblings}, sibling -> {translation})"
            else:
                values[NARRATIVE] = {
                    TEXT_KEY: field(element, TEXT_KEY),
                    LANGUAGE: get_attribute(LANGUAGE),
                }
        return values

    def _list(self, node: Node, parent: str, lossy: str) -> str:
        """Return SQL for the upgraded array of a child element."""
        siblings = field(parent, node.name)
        item_var = f"old{node.depth}"
        if node.legacy == "all":
            carried_over = f"transform({siblings}, {item_var} -> {_build_element(node, self._values(node, item_var, None, lossy))})"
        elif node.legacy in CARRY_OVER_MODES:
            carried_over = _singleton_if_present(
                siblings, node, self._values(node, f"{siblings}[0]", siblings, lossy)
            )
        else:
            carried_over = f"CAST(NULL AS {field_type(node)})"
        rewrite = self.rewrites.get(node.path)
        return (
            rewrite.build(RewriteContext(node, parent, carried_over, lossy))
            if rewrite
            else carried_over
        )


def build_read_trees(standard: Standard) -> tuple[NodeTrees, NodeTrees]:
    """Return the current and legacy node trees that a load reads for each record kind."""
    trees = {kind: standard.record(kind) for kind in KINDS}
    return trees, {
        kind: RecordUpgrade(tree).legacy_tree() for kind, tree in trees.items()
    }
