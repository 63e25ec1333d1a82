"""Brute-force reference implementation of XML parsing, upgrading, validation and type casting on in-memory DOM trees."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support.compare import table_rows

ROOT_TAGS = {"activity": "aid-activities", "organisation": "aid-organisations"}
XML_WHITESPACE = " \t\r\n"
CARRY_OVER_MODES = ("all", "first", "merge")

# Maps the text codes of legacy activities to numeric codes, keyed by path relative to the record.
LEGACY_CODE_MAPPINGS = {
    "participating-org/@role": {
        "Funding": "1",
        "Accountable": "2",
        "Extending": "3",
        "Implementing": "4",
    },
    "activity-date/@type": {
        "start-planned": "1",
        "start-actual": "2",
        "end-planned": "3",
        "end-actual": "4",
    },
    "sector/@vocabulary": {
        "DAC": "1",
        "DAC-3": "2",
        "COFOG": "3",
        "NACE": "4",
        "NTEE": "5",
        "ADT": "6",
        "RO2": "98",
        "RO": "99",
    },
    "policy-marker/@vocabulary": {"DAC": "1", "RO": "99"},
    "transaction/transaction-type/@code": {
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


@dataclass
class Element:
    tag: str
    attributes: dict = field(default_factory=dict)
    text: str | None = None
    children: list[Element] = field(default_factory=list)
    rewritten: bool = False

    def __post_init__(self):
        self.attributes = {
            name: value for name, value in self.attributes.items() if value is not None
        }
        self.text = self.text if (self.text or "").strip(XML_WHITESPACE) else None

    def all(self, tag: str) -> list[Element]:
        return [child for child in self.children if child.tag == tag]

    def first_text(self, *tags: str) -> str | None:
        if not tags:
            return self.text
        return (
            matches[0].first_text(*tags[1:]) if (matches := self.all(tags[0])) else None
        )

    def walk(
        self, node: str = "", locator: str = ""
    ) -> Iterator[tuple[Element, str, str]]:
        node = f"{node}/{self.tag}".lstrip("/")
        yield self, node, locator
        tag_counts = Counter()
        for child in self.children:
            yield from child.walk(
                node, f"{locator}/{child.tag}[{tag_counts[child.tag]}]".lstrip("/")
            )
            tag_counts[child.tag] += 1

    def values(self) -> Iterator[tuple[Element, str, str, str | None]]:
        """Yield (element, node, locator, value) for the text and each attribute of every element in the tree."""
        for element, node, locator in self.walk():
            yield element, node, locator, element.text
            for name, value in element.attributes.items():
                yield element, f"{node}/@{name}", f"{locator}/@{name}".lstrip(
                    "/"
                ), value


def parse(content: str) -> Element:
    def convert(node) -> Element:
        text = "".join(
            c.data
            for c in node.childNodes
            if c.nodeType in (c.TEXT_NODE, c.CDATA_SECTION_NODE)
        )
        children = [convert(c) for c in node.childNodes if c.nodeType == c.ELEMENT_NODE]
        return Element(node.tagName, dict(node.attributes.items()), text, children)

    return convert(minidom.parseString(content.removeprefix("\ufeff")).documentElement)


class File:
    def __init__(self, row: dict):
        self.path = row["path"]
        self.filetype = row["filetype"]
        self.update_id = row.get("update_id")
        self.prefix, self.filename = self.path.split("/")[-2:]
        self.dataset = self.filename.rsplit(".", 1)[0]
        self.records = []
        self.version = None
        self.legacy = False
        try:
            root = None if row["content"] is None else parse(row["content"])
        except ExpatError:
            self.status = "malformed"
            return
        self.status = (
            "missing"
            if root is None
            else "ok" if root.tag == ROOT_TAGS.get(self.filetype) else "wrong_root"
        )
        if self.status == "ok":
            self.records = root.all(f"aid-{self.filetype}")
            self.version = root.attributes.get("version", "1.01")
            self.legacy = self.version.startswith("1")


@cache
def files(data_dir: str) -> list[File]:
    return [File(row) for row in table_rows(data_dir, "dump_files")]


def get_latest_updates(data_dir: str) -> dict[str, dict]:
    updates = sorted(
        table_rows(data_dir, "file_updates"),
        key=lambda row: (row["fetched_at"], row["update_id"]),
    )
    return {row["path"]: row for row in updates}


def apply_file_updates(data_dir: str) -> list[File]:
    latest_updates = get_latest_updates(data_dir)
    unchanged_files = [
        file for file in files(data_dir) if file.path not in latest_updates
    ]
    return unchanged_files + [
        File(row) for row in latest_updates.values() if row["action"] == "put"
    ]


def records(
    parsed_files: list[File], filetype: str | None = None, legacy: bool | None = None
) -> Iterator[tuple[File, int, Element]]:
    for file in parsed_files:
        if filetype in (None, file.filetype) and legacy in (None, file.legacy):
            yield from ((file, pos, record) for pos, record in enumerate(file.records))


def decode(raw: str | None, value_type: str | None):
    """Parse a raw string as ``value_type``, returning None if it is invalid."""
    if raw is None or value_type in (None, "string"):
        return raw
    text = raw.strip(XML_WHITESPACE)
    if value_type == "boolean":
        return {"true": True, "1": True, "false": False, "0": False}.get(text)
    if value_type in ("integer", "decimal"):
        digits = re.sub("^[+-]", "", text).replace(
            ".", "", int(value_type == "decimal")
        )
        return float(text) if digits.isascii() and digits.isdigit() else None
    time_pattern = r"T\d\d:\d\d:\d\d)(\.\d+)?" if value_type == "datetime" else ")"
    match = re.fullmatch(
        rf"(\d{{4}}-\d\d-\d\d{time_pattern}(Z|[+-]\d\d:\d\d)?", text, re.ASCII
    )
    try:
        return (
            text
            if match and datetime.fromisoformat(match[1]) and "T24" not in text
            else None
        )
    except ValueError:
        return None


def _first_non_null(values) -> str | None:
    return next((value for value in values if value is not None), None)


class Standard:
    def __init__(self, data_dir: str):
        self.nodes = {row["node"]: row for row in table_rows(data_dir, "schema_nodes")}
        self.below = defaultdict(list)
        for row in sorted(self.nodes.values(), key=lambda row: row["seq"]):
            self.below[row["node"].rpartition("/")[0]].append(row)

    def is_typed(self, node: str) -> bool:
        return self.nodes.get(node, {}).get("value_type") not in (None, "string")

    def violations(self, record: Element) -> Counter:
        violation_counts = Counter()
        for _, node, _, raw in record.values():
            if (
                self.is_typed(node)
                and decode(raw, self.nodes[node]["value_type"]) is None
            ):
                violation_counts[node, "type"] += 1
        for element, node, _ in record.walk():
            if node not in self.nodes:
                continue
            occurrences = Counter(
                [f"@{name}" for name in element.attributes]
                + [c.tag for c in element.children]
            )
            for child in self.below[node]:
                count = occurrences.pop(child["name"], 0)
                violation_counts[child["node"], "required"] += (
                    child["required"] and not count
                )
                violation_counts[child["node"], "cardinality"] += (
                    not child["repeats"] and count > 1
                )
            for name, count in occurrences.items():
                violation_counts[f"{node}/{name}", "unexpected"] += count * (
                    ":" not in name and name != "@xmlns"
                )
        return +violation_counts

    def sorted(self, element: Element, node: str) -> Element:
        def sort_key(child: Element) -> float:
            return self.nodes.get(f"{node}/{child.tag}", {}).get("seq", float("inf"))

        children = [
            self.sorted(child, f"{node}/{child.tag}")
            for child in sorted(element.children, key=sort_key)
        ]
        return Element(element.tag, element.attributes, element.text, children)

    def upgraded(self, siblings: list[Element], node: str) -> Element:
        """Merge legacy sibling elements into a single element in the current schema."""
        spec, old = self.nodes[node], siblings[0]
        new = Element(old.tag, text=old.text if spec["value_type"] else None)
        for child in self.below[node]:
            name, mode = child["name"], child["legacy"]
            if name == "narrative":
                groups = (
                    [[sibling] for sibling in siblings]
                    if spec["legacy"] == "merge"
                    else [siblings]
                )
                for group in groups:
                    language = _first_non_null(
                        sibling.attributes.get("xml:lang") for sibling in group
                    )
                    new.children.append(
                        Element(name, {"xml:lang": language}, group[0].text)
                    )
            elif mode in CARRY_OVER_MODES and name.startswith("@"):
                value = _first_non_null(
                    sibling.attributes.get(name[1:]) for sibling in siblings
                )
                if code_mapping := LEGACY_CODE_MAPPINGS.get(
                    child["node"].removeprefix("aid-activity/")
                ):
                    value = code_mapping.get(value)
                if value is not None:
                    new.attributes[name[1:]] = value
            elif mode in CARRY_OVER_MODES and (matches := old.all(name)):
                groups = (
                    [[element] for element in matches] if mode == "all" else [matches]
                )
                new.children += [
                    self.upgraded(group, child["node"]) for group in groups
                ]
        new.children += rewrites(old, node)
        return new

    def current(self, file: File, record: Element) -> Element:
        return self.upgraded([record], record.tag) if file.legacy else record

    def typed(self, element: Element, node: str):
        """Convert the element to typed nested dicts and lists, matching a raw record's ``object`` column."""
        value_type = self.nodes[node]["value_type"]
        if not self.below[node]:
            return decode(element.text, value_type)
        fields = {"$": decode(element.text, value_type)} if value_type else {}
        for child in self.below[node]:
            name = child["name"]
            items = [
                self.typed(child_element, child["node"])
                for child_element in element.all(name)
            ]
            if name.startswith("@"):
                fields[name] = decode(
                    element.attributes.get(name[1:]), child["value_type"]
                )
            elif items and child["repeats"]:
                fields[name] = [item if _has_value(item) else None for item in items]
            else:
                fields[name] = items[0] if items else None
        return fields


def _has_value(value) -> bool:
    return (
        any(map(_has_value, value.values()))
        if isinstance(value, dict)
        else value is not None
    )


def rewrites(legacy_element: Element, node: str) -> list[Element]:
    """Return the child elements that the structural rewrites add to a legacy element."""

    def first_attribute(elements: list[Element], name: str) -> str | None:
        return _first_non_null(element.attributes.get(name) for element in elements)

    new_children = []
    if node == "aid-activity" and (matches := legacy_element.all("other-identifier")):
        owner = Element("owner-org", {"ref": first_attribute(matches, "owner-ref")})
        owner.children.append(
            Element("narrative", text=first_attribute(matches, "owner-name"))
        )
        attributes = {
            "type": "A9",
            "ref": _first_non_null(e.text for e in matches) or "",
        }
        new_children.append(Element("other-identifier", attributes, None, [owner]))
    if node == "aid-activity" and (matches := legacy_element.all("activity-website")):
        title = Element(
            "title",
            children=[Element("narrative", {"xml:lang": "en"}, "Activity website")],
        )
        attributes = {
            "url": _first_non_null(e.text for e in matches) or "",
            "format": "text/html",
        }
        new_children.append(
            Element(
                "document-link",
                attributes,
                None,
                [title, Element("category", {"code": "A12"})],
            )
        )
    if node == "aid-activity/location":
        if (
            first_attribute(
                matches := legacy_element.all("administrative")[::-1], "code"
            )
            is not None
        ):
            attributes = {
                name: first_attribute(matches, name)
                for name in ("code", "vocabulary", "level")
            }
            new_children.append(Element("administrative", attributes))
        if (matches := legacy_element.all("coordinates")) and not legacy_element.all(
            "point"
        ):
            pairs = (
                [
                    e.attributes[name]
                    for name in ("latitude", "longitude")
                    if name in e.attributes
                ]
                for e in matches
            )
            positions = [Element("pos", text=" ".join(pair)) for pair in pairs]
            new_children.append(
                Element(
                    "point",
                    {"srsName": "http://www.opengis.net/def/crs/EPSG/0/4326"},
                    None,
                    positions,
                )
            )
    if node == "aid-activity/crs-add":
        for flag in legacy_element.all("aidtype-flag"):
            new_children.append(
                Element(
                    "other-flags",
                    {
                        name: flag.attributes.get(name)
                        for name in ("code", "significance")
                    },
                )
            )
    if node == "aid-organisation" and legacy_element.all("aid-identifier"):
        new_children.append(
            Element(
                "organisation-identifier",
                text=legacy_element.first_text("aid-identifier"),
            )
        )
    for child in new_children:
        for element, _, _ in child.walk():
            element.rewritten = True
    return new_children


def raw_records(data_dir: str, parsed_files: list[File]) -> list[dict]:
    standard = Standard(data_dir)
    return [
        {
            **vars(file),
            "id": record_id,
            "object": standard.typed(standard.current(file, record), record.tag),
        }
        for record_id, (file, _, record) in enumerate(records(parsed_files))
    ]
