"""Brute-force, per-record reference implementation of flattening, code labelling, currency conversion and allocation."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import product

from tests.support.compare import table_rows

SCALAR_LISTS = ("telephone", "email", "website", "review-year")
DATE_COLUMNS = {
    "1": "plannedstart",
    "2": "actualstart",
    "3": "plannedend",
    "4": "actualend",
}


def get_nested(value, *keys):
    for key in keys:
        value = None if value is None else value.get(key)
    return value


def is_child_list(name: str, value) -> bool:
    return isinstance(value, list) and name not in ("narrative", *SCALAR_LISTS)


def column_name(field_path: tuple[str, ...]) -> str:
    flattened = (
        "_".join(name for name in field_path if name != "$")
        .replace("@xml:", "")
        .replace("@", "")
    )
    return flattened or "_"


def join_narratives(narratives: list) -> str:
    pairs = [
        (get_nested(item, "@xml:lang"), get_nested(item, "$") or "")
        for item in narratives
    ]
    return ", ".join(
        f"{lang.upper()}: {text}" if lang else text
        for lang, text in pairs
        if lang or text
    )


def is_string_list(items: list) -> bool:
    return all(isinstance(item, str) for item in items)


@cache
def code_lookup(data_dir: str) -> dict[tuple[str, str], tuple[str | None, str]]:
    """Map each (path, code) pair to its label and codelist name."""
    documents = {
        row["path"]: row["content"] for row in table_rows(data_dir, "side_files")
    }
    mappings = [
        (m["codelist"], m["path"]) for m in json.loads(documents["mappings.json"])
    ]
    mappings = [
        mapping for mapping in mappings if mapping[0] not in ("Version", "Country")
    ]
    mappings += [
        ("Country", f"{parent_path}recipientcountry/@code")
        for parent_path in ("", "transaction/")
    ]
    codelists = [
        json.loads(content)
        for path, content in documents.items()
        if path.startswith("codelists/")
    ]
    entries = {
        get_nested(codelist, "attributes", "name"): codelist.get("data") or {}
        for codelist in codelists
    }
    return {
        (path.removeprefix("//aid-activity/").replace("-", ""), code): (
            entry.get("name", code),
            codelist_name,
        )
        for codelist_name, path in sorted(mappings)
        for code, entry in entries.get(codelist_name, {}).items()
    }


@dataclass
class RecordObject:
    record: dict
    value: dict | None
    names: tuple[str, ...]
    link: str
    above: tuple[RecordObject, ...]

    @property
    def table(self) -> str:
        filetype = self.record["filetype"]
        return "_".join(
            self.names
            if self.names and filetype == "activity"
            else (filetype, *self.names)
        )

    @property
    def has_row(self) -> bool:
        return self.value is None or any(
            v is not None and not is_child_list(k, v) for k, v in self.value.items()
        )

    @property
    def keys(self) -> dict[str, str]:
        ancestor_keys = {
            "_link_" + "_".join(ancestor.names): ancestor.link
            for ancestor in self.above[1:]
        }
        return {
            f"_link_{self.record['filetype']}": str(self.record["id"]),
            **ancestor_keys,
        }

    @property
    def inherited(self) -> dict:
        activity = (
            self.record["object"] if self.record["filetype"] == "activity" else None
        )
        identifier = get_nested(activity, "aid-identifier")
        org_ref = get_nested(activity, "reporting-org", "@ref")
        return {"aididentifier": identifier, "reportingorg_ref": org_ref}

    @property
    def dates(self) -> dict:
        dates_by_type = {
            get_nested(d, "@type"): d["@iso-date"]
            for d in self.value.get("activity-date") or []
            if get_nested(d, "@iso-date")
        }
        return {
            column: dates_by_type.get(code) for code, column in DATE_COLUMNS.items()
        }

    def members(self) -> Iterator[tuple[tuple[str, ...], object, bool]]:
        """Yield (field path, value, is child list) for each non-null field in order, flattening structs but not lists."""

        def flatten(struct: dict, parent_path: tuple[str, ...]):
            for name, value in struct.items():
                field_path = (*parent_path, name.replace("-", ""))
                if isinstance(value, dict):
                    yield from flatten(value, field_path)
                elif value is not None:
                    yield field_path, value, is_child_list(name, value)

        return flatten(self.value or {}, ())

    def leaves(self) -> Iterator[tuple[tuple[str, ...], object]]:
        return (
            (field_path, value)
            for field_path, value, is_child in self.members()
            if not is_child
        )

    def codes(self) -> Iterator[tuple[str, str, str]]:
        """Yield (column, path, value) for each scalar string field."""
        for field_path, value in self.leaves():
            if isinstance(value, str):
                yield column_name(field_path), "/".join(self.names + field_path), value

    def walk(self) -> Iterator[RecordObject]:
        yield self
        for field_path, items, is_child in self.members():
            for position, item in enumerate(items if is_child else []):
                link = ".".join([self.link, *field_path, str(position)])
                yield from RecordObject(
                    self.record,
                    item,
                    self.names + field_path,
                    link,
                    (*self.above, self),
                ).walk()

    def row(self, lookup: dict) -> dict:
        """Return the object's flattened row, omitting null columns."""
        row = {
            "__error": (
                "A non object is in array of objects" if self.value is None else None
            )
        }
        for field_path, value in self.leaves():
            if isinstance(value, list) and field_path[-1] == "narrative":
                value = join_narratives(value)
            elif isinstance(value, list) and not is_string_list(value):
                value = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
            row[column_name(field_path)] = value
        for column, path, code in self.codes():
            if label := lookup.get((path, code), [None])[0]:
                row[column + "name"] = label
        row |= {
            "_link": self.link,
            **self.keys,
            "dataset": self.record["dataset"],
            "prefix": self.record["prefix"],
        }
        if self.record["filetype"] == "activity":
            row |= self.inherited if self.above else self.dates
        return {name: value for name, value in row.items() if value is not None}


def objects(records: list[dict]) -> Iterator[RecordObject]:
    for record in records:
        if record["object"] is not None:
            yield from RecordObject(
                record, record["object"], (), str(record["id"]), ()
            ).walk()


@cache
def monthly_rates(data_dir: str) -> dict[tuple[str, str], float | None]:
    rows = [
        row
        for row in table_rows(data_dir, "exchange_rates")
        if None not in (row["date"], row["currency"])
    ]
    rows.sort(
        key=lambda row: (row["date"], row["rate"] is None, row["rate"] or 0),
        reverse=True,
    )
    return {(row["date"][:7], row["currency"].lower()): row["rate"] for row in rows}


def _normalize_weights(
    coded_rows: list[tuple[object, dict]],
) -> list[tuple[object, float]]:
    weights = [
        (code, row.get("percentage", 100))
        for code, row in coded_rows
        if row.get("percentage") != 0
    ]
    total_weight = sum(weight for _, weight in weights)
    return (
        [(code, weight / total_weight) for code, weight in weights]
        if round(total_weight, 6)
        else [(None, 1)]
    )


def iter_allocated_transactions(
    data_dir: str, record: dict
) -> Iterator[tuple[dict, float | None, list[tuple]]]:
    """Yield each transaction row of a record with its USD value and its (sector, country, fraction) allocations."""
    rows = [(obj.table, obj.row({})) for obj in objects([record]) if obj.has_row]

    def get_rows(name: str, vocabularies: tuple = (None, "1")) -> list[dict]:
        return [
            row
            for table_name, row in rows
            if table_name == name and row.get("vocabulary") in vocabularies
        ]

    places = [(row.get("code"), row) for row in get_rows("recipientcountry")]
    if round(sum(row.get("percentage", 100) for _, row in places), 6) < 100:
        places += [("", row) for row in get_rows("recipientregion")]
    sectors, places = _normalize_weights(
        [(row.get("code"), row) for row in get_rows("sector")]
    ), _normalize_weights(places)
    sector_by_link = {
        r["_link_transaction"]: r.get("code")
        for r in reversed(get_rows("transaction_sector", (None, "", "1")))
    }
    for row in get_rows("transaction"):
        value_usd = None
        for activity in get_rows("activity") if "value" in row else []:
            currency = row.get("value_currency", activity.get("defaultcurrency"))
            month = max(row.get("value_valuedate", "")[:7], "2024-05")
            rate = (
                1
                if currency == "USD"
                else monthly_rates(data_dir).get((month, currency and currency.lower()))
            )
            value_usd = row["value"] / rate if rate else None
        transaction_sector = sector_by_link.get(row["_link"])
        has_place = "recipientcountry_code" in row or "recipientregion_code" in row
        splits = product(
            sectors if transaction_sector is None else [(transaction_sector, 1)],
            [(row.get("recipientcountry_code"), 1)] if has_place else places,
        )
        yield row, value_usd, [
            (sector, country, a * b) for (sector, a), (country, b) in splits
        ]


def total(values) -> float | None:
    """Sum with SQL semantics: ignore nulls, and return None if there are no non-null values."""
    non_null_values = [value for value in values if value is not None]
    return float(sum(non_null_values)) if non_null_values else None
