"""Brute-force expected results for queries with no reference SQL. Each reference function is named after its query."""

from __future__ import annotations

import csv
import io
import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable

import numpy as np

from tests.support import table_model, xml_model
from tests.support.compare import table_rows
from tests.support.table_model import (
    iter_allocated_transactions,
    code_lookup,
    column_name,
    total,
)
from tests.support.xml_model import Standard, files, records


def _group_by(items: Iterable, key: Callable) -> Iterable[tuple]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups.items()


def _load_objects(data_dir):
    return table_model.objects(table_rows(data_dir, "raw_records"))


def _iter_stored_records(data_dir, source_files):
    """Yield each record's file and position, with its stored identifier and transaction count."""
    standard = Standard(data_dir)
    for file, pos, record in records(source_files):
        current = standard.current(file, record)
        if file.filetype == "activity":
            yield file, pos, current.first_text("aid-identifier"), len(
                current.all("transaction")
            )
        else:
            yield file, pos, current.first_text("organisation-identifier"), 0


def scan_xml_records(data_dir):
    for file, pos, record in records(files(data_dir), "activity", legacy=False):
        codes = "|".join(
            sector.attributes["code"]
            for sector in record.all("sector")
            if "code" in sector.attributes
        )
        attributes = map(record.attributes.get, ["default-currency", "xml:lang"])
        texts = record.first_text("title", "narrative"), record.first_text(
            "transaction", "value"
        )
        yield file.path, pos, *attributes, *texts, codes, len(record.all("transaction"))


def split_malformed(data_dir):
    return [(file.path, file.status, len(file.records)) for file in files(data_dir)]


def route_by_version(data_dir):
    valid_files = [file for file in files(data_dir) if file.status == "ok"]
    for key, group in _group_by(
        valid_files,
        lambda f: (f.filetype, f.version, "legacy" if f.legacy else "current"),
    ):
        yield *key, len(group), sum(len(file.records) for file in group), len(
            {file.prefix for file in group}
        )


def assign_record_ids(data_dir):
    sorted_files = sorted(
        files(data_dir), key=lambda file: (file.prefix, file.filename)
    )
    for filetype in xml_model.ROOT_TAGS:
        for record_id, (file, pos, _) in enumerate(records(sorted_files, filetype), 1):
            yield file.path, pos, filetype, record_id


def load_codelists(data_dir):
    return [(*key, *entry) for key, entry in code_lookup(data_dir).items()]


def load_exchange_rates(data_dir):
    for file in table_rows(data_dir, "side_files"):
        if file["path"].startswith("rates/"):
            csv_rows = list(
                csv.reader(
                    io.StringIO(file["content"], newline=""), quoting=csv.QUOTE_NOTNULL
                )
            )
            yield from (
                (day, rate and float(rate), *rest) for day, rate, *rest in csv_rows[1:]
            )


def canonicalize_order(data_dir):
    standard = Standard(data_dir)
    for file, pos, record in records(files(data_dir), legacy=False):
        old_tags, new_tags = (
            [e.tag for e, _, _ in tree.walk()][1:]
            for tree in (record, standard.sorted(record, record.tag))
        )
        yield file.path, pos, " ".join(new_tags), old_tags != new_tags


def decode_typed(data_dir):
    standard = Standard(data_dir)
    for file, pos, record in records(files(data_dir), legacy=False):
        for _, node, locator, raw in record.values():
            if standard.is_typed(node):
                value = xml_model.decode(
                    raw, value_type := standard.nodes[node]["value_type"]
                )
                typed_values = (
                    value if isinstance(value, py_type) else None
                    for py_type in (float, bool, str)
                )
                yield file.path, pos, locator, value_type, raw, value is not None, *typed_values


def validate_records(data_dir):
    standard = Standard(data_dir)
    for file, pos, record in records(files(data_dir), legacy=False):
        yield from (
            (file.path, pos, *key, count)
            for key, count in standard.violations(record).items()
        )


def wrap_narratives(data_dir):
    standard = Standard(data_dir)
    for file, pos, record in records(files(data_dir), legacy=True):
        for element, _, locator in standard.current(file, record).walk():
            if element.tag == "narrative" and not element.rewritten:
                yield file.path, pos, locator, element.attributes.get(
                    "xml:lang"
                ), element.text


def remap_legacy_codes(data_dir):
    for file, pos, record in records(files(data_dir), "activity", legacy=True):
        for _, node, locator, code in record.values():
            if code_mapping := xml_model.LEGACY_CODE_MAPPINGS.get(
                node.removeprefix("aid-activity/")
            ):
                yield file.path, pos, locator, code, code_mapping.get(code)


def _iter_upgraded_values(data_dir, filetype):
    standard = Standard(data_dir)
    for file, pos, record in records(files(data_dir), filetype, legacy=True):
        for element, node, locator, value in standard.current(file, record).values():
            if value is not None:
                yield element, node, (file.path, pos, locator, value)


def reshape_legacy_elements(data_dir):
    return [
        row
        for element, _, row in _iter_upgraded_values(data_dir, "activity")
        if element.rewritten
    ]


def upgrade_activities(data_dir):
    for element, node, row in _iter_upgraded_values(data_dir, "activity"):
        if node.endswith(
            ("activity/@default-currency", "budget-item/@percentage", "/forecast")
        ):
            yield *row, None
        else:
            yield *row, (
                row[-1].replace(" ", "", 1)
                if element.rewritten and element.tag == "pos"
                else row[-1]
            )


def upgrade_organisations(data_dir):
    return [row for _, _, row in _iter_upgraded_values(data_dir, "organisation")]


def publisher_scorecard(data_dir):
    standard = Standard(data_dir)
    for prefix, group in _group_by(files(data_dir), lambda file: file.prefix):
        error_counts = [
            standard.violations(record).total()
            for _, _, record in records(group, legacy=False)
        ]
        aid_ids = [
            aid_id
            for _, _, record in records(group, "activity")
            if (aid_id := record.first_text("aid-identifier"))
        ]
        file_counts = (
            len(group),
            sum(f.status != "ok" for f in group),
            sum(f.legacy for f in group),
        )
        duplicate_count = len(aid_ids) - len(set(aid_ids))
        yield prefix, *file_counts, len(list(records(group))), sum(
            map(bool, error_counts)
        ), sum(error_counts), duplicate_count


def dump_changes(data_dir):
    def summarize_activities(source_files):
        activities = (record for _, _, record in records(source_files, "activity"))
        for aid_id, group in _group_by(
            activities, lambda record: record.first_text("aid-identifier")
        ):
            timestamps = [
                r.attributes["last-updated-datetime"]
                for r in group
                if "last-updated-datetime" in r.attributes
            ]
            yield aid_id, (
                len(group),
                sum(len(record.all("transaction")) for record in group),
                max(timestamps, default=None),
            )

    before = dict(summarize_activities(files(data_dir)))
    after = dict(summarize_activities(xml_model.apply_file_updates(data_dir)))
    for aid_id in (before.keys() | after.keys()) - {None}:
        old, new = before.get(aid_id, (0, 0, None)), after.get(aid_id, (0, 0, None))
        if old != new:
            change_type = (
                "added"
                if aid_id not in before
                else "removed" if aid_id not in after else "changed"
            )
            yield aid_id, change_type, *(
                metric for pair in zip(old, new) for metric in pair
            )


def activity_history(data_dir):
    def normalize_element(element):
        attributes = {
            name: value
            for name, value in element.attributes.items()
            if name.split(":")[0] != "xmlns"
        }
        return (
            element.tag,
            attributes,
            element.text,
            [normalize_element(child) for child in element.children],
        )

    snapshots_by_path = defaultdict(
        dict, {file.path: {None: file} for file in files(data_dir)}
    )
    for row in sorted(
        table_rows(data_dir, "file_updates"),
        key=lambda row: (row["fetched_at"], row["update_id"]),
    ):
        file_row = row if row["action"] == "put" else row | {"content": None}
        snapshots_by_path[row["path"]][row["fetched_at"]] = xml_model.File(file_row)
    for path, snapshots in snapshots_by_path.items():
        revisions, current = defaultdict(list), {}
        for fetched_at, file in snapshots.items():
            activities = (record for _, _, record in records([file], "activity"))
            groups = {
                aid_id: group
                for aid_id, group in _group_by(
                    activities, lambda r: r.first_text("aid-identifier")
                )
                if aid_id
            }
            previous, current = current, {
                aid_id: list(map(normalize_element, group))
                for aid_id, group in groups.items()
            }
            for aid_id in (
                aid_id for aid_id in previous if previous[aid_id] != current.get(aid_id)
            ):
                revisions[aid_id][-1][1:3] = fetched_at, (
                    "changed" if aid_id in current else "removed"
                )
            for aid_id in (
                aid_id for aid_id in current if previous.get(aid_id) != current[aid_id]
            ):
                transaction_count = sum(
                    len(record.all("transaction")) for record in groups[aid_id]
                )
                revisions[aid_id].append(
                    [fetched_at, None, None, len(groups[aid_id]), transaction_count]
                )
        yield from (
            (path, aid_id, n, *revision)
            for aid_id, history in revisions.items()
            for n, revision in enumerate(history, 1)
        )


def load_dump(data_dir):
    """Yield the expected rows, with the number of error lines in place of the error text."""
    standard = Standard(data_dir)
    record_ids = {
        (path, pos): record_id
        for path, pos, _, record_id in assign_record_ids(data_dir)
    }
    for file, pos, *stored_fields in _iter_stored_records(data_dir, files(data_dir)):
        error_count = standard.violations(
            standard.current(file, file.records[pos])
        ).total()
        lineage = file.prefix, file.dataset, file.filename, file.version
        yield file.path, pos, file.filetype, record_ids[
            file.path, pos
        ], *lineage, *stored_fields, error_count


def stream_load_files(data_dir):
    for file, pos, *stored_fields in _iter_stored_records(data_dir, files(data_dir)):
        yield file.path, pos, file.filetype, file.prefix, file.version, *stored_fields


def merge_file_updates(data_dir):
    for file, pos, *stored_fields in _iter_stored_records(
        data_dir, xml_model.apply_file_updates(data_dir)
    ):
        yield file.path, pos, file.filetype, *stored_fields, file.update_id


def stream_latest_files(data_dir):
    update_counts = Counter(
        {
            row["update_id"]: row["path"]
            for row in table_rows(data_dir, "file_updates")
        }.values()
    )
    for path, row in xml_model.get_latest_updates(data_dir).items():
        file = xml_model.File(row)
        state = (
            "deleted"
            if row["action"] == "delete"
            else "live" if file.status == "ok" else "broken"
        )
        latest_update = row["update_id"], row["action"], row["fetched_at"]
        yield path, *latest_update, update_counts[path], state, len(file.records) * (
            state == "live"
        )


def full_refresh(data_dir):
    allocations = [
        (
            (row.get("transactiontype_code"), sector, country),
            row["_link"],
            usd and usd * fraction,
        )
        for record in xml_model.raw_records(data_dir, files(data_dir))
        for row, usd, splits in iter_allocated_transactions(data_dir, record)
        for sector, country, fraction in splits
    ]
    for key, group in _group_by(allocations, lambda row: row[0]):
        yield *key, len(group), len({row[1] for row in group}), total(
            row[2] for row in group
        )


def rebuild_after_merge(data_dir):
    rows = []
    for record in xml_model.raw_records(
        data_dir, xml_model.apply_file_updates(data_dir)
    ):
        record_rows = [
            (o.table, None)
            for o in table_model.objects([record])
            if o.has_row and o.table != "transaction"
        ]
        for _, usd, splits in iter_allocated_transactions(data_dir, record):
            record_rows.append(("transaction", usd))
            record_rows += [
                ("transaction_breakdown", usd and usd * split[2]) for split in splits
            ]
        rows += [
            ((table, record["prefix"]), record["id"], usd) for table, usd in record_rows
        ]
    for key, group in _group_by(rows, lambda row: row[0]):
        yield *key, len(group), len({row[1] for row in group}), total(
            row[2] for row in group
        ), len(group), 0


def audit_dollar_values(data_dir):
    rates = [
        row
        for row in table_rows(data_dir, "exchange_rates")
        if None not in (row["date"], row["currency"])
    ]
    quote_counts = Counter((row["date"][:7], row["currency"].lower()) for row in rates)
    rows = []
    for record in xml_model.raw_records(data_dir, files(data_dir)):
        for row, usd, _ in iter_allocated_transactions(data_dir, record):
            currency = row.get(
                "value_currency", record["object"].get("@default-currency")
            )
            rows.append(
                ((currency, max(row.get("value_valuedate", "")[:7], "2024-05")), usd)
            )
    for (currency, month), group in _group_by(rows, lambda row: row[0]):
        key = (month, currency and currency.lower())
        usd_values = [row[1] for row in group if row[1] is not None]
        rate = table_model.monthly_rates(data_dir).get(key)
        yield currency, month, rate, quote_counts[key], len(group), len(
            usd_values
        ), total(usd_values), total(usd_values), 0


def sample_refresh(data_dir, sample_size=50):
    for file in sorted(files(data_dir), key=lambda file: file.path)[:sample_size]:
        raw_records = xml_model.raw_records(data_dir, [file])
        transactions = [
            transaction
            for record in raw_records
            for transaction in iter_allocated_transactions(data_dir, record)
        ]
        yield file.path, len(file.records), len(transactions), sum(
            len(t[2]) for t in transactions
        ), total(t[1] for t in transactions)


def republish_tables(data_dir):
    tables = ("activity", "organisation", "transaction")
    objects = table_model.objects(
        xml_model.raw_records(data_dir, xml_model.apply_file_updates(data_dir))
    )
    for prefix, rows in _group_by(
        (o for o in objects if o.has_row and o.table in tables),
        lambda o: o.record["prefix"],
    ):
        row_counts = Counter(row.table for row in rows)
        yield prefix, *(row_counts[table] for table in tables), len(
            {row.record["dataset"] for row in rows}
        )


def process_records(data_dir):
    rows = [
        (o.table, o.record["id"], None)
        for o in _load_objects(data_dir)
        if o.has_row and o.table != "transaction"
    ]
    for record in table_rows(data_dir, "raw_records"):
        for _, usd, splits in iter_allocated_transactions(data_dir, record):
            rows.append(("transaction", record["id"], usd))
            rows += [
                ("transaction_breakdown", record["id"], usd and usd * split[2])
                for split in splits
            ]
    for table, group in _group_by(rows, lambda row: row[0]):
        yield table, len(group), len({row[1] for row in group}), total(
            row[2] for row in group
        )


def flatten_records(data_dir):
    """Yield the expected rows, with each object serialized as canonical JSON (sorted keys)."""
    for obj in _load_objects(data_dir):
        if obj.has_row:
            row = obj.row(code_lookup(data_dir))
            record = obj.record
            location = (
                record["id"],
                obj.link.partition(".")[2],
                record["filetype"],
                obj.table,
            )
            yield *location, json.dumps(row, sort_keys=True), len(row)


def split_child_tables(data_dir):
    for key, group in _group_by(
        _load_objects(data_dir), lambda obj: (obj.table, len(obj.above))
    ):
        record_ids = [obj.record["id"] for obj in group if obj.has_row]
        yield *key, len(record_ids), len(group) - len(record_ids), len(set(record_ids))


def link_keys(data_dir):
    return [
        (o.table, o.link, *key)
        for o in _load_objects(data_dir)
        if o.has_row
        for key in o.keys.items()
    ]


def normalize_names(data_dir):
    cells = [
        ((obj.table, column), [value for _, value in leaves])
        for obj in _load_objects(data_dir)
        for column, leaves in _group_by(obj.leaves(), lambda leaf: column_name(leaf[0]))
    ]
    for key, group in _group_by(cells, lambda cell: cell[0]):
        lengths = [
            len(values[-1]) for _, values in group if isinstance(values[-1], str)
        ]
        yield *key, len(group), sum(len(values) > 1 for _, values in group), (
            sum(lengths) if lengths else None
        )


def _iter_list_fields(data_dir):
    for obj in _load_objects(data_dir):
        yield from (
            (".".join([obj.link, *field_path]), v)
            for field_path, v in obj.leaves()
            if isinstance(v, list)
        )


def collapse_narratives(data_dir):
    return [
        (link, table_model.join_narratives(items))
        for link, items in _iter_list_fields(data_dir)
        if link.endswith(".narrative")
    ]


def encode_scalar_arrays(data_dir):
    for link, items in _iter_list_fields(data_dir):
        if link.endswith(".narrative"):
            continue
        if table_model.is_string_list(items):
            yield link, "array", len(items), "|".join(items), None
        else:
            yield link, "json", len(items), None, json.dumps(
                items, separators=(",", ":"), ensure_ascii=False
            )


def flag_non_objects(data_dir):
    for obj in _load_objects(data_dir):
        if obj.value is None:
            row = obj.row({})
            position = int(obj.link.rpartition(".")[2])
            yield obj.link, obj.table, position, row["prefix"], row["dataset"], row[
                "__error"
            ]


def inherit_columns(data_dir):
    for obj in _load_objects(data_dir):
        if obj.above and obj.has_row:
            yield obj.link, obj.table, obj.record["dataset"], obj.record[
                "prefix"
            ], *obj.inherited.values()


def pivot_typed_dates(data_dir):
    for obj in _load_objects(data_dir):
        if obj.table == "activity" and obj.has_row:
            yield obj.link, *obj.dates.values(), len(obj.value["activity-date"] or [])


def label_codes(data_dir):
    for obj in _load_objects(data_dir):
        for column, path, code in obj.codes():
            if label := code_lookup(data_dir).get((path, code), [None])[0]:
                yield obj.link, column + "name", obj.table, code, label


def organisation_tables(data_dir):
    child_tables = "totalbudget totalbudget_budgetline recipientorgbudget recipientcountrybudget totalexpenditure".split()
    columns = """_link_organisation _link_totalbudget periodstart_isodate periodend_isodate value value_currency
                 recipientorg_ref recipientcountry_code""".split()
    for obj in _load_objects(data_dir):
        if obj.has_row and obj.table in [
            f"organisation_{name}" for name in child_tables
        ]:
            yield obj.link, obj.table, *map(obj.row({}).get, columns)


def unknown_codes(data_dir):
    lookup = code_lookup(data_dir)
    paths = {path for path, _ in lookup}
    usages = [
        ((path, code), o.record)
        for o in _load_objects(data_dir)
        for _, path, code in o.codes()
        if path in paths
    ]
    for (path, code), group in _group_by(
        (usage for usage in usages if usage[0] not in lookup), lambda usage: usage[0]
    ):
        suggestions = [
            known_code
            for p, known_code in lookup
            if p == path and known_code.lower().strip(" ") == code.lower().strip(" ")
        ]
        distinct_counts = (
            len({record[column] for _, record in group}) for column in ("id", "prefix")
        )
        yield path, code, len(group), *distinct_counts, min(suggestions, default=None)


def find_nearest_sources(nodes, edges):
    in_degree = Counter(target for _, target in edges)
    visited = frontier = {node: (0, node) for node in nodes if not in_degree[node]}
    while frontier:
        candidates = sorted(
            (frontier[src], dst)
            for src, dst in edges
            if src in frontier and dst not in visited
        )
        frontier = {
            node: (hops + 1, origin) for (hops, origin), node in reversed(candidates)
        }
        visited = visited | frontier
    return [(node, in_degree[node], *visited.get(node, (None, None))) for node in nodes]


def funding_chain_depth(data_dir):
    nodes = {row["aididentifier"] for row in table_rows(data_dir, "activities")} - {
        None
    }
    incoming_funds = (
        row
        for row in table_rows(data_dir, "aid_transactions")
        if row["transactiontype_code"] == "1"
    )
    edges = {
        (row["providerorg_provideractivityid"], row["aididentifier"])
        for row in incoming_funds
    }
    return find_nearest_sources(
        nodes, [(src, dst) for src, dst in edges if src != dst and {src, dst} <= nodes]
    )


def organisation_rank(data_dir):
    disbursements = (
        row
        for row in table_rows(data_dir, "aid_transactions")
        if row["transactiontype_code"] == "3"
    )
    edges = [(row["reportingorg_ref"], row["receiverorg_ref"]) for row in disbursements]
    edges = [(src, dst) for src, dst in edges if src != dst and None not in (src, dst)]
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    scores = dict.fromkeys(
        out_degree + in_degree, 1 / max(1, len(out_degree + in_degree))
    )
    for _ in range(20):
        dangling_mass = sum(
            score for org, score in scores.items() if not out_degree[org]
        )
        contributions = Counter()
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            org: 0.15 / len(scores)
            + 0.85 * (contributions[org] + dangling_mass / len(scores))
            for org in scores
        }
    return [
        (org, out_degree[org], in_degree[org], score) for org, score in scores.items()
    ]


def solve_spending_origins(transactions):
    """Return final spending by origin and origin type, by directly solving the funding pools' linear system."""
    spending = Counter()
    reporting_orgs = defaultdict(set)
    reported_flows = defaultdict(Counter)
    for row in transactions:
        row["name"] = (
            "#" + row["_link_activity"]
            if row["aididentifier"] is None
            else row["aididentifier"]
        )
        spending[row["name"]] += row["value_usd"] * (
            row["transactiontype_code"] in ("3", "4")
        )
        reporting_orgs[row["name"]] |= {row["reportingorg_ref"]} - {None}
    for row in transactions:
        activity, type_code, funder = (
            row["name"],
            row["transactiontype_code"],
            row["providerorg_provideractivityid"],
        )
        if (
            type_code == "3"
            and (receiver := row["receiverorg_receiveractivityid"]) in spending
            and receiver != activity
        ):
            reported_flows[receiver, activity][type_code] += row["value_usd"]
        elif type_code == "1" and funder != activity:
            source = (
                funder
                if funder in spending
                else (row["providerorg_ref"], "outside_funder")
            )
            reported_flows[activity, source][type_code] += row["value_usd"]
    flows = {
        edge: usd
        for edge, usd_by_type in reported_flows.items()
        if (usd := max(usd_by_type.values())) > 0
    }
    inflows, outflows = Counter(), Counter()
    for (activity, source), usd in flows.items():
        inflows[activity] += usd
        outflows[source] += usd
    pool_sizes = {
        activity: max(inflows[activity], outflows[activity], spending[activity])
        for activity in spending
    }
    flows |= {
        (
            activity,
            (min(reporting_orgs[activity], default=None), "own_funds"),
        ): pool_sizes[activity]
        - inflows[activity]
        for activity in spending
    }
    shares = {
        (activity, source): usd / pool_sizes[activity]
        for (activity, source), usd in flows.items()
        if usd > 0
    }

    index = {activity: i for i, activity in enumerate(spending)}
    coefficients = np.eye(len(index))
    for (activity, source), share in shares.items():
        if source in index:
            coefficients[index[source], index[activity]] -= share
    throughput = np.linalg.solve(
        coefficients,
        [max(spending[activity] - outflows[activity], 0) for activity in index],
    )
    spending_by_origin = Counter()
    for (activity, source), share in shares.items():
        if source not in index:
            spending_by_origin[source] += share * throughput[index[activity]]
    return spending_by_origin
