"""A directory of every organisation referenced in the records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aidloom.functions.sql import NULL_STRING, field, joined, literal, struct_of
from aidloom.kinds import ORGANISATION
from aidloom.operators.grouping import summarise
from aidloom.runtime.scratch import stage
from aidloom.runtime.sizing import ensure_min_parallelism

# Pairs of mention kind and the SQL expression that selects the matching elements of a record.
_MENTION_SOURCES = (
    ("reporting", "array(object.`reporting-org`)"),
    ("participating", "object.`participating-org`"),
    ("providing", "object.transaction.`provider-org`"),
    ("receiving", "object.transaction.`receiver-org`"),
    ("receiving", "object.`recipient-org-budget`.`recipient-org`"),
)


def organisation_directory(records: DataFrame) -> DataFrame:
    """Return each ``ref`` with its most frequent name, mention counts by kind, roles, and record and publisher counts.

    Every step uses map-side partial aggregation, so an organisation that appears in most records causes no skew.
    """

    def build_mentions_expr(kind: str, elements: str) -> str:
        mention_fields = {
            "kind": literal(kind),
            "ref": field("element", "@ref"),
            "role": (
                field("element", "@role") if kind == "participating" else NULL_STRING
            ),
            "name": "get(filter(element.narrative.`$`, text -> text != ''), 0)",
        }
        return f"coalesce(transform({elements}, element -> {struct_of(mention_fields)}), array())"

    mentions_expr = joined(
        build_mentions_expr(kind, elements) for kind, elements in _MENTION_SOURCES
    )
    mentions = ensure_min_parallelism(
        records.selectExpr("id", "prefix", f"{mentions_expr} AS found")
    ).selectExpr("id", "prefix", "inline(found)")
    mentions = stage(
        summarise(mentions.where("ref != ''"), mentions.columns, uses="count(*)"),
        "mentions",
    )

    name_counts = summarise(
        mentions.where("name IS NOT NULL"), ["ref", "name"], uses="sum(uses)"
    )
    names = summarise(
        name_counts, ["ref"], name="min(struct(-uses, name)).name", names="count(*)"
    )
    totals = summarise(
        mentions,
        ["ref"],
        **{
            kind: f"sum(IF(kind = {literal(kind)}, uses, 0))"
            for kind, _ in _MENTION_SOURCES
        },
        roles="array_join(sort_array(collect_set(role)), ',')",
        records="count(DISTINCT id)",
        publishers="count(DISTINCT prefix)",
    )
    identifier = field("object", ORGANISATION.identifier_tag)
    known_refs = records.where(f"filetype = {literal(ORGANISATION.name)}").selectExpr(
        f"{identifier} AS ref", "1 AS known"
    )
    entries = (
        totals.join(names, "ref", "left")
        .join(known_refs.distinct(), "ref", "left")
        .fillna({"names": 0})
    )
    return entries.selectExpr(
        "ref", "name", "names", *totals.columns[1:], "known IS NOT NULL AS has_record"
    )
