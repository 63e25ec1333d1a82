"""Deduplication and record linkage: duplicate records, payment reconciliation and fuzzy matching of receiver names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aidloom.analysis.spending import IS_DISBURSEMENT, IS_INCOMING
from aidloom.functions import lineage
from aidloom.operators.grouping import summarise
from aidloom.operators.skew import join_lookup, with_running_totals
from aidloom.runtime.scratch import stage_with_size_stats, stage

MATCH_WINDOW_DAYS = 30

_EXTRA_DEDUP_COLUMNS = (
    "value_currency",
    "value_valuedate",
    "description_narrative",
    "providerorg_ref",
    "providerorg_provideractivityid",
    "receiverorg_ref",
    "receiverorg_receiveractivityid",
    "receiverorg_narrative",
    "recipientcountry_code",
    "recipientregion_code",
)


def latest_activity_copies(activities: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each activity with its number of copies and the copy to keep when deduplicating.

    The most recently updated copy is kept, with ties going to the first loaded. Copies share an identifier, ignoring
    case and surrounding spaces. An activity without an identifier is treated as unique.
    """
    normalised = activities.selectExpr(
        "*", "nullif(lower(trim(aididentifier)), '') AS identifier"
    )
    sort_key = "struct(lastupdateddatetime, -try_cast(_link_activity AS DECIMAL(38)), _link_activity)"
    groups = summarise(
        normalised.where("identifier IS NOT NULL"),
        ["identifier"],
        copies="count(*)",
        publishers="count(DISTINCT prefix)",
        kept_link=f"max({sort_key})._link_activity",
    )
    transaction_counts = summarise(
        transactions, ["_link_activity"], transactions="count(*)"
    )
    return (
        join_lookup(
            normalised,
            stage_with_size_stats(groups.where("copies > 1"), "copies"),
            "identifier",
            "_link_activity",
        )
        .join(transaction_counts, "_link_activity", "left")
        .selectExpr(
            "_link_activity",
            "identifier",
            "coalesce(copies, 1) AS copies",
            "coalesce(publishers, 1) AS publishers",
            "coalesce(kept_link, _link_activity) AS kept_link",
            "coalesce(kept_link = _link_activity, true) AS is_kept",
            "coalesce(transactions, 0) AS transactions",
        )
    )


def duplicate_transactions(usd_transactions: DataFrame) -> DataFrame:
    """Return transactions duplicated within an activity, with the first link and the overcounted USD amount.

    Duplicates match on every reported value. Rows without a date or a non-zero amount are inconclusive and skipped.
    The descriptive columns are hashed so that only their digest is shuffled.
    """
    hashed = usd_transactions.where(
        "transactiondate_isodate IS NOT NULL AND value != 0"
    ).selectExpr(
        "*",
        f"unhex(sha2(to_json(struct({', '.join(_EXTRA_DEDUP_COLUMNS)})), 256)) AS digest",
    )
    groups = summarise(
        hashed,
        [
            "_link_activity",
            "transactiontype_code",
            "transactiondate_isodate",
            "value",
            "digest",
        ],
        first_link=f"min(struct({lineage.position()}, _link))._link",
        entries="count(*)",
        surplus_usd="(count(*) - 1) * min(value_usd)",
    )
    return groups.where("entries > 1").selectExpr(
        "first_link", "* EXCEPT (first_link, digest)"
    )


def payments_between_activities(usd_transactions: DataFrame) -> DataFrame:
    """Return disbursements (``is_sent``) and incoming funds with their ``funder`` and ``receiver`` identifiers."""
    return usd_transactions.where(f"{IS_DISBURSEMENT} OR {IS_INCOMING}").selectExpr(
        "*",
        f"{IS_DISBURSEMENT} AS is_sent",
        "IF(is_sent, aididentifier, providerorg_provideractivityid) AS funder",
        "IF(is_sent, receiverorg_receiveractivityid, aididentifier) AS receiver",
    )


def match_reported_flows(
    usd_transactions: DataFrame, window_days: int = MATCH_WINDOW_DAYS
) -> DataFrame:
    """Reconcile the payments reported as sent and as received for each pair of activities.

    A receipt is ``confirmed`` if the same amount was sent up to ``window_days`` earlier. Payments are pre-aggregated
    by day and amount, so the last send date comes from a window with at most one row per calendar day, avoiding a
    self-join.
    """
    payments = payments_between_activities(usd_transactions).where(
        "funder IS NOT NULL AND receiver IS NOT NULL"
    )
    daily_totals = summarise(
        payments.selectExpr("*", "date(transactiondate_isodate) AS day"),
        ["funder", "receiver", "value", "day"],
        sent="count_if(is_sent)",
        received="count_if(NOT is_sent)",
        sent_usd="sum(value_usd) FILTER (WHERE is_sent)",
        received_usd="sum(value_usd) FILTER (WHERE NOT is_sent)",
    )
    last_sent = "max(IF(sent > 0, day, NULL)) OVER (PARTITION BY funder, receiver, value ORDER BY day)"
    return summarise(
        daily_totals.selectExpr("*", f"{last_sent} AS last_sent"),
        ["funder", "receiver"],
        **{
            name: f"sum({name})"
            for name in ("sent", "received", "sent_usd", "received_usd")
        },
        confirmed=f"sum(IF(value IS NOT NULL AND datediff(day, last_sent) <= {window_days}, received, 0))",
    )


def match_receiver_names(transactions: DataFrame) -> DataFrame:
    """Fuzzy-match each receiver name that lacks a ``receiverorg_ref`` to the best ref reported with a similar name.

    Candidates are names within Levenshtein distance 1, ranked by distance, then highest frequency, then ref and name
    ascending. All candidates are found without pairwise comparison; see `_edit_distance_join_keys`.
    """
    name_counts = summarise(
        transactions, ["receiverorg_narrative", "receiverorg_ref"], uses="count(*)"
    ).selectExpr(
        "trim(regexp_replace(replace(lower(receiverorg_narrative), '.'), ' +', ' ')) AS name",
        "receiverorg_ref AS ref",
        "uses",
    )
    names = summarise(
        summarise(name_counts, ["name", "ref"], uses="sum(uses)"),
        ["name"],
        transactions="sum(uses) FILTER (WHERE ref IS NULL AND name != '')",
        best="min(struct(-uses, ref)) FILTER (WHERE ref IS NOT NULL AND name != '')",
    ).selectExpr("*", "best IS NOT NULL AS is_known")
    # Give each name a fixed-width surrogate key: its rank if it has a known ref, otherwise a negative number.
    names = stage(names.where("is_known OR transactions > 0"), "names")
    ranked = with_running_totals(names, ["is_known"], ["best", "name"], {"place": "1"})
    names = ranked.selectExpr(
        "IF(is_known, place, -place) AS number", "name", "transactions", "best.ref"
    )

    candidates = _edit_distance_join_keys(names).selectExpr(
        "number",
        "distance",
        "min(IF(number > 0, number, NULL)) OVER (PARTITION BY key) AS candidate",
    )
    best_matches = summarise(
        candidates.where("candidate > 0"),
        ["number"],
        choice="min(struct(distance, candidate))",
    )
    candidate_lookup = names.selectExpr(
        "number AS candidate", "ref AS matched_ref", "name AS matched_name"
    )
    return (
        names.where("transactions > 0")
        .join(
            best_matches.select("number", "choice.*").join(
                candidate_lookup, "candidate"
            ),
            "number",
            "left",
        )
        .select("name", "transactions", "matched_ref", "matched_name", "distance")
    )


def _edit_distance_join_keys(names: DataFrame) -> DataFrame:
    """Generate join keys that two numbered names share exactly when they are within the key's edit ``distance``.

    A key encodes the prefix and suffix around one character, or around the gap between two. Names that share a key
    differ only at that position, so their count is bounded by the alphabet size. The key is a 128-bit XOR of the
    hashes of each character and its offset from the start (prefix) or end (suffix). Cumulative XORs compute it for all
    positions at once, in time linear in the name length. A sentinel before the first character provides the leading
    gap, and omitting the sentinel itself gives the key for distance 0.
    """
    running_window = (
        "OVER (PARTITION BY number ORDER BY place ROWS UNBOUNDED PRECEDING)"
    )
    full_window = "OVER (PARTITION BY number ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    hash_exprs = []
    for seed in (0, 1):
        prefix_hash = f"xxhash64({seed}, place, letter)"
        suffix_hash = f"xxhash64({seed}, place - size, letter)"
        gap_hash = f"bit_xor({prefix_hash} ^ {suffix_hash}) {running_window} ^ bit_xor({suffix_hash}) {full_window}"
        hash_exprs += [f"{gap_hash} AS gap{seed}", f"{prefix_hash} AS own{seed}"]
    characters = names.selectExpr(
        "number", "length(name) + 1 AS size", "split(concat('^', name), '') AS letters"
    )
    return (
        characters.repartition("number")
        .selectExpr("number", "size", "posexplode(letters) AS (place, letter)")
        .selectExpr("number", "place", *hash_exprs)
        .selectExpr(
            "number",
            "stack(2, array(gap0, gap1), 1, array(gap0 ^ own0, gap1 ^ own1), int(place > 0)) AS (key, distance)",
        )
    )
