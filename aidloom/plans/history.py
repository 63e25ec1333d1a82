"""Track the revision history of every activity, which the daily full refresh would otherwise lose.

Each path has a sequence of *states*: the file in the dump, followed by each update. A *revision* is a run of
consecutive states with identical records for one identifier. Runs are detected from digests, using running totals
that split large groups to handle skew. The full records are joined only once, to the first state of their revision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from aidloom.functions.sql import literal
from aidloom.kinds import ACTIVITY, TAG_STEM
from aidloom.operators.grouping import summarise
from aidloom.operators.ordering import xml_in_source_order
from aidloom.operators.skew import join_lookup, with_running_totals
from aidloom.runtime.scratch import Workspace, workspace
from aidloom.runtime.session import map_concurrently
from aidloom.sinks.store import Release
from aidloom.sources.dump import Dump
from aidloom.sources.standard import Node

ACTIVITY_HISTORY = "activity_history"

_STATE_KEY = "concat(coalesce(string(fetched_at), 'dump'), '|', path) AS state"
_SNAPSHOT_KEY = "concat(length(state), '|', state, identifier) AS holding"


def write_activity_history(
    release: Release, files: DataFrame, updates: DataFrame, tag_stem: str = TAG_STEM
) -> DataFrame:
    """Overwrite ``activity_history`` with one row per record per revision, and return the table.

    ``revision`` starts at 1 for each ``path`` and ``identifier``. A revision is valid from ``valid_from`` (null for
    the dump) to ``valid_to``, and ``ended_by`` says whether it was changed or removed; the last two are null for a
    current revision. ``xml`` is the original, non-upgraded record, ``pos`` is its position in the file, and
    ``root_attributes`` are the attributes of the file's root element.

    Records are equal if their tags, attributes, text and element order match. A deleted or unreadable file has no
    records. Updates are deduplicated by path and time, keeping the highest id, so arrival order and duplicates don't
    affect the result.
    """
    latest_expr = "max_by(struct(filetype, IF(action = 'delete', NULL, content) AS content), update_id)"
    with workspace(release.spark, "history") as scratch:
        deduped_updates = summarise(
            updates, ["path", "fetched_at"], latest=latest_expr
        ).select("path", "fetched_at", "latest.*")
        states = scratch.stage(deduped_updates).unionByName(
            files.select("path", "filetype", "content"), allowMissingColumns=True
        )
        states = states.selectExpr("*", _STATE_KEY)
        dfs_to_stage = [
            _scan_activity_records(Dump(states.drop("fetched_at"), tag_stem=tag_stem)),
            _build_validity_periods(scratch, states),
        ]
        records, periods = map_concurrently(release.spark, scratch.stage, dfs_to_stage)
        revisions = scratch.stage(
            _detect_revisions(
                scratch, scratch.stage(_hash_snapshots(scratch, records)), periods
            )
        )
        history = join_lookup(records, revisions, "holding", "pos").where(
            "revision IS NOT NULL"
        )
        revision_columns = [
            "path",
            "identifier",
            "revision",
            "valid_from",
            "valid_to",
            "ended_by",
        ]
        record_columns = ["pos", "transactions", "root_attributes", "xml"]
        return release.write(
            ACTIVITY_HISTORY, history.select(*revision_columns, *record_columns)
        )


def list_revisions(history: DataFrame) -> DataFrame:
    """Return one row per revision, with its number of activity ``copies`` and their total ``transactions``."""
    return summarise(
        history,
        history.columns[:6],
        copies="count(*)",
        transactions="sum(transactions)",
    )


def get_records_as_of(history: DataFrame, timestamp: str) -> DataFrame:
    """Return the history records that were valid at the given ISO timestamp."""
    as_of = f"TIMESTAMP_NTZ {literal(timestamp)}"
    return history.where(
        f"(valid_from IS NULL OR valid_from <= {as_of}) AND (valid_to IS NULL OR valid_to > {as_of})"
    )


def _scan_activity_records(dump: Dump) -> DataFrame:
    trees = {ACTIVITY: Node(ACTIVITY.record_tag)}

    def filter_children(tag: str) -> str:
        return (
            f"filter(elements, e -> e.node = {literal(f'{ACTIVITY.record_tag}/{tag}')})"
        )

    attributes = "array_sort(filter(e.attributes, a -> a.name NOT RLIKE '^xmlns(:|$)'))"
    records = dump.elements(trees, trees).selectExpr(
        "* EXCEPT (filetype, legacy, elements)",
        f"get({filter_children(ACTIVITY.identifier_tag)}, 0).text AS identifier",
        f"size({filter_children('transaction')}) AS transactions",
        f"sha2(to_json(transform(elements, e -> struct(e.node, {attributes}, e.text))), 256) AS digest",
        f"{xml_in_source_order()} AS xml",
    )
    return records.where("identifier IS NOT NULL").selectExpr("*", _SNAPSHOT_KEY)


def _build_validity_periods(scratch: Workspace, states: DataFrame) -> DataFrame:
    """Return each ``state`` with its row number per path (``turn``), its time and the next state's time (``until``)."""
    state_times = scratch.stage(states.select("path", "state", "fetched_at"))
    numbered_states = with_running_totals(
        state_times, ["path"], ["fetched_at"], {"turn": "1"}
    )
    next_states = numbered_states.selectExpr(
        "path", "turn - 1 AS turn", "fetched_at AS until"
    )
    return numbered_states.join(next_states, ["path", "turn"], "left").drop("path")


def _hash_snapshots(scratch: Workspace, records: DataFrame) -> DataFrame:
    """Compute a ``content`` checksum per identifier and state by summing 120-bit hashes of its numbered copies."""
    digests = scratch.stage(
        records.select("holding", "path", "identifier", "state", "pos", "digest")
    )
    numbered_copies = with_running_totals(digests, ["holding"], ["pos"], {"copy": "1"})
    hashed_copies = numbered_copies.selectExpr(
        "*", "sha2(concat(copy, ' ', digest), 256) AS hash"
    )
    sum_exprs = (
        f"sum(CAST(conv(substring(hash, {start}, 15), 16, 10) AS DECIMAL(19)))"
        for start in (1, 16)
    )
    return summarise(
        hashed_copies,
        ["holding", "path", "identifier", "state"],
        content=f"array({', '.join(sum_exprs)})",
    )


def _detect_revisions(
    scratch: Workspace, snapshots: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return each revision's first snapshot key (``holding``), number, validity period and end reason."""
    activity_key = ["path", "identifier"]
    with_periods = scratch.stage(join_lookup(snapshots, periods, "state", "identifier"))
    with_previous = with_running_totals(
        with_periods,
        activity_key,
        ["turn"],
        {},
        {"last_turn": "turn", "last_content": "content"},
    )
    is_new_revision = "int(NOT (last_turn <=> turn - 1 AND last_content = content))"
    runs = summarise(
        with_running_totals(
            scratch.stage(with_previous),
            activity_key,
            ["turn"],
            {"revision": is_new_revision},
        ),
        [*activity_key, "revision"],
        first="min(struct(turn, holding, fetched_at))",
        last="max(struct(turn, until))",
    )
    successors = runs.selectExpr(
        *activity_key, "first.turn - 1 AS last_turn", "'changed' AS reason"
    )
    return (
        runs.selectExpr("*", "last.turn AS last_turn")
        .join(successors, [*activity_key, "last_turn"], "left")
        .selectExpr(
            "first.holding",
            "int(revision) AS revision",
            "first.fetched_at AS valid_from",
            "last.until AS valid_to",
            "IF(last.until IS NULL, NULL, coalesce(reason, 'removed')) AS ended_by",
        )
    )
