"""Skew-resistant joins and running totals, for data where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, lit, sequence

from aidloom.functions.sql import alias_exprs, quote
from aidloom.operators.hot_keys import HotKeys, find_hot_keys
from aidloom.runtime.scratch import stage
from aidloom.runtime.sizing import (
    get_broadcast_threshold,
    estimate_input_bytes,
    is_small,
)

# A key with fewer rows than this is never worth salting.
HOT_ROWS = 1_000
# Minimum lookup rows for one key to justify replicating the matching fact rows.
CROWDED_ROWS = 5_000

# Code lists, rates and catalogs don't grow with the records. Up to this stored size they are broadcast in any session.
SIDE_TABLE_BYTES = 8 << 20
MAX_BATCH_KEYS = 200_000

# Up to this stored size, a whole group may be sorted in a single task.
MAX_UNSLICED_BYTES = 256 << 10


class Lookup(NamedTuple):
    """A lookup table to join to the rows that satisfy ``condition``.

    If the lookup can have any number of rows per key, ``counted_in`` is the cheaper source table in which to detect
    its hot keys; the condition may then reference only fact columns. ``hashed`` requests a shuffle hash join when the
    lookup is too large to broadcast. That avoids sorting the facts, but each lookup partition must fit in memory.
    """

    rows: DataFrame
    condition: str = "true"
    counted_in: DataFrame | None = None
    hashed: bool = False


class LookupJoin:
    """Skew-aware left joins from a large table to lookups on a single join key.

    A lookup is broadcast if its input is within the broadcast threshold or ``broadcast_limit`` bytes. Otherwise, both
    sides are joined to the `HotKeys` salt table. The rows of each hot key are salted by a hash of ``salt_by``, and the
    lookup's rows for that key are replicated once per salt. Adaptive query execution can't be relied on here: it
    doesn't split a skewed join whose other side ends in an aggregate.

    Hot keys are detected lazily in ``facts``, ideally the stored table from which the joined rows derive. Rows already
    aggregated to a few per key have no hot keys, so pass ``None`` for ``salt_by``.
    """

    def __init__(
        self, facts: DataFrame, key: str, salt_by: str | None, broadcast_limit: int = -1
    ):
        self._facts = facts
        self._key = key
        self._spread_by = salt_by
        self._allowance = broadcast_limit
        self._salt = f"_salt_{key}"

    @cached_property
    def _hot(self) -> HotKeys | None:
        hot_keys = (
            find_hot_keys(self._facts, self._key, HOT_ROWS) if self._spread_by else None
        )
        return hot_keys if hot_keys and hot_keys.rows else None

    def __call__(
        self, rows: DataFrame, *lookups: DataFrame | Lookup, more_to_come: bool = False
    ) -> DataFrame:
        """Join each lookup in turn, shuffling the rows at most once for all of them.

        Set ``more_to_come`` to keep the salt column, so that a later call needs no further shuffle.
        """
        for lookup in (
            item if isinstance(item, Lookup) else Lookup(item) for item in lookups
        ):
            if is_small(lookup.rows, self._allowance):
                rows = join_on(
                    rows, broadcast(lookup.rows), [self._key], lookup.condition, "left"
                )
            else:
                rows = self._join_large(self._salted(rows), lookup)
        return rows if more_to_come else rows.drop(self._salt)

    def salt_in(self, rows: DataFrame) -> list[str]:
        """Return the salt column name in a list if a call with ``more_to_come`` kept it, or else an empty list."""
        return [self._salt] if self._salt in rows.columns else []

    def keyed(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the rows, salted if any key is hot, and the join keys to use with a large lookup."""
        salted = self._salted(rows)
        return salted, [self._key, *self.salt_in(salted)]

    def _salted(self, rows: DataFrame) -> DataFrame:
        if not self._hot or self._salt in rows.columns:
            return rows
        salt = expr(f"int(pmod(xxhash64({self._spread_by}), {self._salt}))")
        return self._hot.attach(rows, self._key, self._salt).withColumn(
            self._salt, salt
        )

    def _join_evenly(self, rows: DataFrame, lookup: Lookup) -> DataFrame:
        keys, lookup_df = [self._key], lookup.rows
        if self._hot:
            keys.append(self._salt)
            exploded_salts = explode(sequence(lit(0), col(self._salt) - 1))
            lookup_df = self._hot.attach(lookup_df, self._key, self._salt).withColumn(
                self._salt, exploded_salts
            )
        return join_on(
            rows,
            lookup_df.hint("shuffle_hash") if lookup.hashed else lookup_df,
            keys,
            lookup.condition,
            "left",
        )

    def _join_large(self, rows: DataFrame, lookup: Lookup) -> DataFrame:
        """Join a large lookup. For keys that are hot in the lookup itself, salt its rows and replicate the facts.

        In the main join, one placeholder row replaces each such key's rows and carries the replication factor.
        """
        lookup_hot_keys = (
            None
            if lookup.counted_in is None
            else find_hot_keys(lookup.counted_in, self._key, HOT_ROWS)
        )
        if not lookup_hot_keys or lookup_hot_keys.rows < CROWDED_ROWS:
            return self._join_evenly(rows, lookup)
        with_salt_counts = lookup_hot_keys.attach(
            lookup.rows.where(f"{self._key} IS NOT NULL"),
            self._key,
            "_pieces",
            CROWDED_ROWS,
        )
        skewed_lookup = stage(
            with_salt_counts.where("_pieces > 1").selectExpr(
                "*", "int(rand() * _pieces) AS _piece"
            ),
            "crowd",
        )
        placeholders = skewed_lookup.select(self._key, "_pieces").distinct()
        main_lookup = with_salt_counts.where("_pieces = 1").unionByName(
            placeholders, allowMissingColumns=True
        )
        joined = self._join_evenly(rows, lookup._replace(rows=main_lookup))
        exploded_salts = "explode(sequence(0, _pieces - 1)) AS _piece"
        replicated_facts = joined.where("_pieces > 1").selectExpr(
            *map(quote, rows.columns), exploded_salts
        )
        skewed_matches = join_on(
            replicated_facts, skewed_lookup, [self._key, "_piece"], "true", "inner"
        ).drop("_piece")
        return (
            joined.where("coalesce(_pieces, 1) = 1")
            .unionByName(skewed_matches)
            .drop("_pieces")
        )


def join_on(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], condition: str, how: str
) -> DataFrame:
    key_aliases = {key: f"_lookup{key}" for key in keys}
    join_condition = " AND ".join(
        [
            *(f"{left} = {right}" for left, right in key_aliases.items()),
            f"({condition})",
        ]
    )
    return rows.join(
        lookup.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | Lookup,
    key: str,
    salt_by: str,
    broadcast_limit: int = -1,
) -> DataFrame:
    """Left join a single lookup to the facts using `LookupJoin`."""
    return LookupJoin(facts, key, salt_by, broadcast_limit)(facts, lookup)


def can_broadcast_keys(keys: DataFrame) -> bool:
    """Return whether the keys can be broadcast. Uses a row count, since their source's size is a poor estimate."""
    return keys.count() <= MAX_BATCH_KEYS


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large table to the keys of a small batch, so that a later join doesn't shuffle the whole table.

    The table is returned unfiltered if it is small or the batch has too many keys to broadcast.
    """
    if is_small(table) or not can_broadcast_keys(keys):
        return table
    return table.join(broadcast(keys), keys.columns, "left_semi")


def prefilter_bucketed_tables(
    tables: Sequence[DataFrame], keys: DataFrame
) -> list[DataFrame]:
    """Like `prefilter_by_keys`, for tables bucketed by the key. Only the keys are moved, however many there are.

    The keys are counted before deduplication to avoid a shuffle.
    """
    if all(map(is_small, tables)):
        return list(tables)
    distinct_keys = keys.distinct()
    hinted_keys = (
        broadcast(distinct_keys)
        if can_broadcast_keys(keys)
        else distinct_keys.hint("shuffle_hash")
    )
    return [table.join(hinted_keys, keys.columns, "left_semi") for table in tables]


def with_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums (``totals``) and lagged values (``previous``) within ordered groups.

    Both map a new column name to its source expression; summed expressions must not be null. A plain window would put
    each group in one task. Instead, the rows are range-partitioned into even slices, each slice is summed separately,
    and a group that spans slices receives a carry-over from the earlier ones. At most one group continues into each
    slice, which bounds the broadcast size.
    """
    previous = previous or {}
    group_sql = ", ".join(group)
    order_sql = ", ".join(order)

    def build_window_exprs(partition_by: str) -> tuple[dict[str, str], dict[str, str]]:
        window = f"PARTITION BY {partition_by} ORDER BY {order_sql}"
        sums = {
            name: f"sum({value}) OVER ({window} ROWS UNBOUNDED PRECEDING)"
            for name, value in totals.items()
        }
        return sums, {
            name: f"lag(struct({value} AS value)) OVER ({window})"
            for name, value in previous.items()
        }

    if estimate_input_bytes(rows) <= min(
        MAX_UNSLICED_BYTES, get_broadcast_threshold(rows.sparkSession)
    ):
        sums, lags = build_window_exprs(group_sql)
        return rows.selectExpr(
            "*",
            *alias_exprs(sums),
            *(f"({lag}).value AS {name}" for name, lag in lags.items()),
        )

    sliced = stage(
        rows.repartitionByRange(*group, *order).selectExpr(
            "*", "spark_partition_id() AS _slice"
        ),
        "slices",
    )
    slice_aggs = {name: f"sum({value})" for name, value in totals.items()}
    slice_aggs |= {
        name: f"max_by(struct({value} AS value), struct({order_sql}))"
        for name, value in previous.items()
    }
    preceding_window = f"OVER (PARTITION BY {group_sql} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    carry_over = (
        sliced.groupBy(*group, "_slice")
        .agg(*map(expr, alias_exprs(slice_aggs)))
        .selectExpr(
            f"struct({group_sql}) AS _group",
            "_slice",
            f"count(*) {preceding_window} AS _earlier",
            *(
                f"{'sum' if name in totals else 'last'}({name}) {preceding_window} AS _carried_{name}"
                for name in slice_aggs
            ),
        )
        .where("_earlier > 0")
    )
    sums, lags = build_window_exprs(f"{group_sql}, _slice")
    return join_on(
        sliced,
        broadcast(carry_over),
        ["_slice"],
        f"struct({group_sql}) = _group",
        "left",
    ).selectExpr(
        *map(quote, rows.columns),
        *(
            f"coalesce(_carried_{name}, 0) + {total} AS {name}"
            for name, total in sums.items()
        ),
        *(
            f"coalesce({lag}, _carried_{name}).value AS {name}"
            for name, lag in lags.items()
        ),
    )
