"""Exact deduplication using only built-in Spark functions.

Rows are grouped by a 128-bit content hash, which avoids shuffling text. Only rows in multi-row groups are then
compared byte for byte, so a hash collision can never merge different texts. Groups are partially aggregated within
each task before any shuffle, and rows with a hot key are salted when the groups are joined back.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, md5, regexp_replace, struct, unhex

from aidloom.llm.documents import split_by_ids, filter_by_ids
from aidloom.operators.grouping import summarise
from aidloom.operators.skew import join_lookup
from aidloom.runtime.scratch import Workspace, stage, workspace
from aidloom.runtime.sizing import ensure_min_parallelism

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

ContentHash = Callable[[Column], Column]


def normalize_content(text: Column) -> Column:
    """Return the bytes used to compare texts, with null as empty and each whitespace run collapsed to one space."""
    return regexp_replace(
        coalesce(text, lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    ).cast("binary")


def md5_bytes(content: Column) -> Column:
    """Return the MD5 digest, the default 128-bit hash. Crafted collisions are harmless, since bytes are compared."""
    return unhex(md5(content))


def group_exact_duplicates(
    docs: DataFrame, carry: Sequence[Column] = (), content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, a ``kept`` flag and ``carry`` columns.

    In each group of equal texts (see `normalize_content`), regardless of length, exactly one row is kept: the one with
    the smallest id, even if that row is duplicated. A null id is kept only if its group has no non-null id. Other
    columns are ignored, and empty input returns no rows.
    """
    with workspace(docs.sparkSession, "exact") as scratch:
        grouped_df = scratch.stage(_group_by_hash(docs, carry, content_hash, scratch))
        candidates_df = _add_content_hash(
            filter_by_ids(docs, grouped_df.where("group_size > 1")),
            ["doc_id", *carry],
            content_hash,
        )
        singletons_df = candidates_df.selectExpr(
            "*", "doc_id AS keep_id", "1L AS group_size"
        )
        content_groups_df = _aggregate_by_content(
            singletons_df, keep_id="min(keep_id)", group_size="sum(group_size)"
        )
        collisions_df, collision_size = scratch.measure(
            content_groups_df.groupBy("digest").count().where("count > 1")
        )
        if collision_size:
            resolved_df = candidates_df.join(
                content_groups_df.join(collisions_df, "digest", "left_semi"),
                ["digest", "content"],
            )
            flagged_df = _flag_kept_rows(
                grouped_df.join(collisions_df, "digest", "left_anti"), "digest"
            )
            flagged_df = flagged_df.union(_flag_kept_rows(resolved_df, "content"))
        else:
            flagged_df = _flag_kept_rows(grouped_df, "digest")
        return stage(flagged_df, "exact")


def drop_exact_duplicates(
    docs: DataFrame, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Return the rows that `group_exact_duplicates` flags as kept, with all their columns."""
    with workspace(docs.sparkSession, "exact") as scratch:
        candidate_ids = stage(
            _group_by_hash(docs, [], content_hash, scratch)
            .where("group_size > 1")
            .select("doc_id"),
            "exact",
        )
    candidates_df, unique_df = split_by_ids(docs, candidate_ids)
    hashed_df = _add_content_hash(candidates_df, ["*"], content_hash)
    deduplicated_df = _aggregate_by_content(
        hashed_df, row="min_by(row, struct(row.doc_id IS NULL, row.doc_id))"
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def _aggregate_by_content(df: DataFrame, **aggregates: str) -> DataFrame:
    """Aggregate rows with identical content in two stages. Each aggregate must also accept its own output.

    Without salting, every task would send its copy of a hot text to the same reducer. The first stage avoids this skew
    by combining groups of input partitions.
    """
    num_salts = math.isqrt(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salted_df = df.selectExpr("*", f"spark_partition_id() % {num_salts} AS salt")
    partial_df = summarise(salted_df, ["digest", "content", "salt"], **aggregates)
    return summarise(partial_df, ["digest", "content"], **aggregates)


def _add_content_hash(
    docs: DataFrame, columns: Sequence[Column | str], content_hash: ContentHash
) -> DataFrame:
    normalized_df = docs.select(
        "doc_id",
        struct(*columns).alias("row"),
        normalize_content(col("text")).alias("content"),
    )
    return normalized_df.withColumn("digest", content_hash(col("content")))


def _group_by_hash(
    docs: DataFrame,
    carry: Sequence[Column],
    content_hash: ContentHash,
    scratch: Workspace,
) -> DataFrame:
    hashed_df = scratch.stage(
        _add_content_hash(
            ensure_min_parallelism(docs), ["doc_id", *carry], content_hash
        ).drop("content")
    )
    groups_df = scratch.stage(
        summarise(hashed_df, ["digest"], least="min(doc_id)", members="count(*)").where(
            "members > 1"
        )
    )
    return join_lookup(hashed_df, groups_df, "digest", "doc_id").selectExpr(
        "doc_id",
        "row",
        "digest",
        "coalesce(least, doc_id) AS keep_id",
        "coalesce(members, 1) AS group_size",
    )


def _flag_kept_rows(df: DataFrame, group_key: str) -> DataFrame:
    kept_expr = f"doc_id <=> keep_id AND row_number() OVER (PARTITION BY {group_key}, doc_id ORDER BY doc_id) = 1"
    return df.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        f"{kept_expr} AS kept",
        "row.* EXCEPT (doc_id)",
    )
